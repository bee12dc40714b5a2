"""Fingerprints: the edit, and likeness against comparing passage sets."""

import hashlib
import re

import pytest
from local_tables import data_root
from pyspark.sql import functions as F
from text_tables import table, words  # fixtures

from threadloom.llm.fingerprints import RANGE_ROWS, document_fingerprints, fingerprint_edits, next_in_order
from threadloom.llm.tables import read


def _likeness(a, b):
    a, b = (set(re.findall(r"[^\n]{1,100}", t)) for t in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def _expected(texts):
    ids = sorted(texts, reverse=True)
    out = {}
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        out[i] = len(text), hashlib.sha256(edited.encode()).hexdigest(), _likeness(text, edited), _likeness(text, after)
    return out


def _check(rows, texts):
    want = _expected(texts)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert (r.n_chars, r.edited_sha256) == want[r.doc_id][:2]
        assert (r.near_edited, r.near_next) == pytest.approx(want[r.doc_id][2:])
    prints = {}
    for r in rows:
        assert prints.setdefault(texts[r.doc_id] or "", r.fingerprint) == r.fingerprint
        assert (r.fingerprint == r.edited_fingerprint) == (r.near_edited == 1)
    assert len(set(prints.values())) >= len({frozenset(re.findall(r"[^\n]{1,100}", t)) for t in prints})


def test_documents(spark, sf_dir):
    _check(document_fingerprints(spark, sf_dir).collect(), {r.doc_id: r.text for r in read(spark, sf_dir, "documents").collect()})


def test_odd_texts(table, words):
    texts = {-5: None, 0: "", 3: "é漢🙂x", 4: "\n\n\n", 5: "same\n" * 500, 7: "same\n" * 500, 10**12: words(1, 30_000), 10**12 + 1: "a"}
    docs = table([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_chars int")
    _check(fingerprint_edits(docs).collect(), texts)
    _check(fingerprint_edits(docs.where("doc_id = 3")).collect(), {3: texts[3]})
    assert fingerprint_edits(docs.where("doc_id = 1")).count() == 0


def test_odd_table(spark):
    docs = read(spark, f"{data_root()}/odd", "documents")
    assert document_fingerprints(spark, f"{data_root()}/odd").count() == docs.count()


def test_tasks_hold_few_rows_however_many_there_are(spark):
    docs = spark.range(20 * RANGE_ROWS).select((F.col("id") * 3).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    rows = next_in_order(docs)
    assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1.5 * RANGE_ROWS
    last = 20 * RANGE_ROWS - 1
    follows = F.concat(F.lit("text "), F.when(F.col("doc_id") == 0, last).otherwise((F.col("doc_id") / 3 - 1).cast("long")))
    assert rows.where(F.col("next_text") == follows).count() == last + 1


def test_repeated_and_missing_ids(table):
    docs = table([(7, "a\nb", 1), (7, "a\nb", 1), (7, "c", 1), (None, "d", 1), (None, None, 1), (2, "e", 1)], "doc_id long, text string, n_chars int")
    rows = fingerprint_edits(docs).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == [(0, 0), (0, 1), (2, 1), (7, 1), (7, 3), (7, 3)]
