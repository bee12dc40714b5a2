"""Quality and language networks: held-out accuracy and odd texts."""

import random
import zlib

import pytest
from local_tables import data_root
from text_tables import table  # a fixture

from threadloom.llm import language, text_quality as quality
from threadloom.llm.convnet import cut_windows
from threadloom.llm.samples import labelled_windows
from threadloom.llm.tables import read


def test_windows_cover_every_byte():
    for size in (0, 1, 15, 16, 17, 40, 100):
        text = bytes(random.Random(size).choices(range(1, 256), k=size))
        windows, owner = cut_windows([b"xy", text], 16, 5)
        own = [bytes(w) for w, o in zip(windows, owner) if o == 1]
        assert own and all(len(w) == 16 for w in own)
        for at in range(max(0, size - 5)):
            assert any(text[at : at + 6] in w for w in own)


def test_document_quality_on_the_held_out_fold(spark, sf_dir):
    labels = {r.doc_id: r.quality for r in read(spark, sf_dir, "labels").collect()}
    rows = quality.document_quality(spark, sf_dir).collect()
    assert len(rows) == read(spark, sf_dir, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.93 * len(held)


def test_document_language_on_the_held_out_fold(spark, sf_dir):
    known = {r.doc_id: r.lang for r in read(spark, sf_dir, "documents").select("doc_id", "lang").collect()}
    rows = language.document_language(spark, sf_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(known)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) >= 0.95 * len(held)


@pytest.fixture
def two_alphabets(table):
    """Made-up texts: one language of vowels, one of consonants."""
    rng = random.Random(3)
    rows = [
        (i, " ".join("".join(rng.choices(s, k=5)) for _ in range(30)), name, i % 2)
        for i in range(200)
        for name, s in [("vow", "aeiou") if i % 2 else ("con", "bcdfg")]
    ]
    return table(rows, "doc_id long, text string, label string, good int")


def test_odd_texts(table, two_alphabets):
    odd = table(
        [(1, None, 0.5), (2, "", 0.5), (3, "12 34 !!", 0.5), (4, "aeiou aei " * 30_000, 0.5), (5, "bcd fgd", None), (5, "bcd fgd", None)],
        "doc_id long, text string, score double",
    )
    model = language.train_language(two_alphabets)
    found = sorted((r.doc_id, r.lang_pred) for r in language.identify_language(odd, model).collect())
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "vow"), (5, "con"), (5, "con")]
    kept = language.keep_identified(odd, model)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 5]

    scorer = quality.train_quality(two_alphabets.selectExpr("doc_id", "text", "good as label"))
    scores = {r.doc_id: r for r in quality.score_quality(odd, scorer).collect()}
    assert scores[1].score == scores[2].score == 0 and scores[1].predicted == 0
    assert scores[4].score > 0.9 and scores[5].score < 0.3


def test_nothing_to_learn_from(table, two_alphabets):
    none = two_alphabets.where("doc_id < 0")
    assert language.train_language(none) is None
    assert {r.lang_pred for r in language.identify_language(two_alphabets, None).collect()} == {"und"}
    assert quality.train_quality(none.selectExpr("doc_id", "text", "good as label")) is None
    assert {r.score for r in quality.score_quality(two_alphabets, None).collect()} == {0.5}
    assert language.identify_language(none, language.train_language(two_alphabets)).count() == 0


def test_odd_tables(spark):
    folder = f"{data_root()}/odd"
    count = read(spark, folder, "documents").count()
    assert quality.document_quality(spark, folder).count() == count
    assert language.document_language(spark, folder).count() == count


def test_training_windows_do_not_depend_on_partitions(spark, sf_dir):
    rows = language.training_rows(read(spark, sf_dir, "documents"))
    first, second = (labelled_windows(rows.repartition(n, "text"), 64, 100, 2) for n in (3, 11))
    assert len(first[1]) <= 200
    assert all((a == b).all() for a, b in zip(first, second))
