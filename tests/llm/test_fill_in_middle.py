"""Rearranged texts against a plain reading of the same rules, and exact round trips."""

import hashlib
import random
import re

import numpy as np
from local_tables import data_root
from pyspark.sql import functions as F
from text_tables import table  # a fixture

from threadloom.llm.fill_in_middle import WaveletMatrix, documents_with_middle_last, rearrange, restored
from threadloom.llm.tables import read


def test_wavelet_matrix_counts_symbols():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 8, 500)
    matrix = WaveletMatrix(symbols, 3)
    places = np.arange(501)
    for symbol in range(8):
        assert matrix.rank(symbol, places).tolist() == [int((symbols[:i] == symbol).sum()) for i in places]


def _by_hand(text, doc_id):
    text = text or ""
    units = re.findall(r"(?s)[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    spm = h[3] % 100 < 20
    out = f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"
    return doc_id, len(units), "spm" if spm else "psm", len(p), len(m), sha(out), sha(text)


def test_documents_agree_with_a_plain_reading(spark):
    folder = f"{data_root()}/sf0.01"
    got = {tuple(r) for r in documents_with_middle_last(spark, folder).collect()}
    assert got == {_by_hand(r.text, r.doc_id) for r in read(spark, folder, "documents").select("doc_id", "text").collect()}


def test_odd_texts(spark, table, tmp_path):
    rng = random.Random(1)
    texts = [None, "", " ", "a", "<P>", "x<M>y", "<P", "P>", "\n\n", "日本語 ok éÀb", "🙂a🙂", "ab" * 300_000, "same", "same"]
    texts += ["".join(rng.choices(["ab", "<", ">", "P", "é", " ", "🙂", "\r\n"], k=rng.randint(1, 12))) for _ in range(400)]
    table(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in documents_with_middle_last(spark, str(tmp_path)).collect()}
    assert got == {_by_hand(t, i) for i, t in enumerate(texts)}


def test_other_columns_stay_and_made_ones_replace(spark, table):
    docs = table([(1, "one two", "kept", 7), (None, "x", None, 8)], "doc_id long, text string, row string, n int")
    out = rearrange(docs, F.lit(1), F.lit(2), F.lit(False), F.lit(True))
    assert out.columns == ["doc_id", "row", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = {r.row: r for r in out.collect()}
    assert rows["kept"].output == "<S>two<P>one<M> " and rows["kept"].n == 3 and rows[None].n == 1
    assert {r[0] for r in out.select(restored("output", "form")).collect()} == {"one two", "x"}
    assert rearrange(docs.limit(0), F.lit(1), F.lit(2), F.lit(False), F.lit(True)).count() == 0
