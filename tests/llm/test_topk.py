"""Top-k search against scoring every pair."""

import math
import random

from local_tables import data_root
from text_tables import table  # a fixture

from threadloom.llm.tables import read
from threadloom.llm.topk import nearest_embeddings, top_k


def _best(vectors, k, asked):
    out = {}
    for q in asked:
        scores = [
            (-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])
        ]
        out |= {(q, n): (i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def _found(df):
    return {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in df.collect()}


def test_embeddings(spark, sf_dir):
    vectors = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in read(spark, sf_dir, "embeddings").collect()}
    found = _found(nearest_embeddings(spark, sf_dir))
    assert found == _best(vectors, 10, [i for i in vectors if i % 100 == 0])


def test_ties_zeros_and_mixed_lengths(table):
    rng = random.Random(2)
    vectors = {i: [rng.randint(-2, 2) for _ in range(4)] for i in range(300)}
    vectors |= {i: [1, 1, 1, 1] for i in range(300, 500)} | {500: [0, 0, 0, 0], 501: [3], 502: [-3], 503: [], 504: [2**20] * 4}
    df = table(list(vectors.items()), "vec_id long, vector array<long>")
    asked = [0, 7, 300, 500, 501, 503, 504]
    found = _found(top_k(df.where(df.vec_id.isin(asked)), df, k=12, block_rows=64))
    assert found == _best(vectors, 12, asked)


def test_few_or_no_vectors(table):
    df = table([(1, [1, 2]), (2, [0, 1])], "vec_id long, vector array<long>")
    assert _found(top_k(df, df)) == {(1, 1): (2, 2), (2, 1): (1, 2)}
    assert top_k(df.where("vec_id > 5"), df).count() == 0
    assert top_k(df, df.where("vec_id > 5")).count() == 0


def test_odd_table(spark):
    assert nearest_embeddings(spark, f"{data_root()}/odd").where("score is null or vec_id = query_id").count() == 0
