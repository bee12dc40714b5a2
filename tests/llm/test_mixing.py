"""Mixing: every document once, and no source a block away from its share."""

import random
from collections import Counter, defaultdict

from local_tables import data_root
from text_tables import table  # a fixture

from threadloom.llm.mixing import in_mixed_order, mix_sources, mixed_documents, tempered_weights
from threadloom.llm.tables import read


def _check(rows, block):
    rows = sorted(rows, key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(rows)))
    weights, left = {r.source: r.weight for r in rows}, Counter(r.source for r in rows)
    total = sum(weights.values())
    had, at = Counter(), 0
    # Exact shares hold for the periods in which every source still has all its blocks.
    periods = min(n // (block * weights[s]) for s, n in left.items())
    for r in rows[: periods * total * block]:
        had[r.source] += 1
        at += 1
        if at % block == 0:
            for s, w in weights.items():
                assert abs(had[s] / block - at / block * w / total) < 1
    return periods


def test_documents(spark, sf_dir):
    rows = mixed_documents(spark, sf_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in read(spark, sf_dir, "documents").collect())
    _check(rows, 16)


def test_shares_at_every_slot(table):
    rng = random.Random(1)
    sources = {"a": 7, "b": 3, "c": 1, "d": 11, None: 5}
    ids = iter(range(10**6))
    docs = table([(next(ids), s) for s, w in sources.items() for _ in range(w * 4 * 5 + rng.randint(0, 70))], "doc_id long, source string")
    given = table(list(sources.items()), "source string, weight int")
    assert _check(mix_sources(docs, given, block=4).collect(), 4) >= 5


def test_sources_that_run_out_leave_their_place(table):
    docs = table([(i, "big" if i % 10 else "small", i) for i in range(400)], "doc_id long, source string, position int")
    weights = table([("small", 5), ("big", 5)], "source string, weight int")
    places = defaultdict(list)
    for r in mix_sources(docs, weights, block=2).collect():
        places[r.source].append(r.position)
    assert sorted(places["small"] + places["big"]) == list(range(400))
    assert max(places["small"]) < 82
    ordered = in_mixed_order(docs, weights)
    assert ordered.columns == docs.columns
    assert abs([r.source for r in ordered.collect()][:80].count("small") - 40) < 16


def test_no_documents_or_weights(table):
    docs = table([(1, "a"), (1, "a"), (2, None)], "doc_id long, source string")
    none = table([("a", 1)], "source string, weight int").where("weight > 1")
    assert sorted(r.position for r in mix_sources(docs, none).collect()) == [0, 1, 2]
    assert mix_sources(docs.where("doc_id > 5"), none).count() == 0
    assert mix_sources(docs.where("doc_id > 5"), tempered_weights(docs.where("doc_id > 5"))).count() == 0


def test_odd_table(spark):
    docs = read(spark, f"{data_root()}/odd", "documents")
    assert mixed_documents(spark, f"{data_root()}/odd").count() == docs.count()
