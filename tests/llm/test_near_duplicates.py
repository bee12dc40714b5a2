"""Near-duplicate classes against comparing every pair."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from local_tables import data_root
from text_tables import table, words  # fixtures

from threadloom.llm.near_duplicates import document_classes, near_duplicate_classes, one_per_class, signatures
from threadloom.llm.shingles import weighted_shingles
from threadloom.llm.tables import read


def _shingles(text):
    found = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def _classes(texts):
    """Classes by comparing all pairs that share a shingle."""
    sets, having, top = {i: _shingles(t) for i, t in texts.items()}, defaultdict(list), {i: i for i in texts}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    same = defaultdict(list)
    for i, t in texts.items():
        same[t or ""].append(i)
        for s in sets[i]:
            having[s].append(i)
    links = {(g[0], i) for g in same.values() for i in g[1:]}
    for group in having.values():
        links |= {(a, b) for k, a in enumerate(group[:60]) for b in group[k + 1 :]}
    for a, b in links:
        common = len(sets[a] & sets[b])
        if (texts[a] or "") == (texts[b] or "") or common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root(a), root(b)))
            top[high] = low
    return {i: root(i) for i in texts}


def test_documents(spark, sf_dir):
    texts = {r.doc_id: r.text for r in read(spark, sf_dir, "documents").collect()}
    rows = document_classes(spark, sf_dir).collect()
    found, want = {r.doc_id: r.class_id for r in rows}, _classes(texts)
    assert len(rows) == len(texts)
    assert sum(found[i] != want[i] for i in texts) <= 0.002 * len(texts)
    assert all(want[i] == want[found[i]] for i in texts)


def test_shingles_of_odd_texts():
    texts = [None, "", "?!", "One", "a b c d", "a b c d e", "a b c d e f a b c d e", "ÉA b\nc,d e", "éa B c d  E", "x " * 300_000, "a", "b"]
    counts, hashes = {}, defaultdict(set)
    for first, _, owner, shingle, weight in weighted_shingles(pa.array(texts, pa.string()).slice(0), 5):
        for o, s, w in zip(owner, shingle, weight):
            hashes[first + int(o)].add(int(s))
            counts[first + int(o), int(s)] = int(w)
    assert [len(hashes[i]) for i in range(len(texts))] == [len(_shingles(t)) for t in texts]
    assert hashes[7] == hashes[8] and hashes[5] < hashes[6] and hashes[10] != hashes[11]
    assert max(counts.values()) == 300_000 - 4


def test_signatures_estimate_weighted_likeness():
    rng = np.random.default_rng(1)
    shingle = rng.integers(0, 1 << 48, 600).astype(np.uint64)
    a, b = rng.integers(1, 5, 400), rng.integers(1, 5, 400)
    found = signatures(2, np.repeat([0, 1], 400), np.append(shingle[:400], shingle[200:]), np.append(a, b), 4096)
    p, q = np.append(a, [0] * 200) / a.sum(), np.append([0] * 200, b) / b.sum()
    want = sum(1 / np.maximum(p / p[i], q / q[i]).sum() for i in range(200, 400))
    assert abs((found[0] == found[1]).mean() - want) < 0.03


def test_chains_copies_and_odd_rows(table, words):
    rng = random.Random(6)
    texts = {1: None, 2: "", 3: "Hi", 4: "hi!", 5: "Hi"}
    base = words(1, 300).split(" ")
    for i in range(100, 220):  # a chain of small edits: neighbours are near, the ends are not
        base[rng.randrange(len(base))] = f"w{i}"
        texts[i] = " ".join(base)
    texts |= {i: words(2, 80) for i in range(300, 340)} | {i: words(i, 60) for i in range(400, 440)}
    docs = table([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, class_id string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == _classes(texts)
    assert found[2] == 1 and found[4] == 3 and found[219] == 100
    kept = one_per_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(found.values())
    assert near_duplicate_classes(docs.where("doc_id > 999")).count() == 0


def test_pairs_among_many_texts_with_a_common_passage(table, words):
    passage, texts = words(7, 400), {}
    for i in range(30):  # unlike each other, but often in one bucket; each has one near copy
        own = words(1000 + i, 120)
        texts |= {i: f"{passage} {own}", 100 + i: f"{passage} {own} and {i} more"}
    docs = table(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == _classes(texts) == {i: i % 100 for i in texts}


def test_every_pair_among_many_texts_that_are_almost_near(table, words):
    common, texts = words(7, 304), {}
    for i in range(0, 1200, 2):  # two copies are 0.84 alike, all others just under 0.8
        shared = " ".join(f"s{i}n{n}" for n in range(10))
        texts |= {k: f"{common} {shared} " + " ".join(f"o{k}n{n}" for n in range(28)) for k in (i, i + 1)}
    sets = {i: _shingles(texts[i]) for i in (0, 1, 2)}
    assert len(sets[0] & sets[1]) >= 0.8 * len(sets[0] | sets[1]) and len(sets[0] & sets[2]) < 0.8 * len(sets[0] | sets[2])
    docs = table(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {i: i - i % 2 for i in texts}


def test_odd_table(spark):
    docs = read(spark, f"{data_root()}/odd", "documents")
    assert document_classes(spark, f"{data_root()}/odd").count() == docs.count()
