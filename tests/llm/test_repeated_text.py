"""Repeated strings against a dictionary of every string in turn."""

import hashlib
import random

import numpy as np
from local_tables import data_root
from text_tables import table  # a fixture

from threadloom.llm import repeated_text
from threadloom.llm.repeated_text import documents_without_repeats, keyed_runs, remove_repeats, repeated_strings
from threadloom.llm.tables import read


def _first_places(pieces, length):
    seen, out = {}, []
    for piece in pieces:
        for i in range(len(piece) + 1):
            out.append(seen.setdefault(piece[i : i + length], len(out)) if len(piece) - i >= length else len(out))
    return out


def test_merged_transforms_find_every_repeat():
    rng = random.Random(1)
    for _ in range(300):
        length, block = rng.choice([(4, 1), (4, 2), (6, 3), (6, 6), (8, 1), (8, 4)])
        pieces = [bytes(rng.choices(b"ab", k=rng.randint(0, 30))) for _ in range(rng.randint(1, 12))]
        assert repeated_strings(pieces, length, block, rng.choice([1, 2, 4])).tolist() == _first_places(pieces, length)


def test_equal_strings_have_equal_keys():
    rng = random.Random(2)
    for _ in range(300):
        length, gram = rng.choice([(6, 3), (8, 2), (5, 5)])
        texts = [bytes(rng.choices(b"abc", k=rng.randint(0, 40))) for _ in range(4)]
        data, edges = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])
        at, first = {}, {}
        for text, start, n, key, again in zip(*keyed_runs(data, edges, length, gram)):
            at |= {i: (key, start, again) for i in range(start, start + n)}
        assert sorted(at) == [i for a, b in zip(edges, edges[1:]) for i in range(a, b - length + 1)]
        for i, (key, run, again) in sorted(at.items()):
            other = at[first.setdefault(data[i : i + length].tobytes(), i)]
            assert other[0] == key and (other[1] != run or again or other is at[i])


def _by_hand(rows, length=100):
    seen, out = set(), set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone[1:] < gone[:-1]).sum())
        out.add((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_documents_agree_with_every_string_in_turn(spark):
    folder = f"{data_root()}/sf0.01"
    rows = [(r.doc_id, r.text) for r in read(spark, folder, "documents").select("doc_id", "text").collect()]
    assert {tuple(r) for r in documents_without_repeats(spark, folder).collect()} == _by_hand(rows)


def test_odd_texts_and_common_passages(table, tmp_path, spark, monkeypatch):
    # So small that one passage fills several slabs.
    monkeypatch.setattr(repeated_text, "SLAB_BYTES", 3000)
    monkeypatch.setattr(repeated_text, "HELD_BYTES", 5000)
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passage = noise(230)
    texts = ["", "a" * 99, "a" * 100, "a" * 101, "ab" * 20_000, "x" * 9000, "日本" * 90] + [noise(90) + passage + noise(rng.randint(0, 90)) for _ in range(400)]
    rows = list(enumerate(texts)) + [(9999, None)]
    rng.shuffle(rows)
    table(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {tuple(r) for r in documents_without_repeats(spark, str(tmp_path)).collect()} == _by_hand(rows)


def test_repeated_rows_and_missing_ids(table):
    a, b = "".join(map(str, range(80))), "".join(map(str, range(300, 360)))
    docs = table([(1, a, 5), (1, a, 5), (None, b, 6), (2, b, 7), (2, a + b, 8)], "doc_id long, text string, kept int")
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == sorted([("1", 150, 0), ("1", 150, 0), ("None", 180, 0), ("2", 180, 180), ("2", 330, 330)])
    assert remove_repeats(docs.limit(0)).count() == 0
