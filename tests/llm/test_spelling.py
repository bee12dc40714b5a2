"""Near words against comparing every pair, and forms against a plain reading."""

import random
import re
import zlib
from collections import Counter

from text_tables import table, words  # fixtures

from threadloom.llm import spelling
from threadloom.llm.spelling import document_spellings, group_variants, near_words


def _edits(word, alphabet):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in alphabet)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in alphabet)


def _near(words):
    alphabet = set("".join(words))
    return {w: {e for e in _edits(w, alphabet) if e in words and e != w} for w in words}


def test_near_words_are_those_one_edit_apart(table, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)
    rng = random.Random(2)
    words = {"".join(rng.choices("abcéÀ", k=rng.randint(3, 6))) for _ in range(900)} | {"x" * 5000, "x" * 4999, "aab", "aba"}
    counts = {w: rng.randint(5, 99) for w in words}
    got = near_words(table(list(counts.items()), "word string, n long")).collect()
    want = {(w, e, counts[e]) for w, near in _near(words).items() for e in near}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def _grouped(counts):
    near = _near(set(counts))
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda e: (-counts[e], e), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return rows


def test_forms_are_followed_to_the_last(table):
    counts = {"abcdef" + "g" * k: 5 * 5**k for k in range(9)} | {"abcdex": 25, "zzzzzz": 5}
    got = {tuple(r) for r in group_variants(table(list(counts.items()), "word string, n long")).collect()}
    assert got == _grouped(counts)
    assert ("abcdef", "abcdefg", "abcdef" + "g" * 8, 5, 2, 25) in got


def test_documents_agree_with_a_plain_reading(spark, table, tmp_path, words):
    rng = random.Random(4)
    known = [w for w in re.findall("[a-z]+", words(1, 400)) if len(w) > 4] + ["École", "ÉCOLES", "straße", "Strasse"]
    texts = [" ".join(rng.choices(known, k=300)) + rng.choice([".", "1", "", "\n"]) for _ in range(300)] + [None, "", "12", "日本"]
    rows = list(enumerate(texts))
    table(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    seen = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            seen[run] += 1
    want = _grouped({w: n for w, n in seen.items() if len(w) >= 6 and n >= 5})
    assert {tuple(r) for r in document_spellings(spark, str(tmp_path)).collect()} == want


def test_no_documents(table):
    assert group_variants(table([], "word string, n long")).count() == 0
