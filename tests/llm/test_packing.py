"""Packing: tokens against the tokenizer library, and few, well-formed sequences."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
from local_tables import data_root
from pyspark.sql import functions as F
from text_tables import table  # a fixture
from tokenizers import Tokenizer

from threadloom.llm.packing import complete_bins, load_encoding, pack, pack_in_order, packed_documents, vocabulary_file
from threadloom.llm.tables import read


def _check(rows, texts, capacity):
    """Every token once, pieces in order, sequences without gaps or overflow."""
    tokenizer = Tokenizer.from_file(vocabulary_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        at = 0
        for k, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == capacity)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    return len(by_sequence), -(-sum(r.length for r in rows) // capacity)


def test_documents(spark, sf_dir):
    texts = {r.doc_id: r.text for r in read(spark, sf_dir, "documents").collect()}
    used, least = _check(packed_documents(spark, sf_dir).collect(), texts, 1024)
    assert used <= 1.005 * least + 1


def test_odd_texts(table):
    texts = {1: None, 2: "", 3: "  \n\n a\t\tb 12,345 don't", 4: "é漢字🙂\x00", 5: "word " * 5000, 6: "same", 7: "same"}
    docs = table([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, length int")
    _check(pack(docs, vocabulary_file(), capacity=16).collect(), texts, 16)
    assert pack(docs.where("doc_id > 9"), vocabulary_file()).count() == 0


def test_odd_table(spark):
    docs = read(spark, f"{data_root()}/odd", "documents")
    assert packed_documents(spark, f"{data_root()}/odd").where("piece = 0").count() == docs.count()


def test_encoding_has_every_byte():
    assert load_encoding(vocabulary_file()).decode_bytes(range(256)) and len(
        {load_encoding(vocabulary_file()).decode_single_token_bytes(i) for i in range(256)}
    ) == 256


def _fewest(sizes, capacity):
    """The fewest bins, by trying every way."""
    best = len(sizes)

    def add(i, spaces):
        nonlocal best
        if len(spaces) >= best:
            return
        if i == len(sizes):
            best = len(spaces)
            return
        for k in {s: k for k, s in enumerate(spaces) if s >= sizes[i]}.values():
            add(i + 1, spaces[:k] + [spaces[k] - sizes[i]] + spaces[k + 1 :])
        add(i + 1, [*spaces, capacity - sizes[i]])

    add(0, [])
    return best


def test_as_few_bins_as_possible():
    rng = np.random.default_rng(4)
    for capacity, n in itertools.product((10, 23, 40), (0, 1, 5, 9)):
        for _ in range(8):
            sizes = sorted(rng.integers(1, capacity + 1, n).tolist(), reverse=True)
            plan = complete_bins(np.bincount(sizes, minlength=capacity + 1), capacity)
            assert all(sum(f) <= capacity for f, _ in plan)
            assert sum((Counter(f * t) for f, t in plan), Counter()) == Counter(sizes)
            assert sum(t for _, t in plan) == _fewest(sizes, capacity)


def test_special_tokens_in_a_text_keep_their_ids():
    text = "one<|endoftext|> two <|endoftext|>\n<|endof"
    want = Tokenizer.from_file(vocabulary_file()).encode(text, add_special_tokens=False).ids
    got = load_encoding(vocabulary_file()).encode(text, allowed_special="all")
    assert got == want and 50256 in got


def test_sequences_follow_the_order_of_the_documents(spark, tmp_path):
    docs = spark.range(600).select(
        ((F.col("id") * 7) % 600).alias("doc_id"), F.concat_ws(" ", F.array_repeat(F.lit("word"), (F.col("id") % 9).cast("int"))).alias("text")
    )
    docs.orderBy(F.desc("doc_id")).write.parquet(f"{tmp_path}/sorted")
    for ordered in (spark.read.parquet(f"{tmp_path}/sorted"), docs.orderBy(F.desc("doc_id"))):
        rows = pack_in_order(ordered, vocabulary_file(), capacity=16, window=100).collect()
        texts = {r.doc_id: r.text for r in docs.collect()}
        assert len(rows) == len(texts)
        sequences = defaultdict(list)
        for r in rows:
            sequences[r.sequence_id].append(r)
        for held in sequences.values():
            held.sort(key=lambda r: r.offset)
            assert [r.offset for r in held] == [sum(x.length for x in held[:i]) for i in range(len(held))]
            assert sum(r.length for r in held) <= 16
            assert len({(599 - r.doc_id) // 100 for r in held}) == 1
        firsts = [max(r.doc_id for r in sequences[i]) for i in sorted(sequences)]
        assert firsts == sorted(firsts, reverse=True)
