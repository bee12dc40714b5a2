"""Grouping spelling variants: words one edit apart from a far more frequent one.

Comparing all words with each other is avoided by blocks. Letters fall into a few groups,
and a word's block is the sum of its letters' group weights, so one edit moves a word by a
difference of weights that is known beforehand. Every word is compared with its own block
and with those an edit can lead to, of equal length or one letter more.

Between two blocks, the product of their matrices of letter counts gives all squared
distances at once. One edit changes them by at most two, so only pairs within that are
compared letter by letter.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.tables import read, stored

RUN = "[A-Za-zÀ-ÿ]+"
SHORTEST = 6
LEAST = 5
RATIO = 5
BLOCK = 4096
GROUP_WEIGHTS = (1_000_003, 15_485_863, 179_424_673, 982_451_653, 2_038_074_743)
COUNTED = 96
_SLICE = 1 << 22


def _block(word: str) -> Column:
    """The sum of group weights of a word's letters; a character's group is its code modulo 5."""
    groups = len(GROUP_WEIGHTS)
    letters = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
    total = F.char_length(word).cast("long") * GROUP_WEIGHTS[0]
    for g in range(1, groups):
        others = F.translate(word, "".join(c for c in letters if ord(c) % groups == g), "")
        total = total + (F.char_length(word) - F.char_length(others)).cast("long") * (GROUP_WEIGHTS[g] - GROUP_WEIGHTS[0])
    return total


def _steps() -> Column:
    """How one edit can move a word's block: each replacement in one direction, each insertion."""
    w = GROUP_WEIGHTS
    replaced = [w[i] - w[j] for i in range(len(w)) for j in range(i)]
    return F.array(*(F.lit(d).cast("long") for d in (0, *replaced, *w)))


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """Per row of character codes (0 beyond the end), how often each letter occurs."""
    row, column = np.nonzero(codes)
    cells = row * COUNTED + codes[row, column] % COUNTED
    return np.bincount(cells, minlength=len(codes) * COUNTED).reshape(-1, COUNTED).astype(np.float32)


def _codes(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint32).reshape(len(words), -1)


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and ``right`` (arrays of words) of pairs that differ by one edit.

    An edit replaces one character, or adds one to the word on the left.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    width = max(left.dtype.itemsize, right.dtype.itemsize) // 4
    a, b = _codes(left.astype(f"U{width}")), _codes(right.astype(f"U{width}"))
    counts_a, counts_b = _letter_counts(a), _letter_counts(b)
    size_a, size_b = (counts_a**2).sum(1), (counts_b**2).sum(1)
    rows = max(1, _SLICE // max(1, len(b)))
    for at in range(0, len(a), rows):
        distance = size_a[at : at + rows, None] + size_b - 2 * (counts_a[at : at + rows] @ counts_b.T)
        i, j = np.nonzero(distance <= 2)
        i += at
        for cut in range(0, len(i), max(1, _SLICE // width)):
            p, q = i[cut : cut + max(1, _SLICE // width)], j[cut : cut + max(1, _SLICE // width)]
            longer = np.count_nonzero(b[q], axis=1) - np.count_nonzero(a[p], axis=1)
            unlike = a[p] != b[q]
            first = np.where(unlike.any(1), unlike.argmax(1), width)
            # With one character of the longer word left out, everything after it agrees.
            shifted = np.append(b[q][:, 1:], np.zeros((len(q), 1), np.uint32), axis=1)
            tail = (a[p] == shifted) | (np.arange(width) < first[:, None])
            near = np.where(longer == 0, unlike.sum(1) == 1, (longer == 1) & tail.all(1))
            found.append((p[near], q[near]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([p for p, _ in found]), np.concatenate([q for _, q in found])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n; each word once) that differ by exactly one edit.

    An edit adds, drops or replaces one character. Returns word, near and near_n, the
    near word's n, with a row for either direction.
    """
    placed = words.select("word", "n", _block("word").alias("block"))
    # Large blocks are cut, and those that come to compare meet every part.
    parts = placed.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    home = placed.join(parts, "block").select(
        "block", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(False).alias("visits"), "word", "n",
        F.lit(True).alias("home"),
    )
    visits = (
        placed.select("word", "n", "block", F.posexplode(_steps()).alias("step", "by"))
        .select("word", "n", (F.col("step") == 0).alias("home"), (F.col("block") + F.col("by")).alias("block"))
        .join(parts, "block")
        .select(
            "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("visits"), "word", "n", "home"
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        held_words, held_n = [], []
        for batch in batches:
            block, part = batch.column("block").to_numpy(), batch.column("part").to_numpy()
            visiting = batch.column("visits").to_numpy(zero_copy_only=False)
            n, home = batch.column("n").to_numpy(), batch.column("home").to_numpy(zero_copy_only=False)
            word = np.array(batch.column("word").to_pylist(), dtype=object)
            new = (block[1:] != block[:-1]) | (part[1:] != part[:-1]) | (visiting[1:] != visiting[:-1])
            edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(block)]
            out: list[tuple[np.ndarray, ...]] = []
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if (block[start], part[start]) != held:
                    held, held_words, held_n = (block[start], part[start]), [], []
                if not visiting[start]:
                    held_words.append(word[start:end])
                    held_n.append(n[start:end])
                    continue
                if not held_words:
                    continue
                there = np.concatenate(held_words)
                i, j = one_edit_apart(word[start:end].astype(str), there.astype(str))
                # Within its own block, a pair meets from either side.
                once = ~home[start:end][i] | (word[start:end][i] < there[j])
                i, j = i[once], j[once]
                out.append((word[start:end][i], n[start:end][i], there[j], np.concatenate(held_n)[j]))
            if out:
                a, a_n, b, b_n = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(a, b), pa.string()), pa.array(np.append(b, a), pa.string()), pa.array(np.append(b_n, a_n))],
                    ["word", "near", "near_n"],
                )

    return (
        home.unionByName(visits)
        .repartition("block", "part")
        .sortWithinPartitions("block", "part", "visits")
        .mapInArrow(compare, "word string, near string, near_n long")
    )


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Add to every row of ``words`` (word, n; each word once) the usual form of its word.

    That is the near word of largest n, the first in code-point order among equals, if
    its n is at least ``ratio`` times the word's; else null. ``root`` follows forms to
    the last. Returns word, form, root, n, n_near and form_n.
    """
    words = stored(words.select("word", F.col("n").cast("long")), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each step multiplies n, which bounds the steps; every round doubles those taken.
    most, least = formed.agg(F.max("n"), F.min("n")).first()
    steps = max(1, math.floor(math.log(max(most or 1, 1) / max(least or 1, 1), ratio) + 1e-9))
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def count_words(docs: DataFrame, slip: int = 199) -> DataFrame:
    """Count the words of all ``docs`` (doc_id, text), lower-cased from A to Z.

    A null text has none. Where a checksum of id and word divides by ``slip``, one letter
    is left out, so that the variants of known words are known too. Words of fewer than
    six letters or five occurrences are not returned.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.filter(F.regexp_extract_all("text", F.lit(RUN), F.lit(0)), lambda w: F.char_length(w) >= SHORTEST)
    seen = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", upper, upper.lower()).alias("run")
    )
    check = F.crc32(F.concat_ws(":", "doc_id", "run").cast("binary"))
    marked = seen.select("run", check.alias("check"))
    place = (F.col("check") % F.char_length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.char_length("run")))
    return (
        marked.select(F.when(F.col("check") % slip == 0, slipped).otherwise(F.col("run")).alias("word"))
        .groupBy("word").agg(F.count("*").alias("n"))
        .where((F.char_length("word") >= SHORTEST) & (F.col("n") >= LEAST))
    )


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the spelling variants among the words of all documents."""
    return group_variants(count_words(read(spark, sf_dir, "documents")))
