"""Removal of long strings that stood earlier in the corpus, byte for byte.

Every string of ``length`` bytes is judged. Its key is the smallest hash among the short
grams within it, so equal strings have equal keys wherever they stand, and neighbouring
strings mostly share one. Only text around keys that occur twice is compared.

That text is dealt to shards. Each shard has its suffixes in order and keeps its
Burrows-Wheeler transform: in that order, the block of bytes before each suffix. To merge
shards, an interleave that says whose suffix comes next starts with one shard after the
other. Each turn hands out the transforms' next blocks along it and sorts them, which
orders the suffixes by one block more. Suffixes that stay together until ``length``
bytes are a repeated string; no suffix is compared or sorted anew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.shingles import runs_of_words, slabs
from threadloom.llm.tables import read

LENGTH = 100
GRAM = 24
BLOCK = 50
SHARDS = 4
# Sorting is fastest while a slab's arrays stay in a core's cache.
SLAB_BYTES = 1 << 17
HELD_BYTES = 1 << 22
# A run of strings with one key is cut beyond this many, so that no piece is long.
LONGEST_RUN = 4096
# A run's start and number of strings share one integer, and keys have 48 bits, as there
# is a run for every forty bytes of text to shuffle.
RUN_BITS = 13
KEY_SHIFT = np.uint64(16)
NO_ID = -(1 << 63)
RANGE = ["id", "version", "start", "stop"]


def keyed_runs(data: np.ndarray, edges: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings of ``length`` bytes that have the same key.

    ``edges`` are where the texts begin in ``data``, closed by its size. Returns per run
    its text, the first string's place in ``data``, the number of strings, the key, and
    whether the run may hold equal strings itself.
    """
    if len(data) < length:
        return (*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    grams = runs_of_words(data.astype(np.uint64) + np.uint64(1), gram)
    grams = (grams >> KEY_SHIFT).view(np.int64)
    many, key, size = length - gram + 1, grams, 1
    while size < many:
        step = min(size, many - size)
        key, size = np.minimum(key[: len(key) - step], key[step:]), size + step
    inside = np.zeros(len(data) + 1, np.int32)
    np.add.at(inside, np.maximum(edges[1:] - length + 1, edges[:-1]), 1)
    np.add.at(inside, edges[1:], -1)
    valid = np.cumsum(inside)[: len(key)] == 0
    new = valid & ~np.append(False, valid[:-1] & (key[1:] == key[:-1]))
    new |= valid & np.append(False, np.diff(np.searchsorted(edges, np.arange(len(key)), "right")) > 0)
    ends = np.append(np.flatnonzero(~valid), len(key))
    start = np.flatnonzero(new)
    stop = np.minimum(np.append(start[1:], len(key)), ends[np.searchsorted(ends, start)])
    # A repeat within one run brings the gram in anew on the right and loses one on the left.
    run = np.cumsum(new) - 1
    left = np.flatnonzero(valid & (grams[: len(key)] == key))
    right = np.flatnonzero(valid & (grams[many - 1 :] == key))
    first, last = np.full(len(start), len(data)), np.full(len(start), -1)
    first[run[left][::-1]], last[run[right]] = left[::-1], right + many - 1
    again = first < last
    parts = -(-(stop - start) // LONGEST_RUN)
    whole = np.repeat(np.arange(len(start)), parts)
    start = start[whole] + LONGEST_RUN * (np.arange(len(whole)) - np.repeat(np.cumsum(parts) - parts, parts))
    return (
        np.searchsorted(edges, start, "right") - 1, start, np.minimum(stop[whole] - start, LONGEST_RUN), key[start],
        again[whole] | (parts[whole] > 1),
    )


def _sorted_by(symbol: np.ndarray) -> np.ndarray:
    """The places of ``symbol`` in order of its small integers; equal ones keep theirs."""
    return (np.sort((symbol.astype(np.uint64) << np.uint64(32)) | np.arange(len(symbol), dtype=np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def block_numbers(data: np.ndarray, left: np.ndarray, block: int) -> np.ndarray:
    """A number from 1 for the ``block`` bytes at each place; 0 where fewer are ``left``."""
    numbers = np.zeros(len(data), np.int64)
    hashes = runs_of_words(data.astype(np.uint64) + np.uint64(1), block)
    # Hashes give way to places in as many low bits as those need, and sort along.
    low = np.uint64((1 << len(data).bit_length()) - 1)
    hashes = np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64))
    new = np.append(True, (hashes[1:] | low) != (hashes[:-1] | low))[: len(hashes)]
    numbers[(hashes & low).astype(np.int64)] = np.cumsum(new)
    numbers[left < block] = 0
    return numbers


def suffix_order(numbers: np.ndarray, since: np.ndarray, block: int, turns: int) -> np.ndarray:
    """The suffixes of a shard's pieces in order of their first ``turns`` blocks.

    ``since`` says how far each place is from its piece's begin. Suffixes without a whole
    block come first.
    """
    short = np.flatnonzero(numbers == 0)
    order = np.arange(len(numbers))
    for _ in range(turns):
        before = order[since[order] >= block] - block
        order = np.append(short, before[_sorted_by(numbers[before])])
    return order


def merge_transforms(transforms: list[np.ndarray], turns: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the suffixes of shards from their Burrows-Wheeler transforms alone.

    A transform holds per suffix, in order, the number of the block before it, or 0.
    Returns whose suffix comes at each place of the merged order, and a number shared by
    neighbours that have ``turns`` blocks in common (0 for suffixes without a whole block).
    """
    blocks = np.concatenate(transforms)
    whose = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t) for t in transforms])
    group = np.zeros(len(blocks), np.int64)
    for _ in range(turns):
        before = np.empty_like(blocks)
        before[np.argsort(whose, kind="stable")] = blocks
        order = _sorted_by(before)
        block, old = before[order], group[order]
        split = np.append(True, (block[1:] != block[:-1]) | (old[1:] != old[:-1]))[: len(order)]
        whose, group = whose[order], np.where(block == 0, 0, np.cumsum(split))
    return whose, group


def repeated_strings(pieces: list[bytes], length: int, block: int = BLOCK, shards: int = SHARDS) -> np.ndarray:
    """For each place of the joined ``pieces``, the first place with the same ``length`` bytes.

    It is the place itself where none comes before, and where fewer bytes are left. Every
    piece has a closing byte after it, which counts as a place. ``block`` divides ``length``.
    """
    data = np.frombuffer(b"".join(p + b"\0" for p in pieces), np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces], np.int64)
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(len(data))
    since, left = place - begin, np.repeat(sizes - 1, sizes) - (place - begin)
    numbers = block_numbers(data, left, block)
    # Neighbouring pieces go to different shards.
    shard = np.repeat(np.arange(len(pieces)) % shards, sizes)
    turns = length // block
    orders, transforms = [], []
    for s in range(shards):
        own = np.flatnonzero(shard == s)
        order = suffix_order(numbers[own], since[own], block, turns)
        orders.append(own[order])
        at = orders[-1] - block
        transforms.append(np.where(since[orders[-1]] >= block, numbers[at], 0))
    whose, group = merge_transforms(transforms, turns)
    merged = np.empty(len(data), np.int64)
    merged[np.argsort(whose, kind="stable")] = np.concatenate(orders)
    # Repeated intervals: neighbours of one group, of which the first place stays.
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    first = place.copy()
    if len(starts):
        first[merged] = np.repeat(np.minimum.reduceat(merged, starts), np.diff(np.append(starts, len(group))))
    return np.where(left >= length, first, place)


def _runs_of_batch(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Runs of all texts of a batch, and where each is to be compared with others.

    Runs whose key the batch has twice are known to recur. The first of them stands for
    the others when batches are compared, so a key that many texts share is compared once
    a batch.
    """
    found = []
    for at, _, data, edges in slabs(batch.column("text")):
        text, start, n, key, again = keyed_runs(data, edges, length, GRAM)
        found.append((text + at, start - edges[text], n, key, again))
    text, start, n, key, again = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 5
    order = np.argsort(key, kind="stable")
    first = np.append(True, key[order][1:] != key[order][:-1])[: len(order)]
    copies = np.diff(np.append(np.flatnonzero(first), len(order)))
    many = np.repeat(copies, copies) > 1
    stands, recurs = np.empty(len(order), bool), np.empty(len(order), bool)
    stands[order], recurs[order] = first, many
    return pa.RecordBatch.from_arrays(
        [
            batch.column("id").take(pa.array(text)), pa.array(key, pa.int64()),
            pa.array((start << RUN_BITS | n) << 2 | (recurs | again.astype(bool)) << 1 | stands, pa.int64()),
        ],
        ["id", "key", "run"],
    )


def _pieces_of_batch(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The text of each run in a batch; null if it stood earlier in the batch."""
    ids, versions = batch.column("id").to_numpy(), batch.column("version").to_numpy()
    texts, runs = batch.column("text").cast(pa.binary()), batch.column("runs")
    seen: dict[bytes, tuple[int, int, int]] = {}
    out = []
    for row in np.lexsort((versions, ids)).tolist():
        text = texts[row].as_py()
        for run, key in sorted({(r["run"], r["key"]) for r in runs[row].as_py()}):
            start, n = run >> RUN_BITS, run & ((1 << RUN_BITS) - 1)
            # Runs of another text with this id may reach beyond the end.
            n = min(n, len(text) - length + 1 - start)
            if n > 0:
                piece, place = text[start : start + n + length - 1], (int(ids[row]), int(versions[row]), start)
                copy = seen.setdefault(piece, place) != place
                out.append((*place[:2], start << RUN_BITS | n, key, None if copy else piece))
    columns = list(zip(*out)) or [()] * 5
    kinds = [*(pa.int64(),) * 4, pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "version", "run", "key", "piece"]
    )


def _repeats(rows: pa.Table, length: int) -> tuple[pa.RecordBatch, pa.Table]:
    """Byte ranges covered by repeated strings, and the rows that hold a string not seen before."""
    rows = rows.sort_by([("id", "ascending"), ("version", "ascending"), ("start", "ascending")])
    first = repeated_strings(rows.column("piece").to_pylist(), length)
    start, n = rows.column("start").to_numpy(), rows.column("n").to_numpy()
    begin = np.append(0, np.cumsum(n + length))[:-1]
    row = np.repeat(np.arange(len(n)), n)
    since = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    again = first[begin[row] + since] != begin[row] + since
    # A text may be cut around one place twice, which makes no repeat.
    seen = np.flatnonzero(again)
    origin = first[begin[row[seen]] + since[seen]]
    other = np.searchsorted(begin, origin, "right") - 1
    same = start[other] + origin - begin[other] == start[row[seen]] + since[seen]
    for column in ("id", "version"):
        value = rows.column(column).to_numpy()
        same &= value[other] == value[row[seen]]
    again[seen[same]] = False
    joined = again[1:] & again[:-1] & (row[1:] == row[:-1])
    opens, closes = np.flatnonzero(again & ~np.append(False, joined)[: len(again)]), np.flatnonzero(again & ~np.append(joined, False)[: len(again)])
    at = row[opens]
    ranges = pa.RecordBatch.from_arrays(
        [
            rows.column("id").combine_chunks().take(pa.array(at)), rows.column("version").combine_chunks().take(pa.array(at)),
            pa.array(start[at] + since[opens]), pa.array(start[at] + since[closes] + length),
        ],
        RANGE,
    )
    return ranges, rows.filter(pa.array(np.bincount(row[~again], minlength=len(n)) > 0))


def _compare_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Find repeated strings in pieces sorted by key and place, some whole keys at a time."""
    held: pa.Table | None = None
    for batch in batches:
        run = batch.column("run").to_numpy()
        start, n = pa.array(run >> RUN_BITS), pa.array(run & ((1 << RUN_BITS) - 1))
        table = pa.Table.from_batches([batch]).append_column("start", start).append_column("n", n)
        copies = table.filter(table.column("piece").is_null())
        if copies.num_rows:
            stop = copies.column("start").to_numpy() + copies.column("n").to_numpy() + length - 1
            yield from copies.select(RANGE[:3]).append_column("stop", pa.array(stop)).combine_chunks().to_batches()
        table = table.filter(table.column("piece").is_valid())
        table = table if held is None else pa.concat_tables([held, table])
        key = table.column("key").to_numpy()
        ends = np.append(0, np.cumsum(table.column("n").to_numpy() + length))
        edges = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)]), len(key))
        at = 0
        # The last key may go on in the next batch.
        while len(edges) > 1 and ends[edges[-2]] - ends[at] >= SLAB_BYTES:
            to = int(edges[np.searchsorted(ends[edges], ends[at] + SLAB_BYTES)])
            yield _repeats(table.slice(at, to - at), length)[0]
            at = to
        held = table.slice(at)
        if ends[-1] - ends[at] >= HELD_BYTES:
            # Of a key that many texts have, only strings not seen before are held on to.
            ranges, held = _repeats(held, length)
            yield ranges
    if held is not None and held.num_rows:
        yield _repeats(held, length)[0]


def _cut_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Texts without their ranges, and how much went."""
    out = []
    for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist()):
        kept, at, spans, open_to = [], 0, 0, -1
        for r in sorted(ranges or (), key=lambda r: r["start"]):
            if r["start"] > open_to:
                kept.append(text[at : r["start"]])
                spans += 1
            at = open_to = max(open_to, r["stop"])
        kept = b"".join((*kept, text[at:]))
        out.append((len(text), len(text) - len(kept), spans, kept))
    columns = list(zip(*out)) or [()] * 4
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every string of ``length`` bytes that also starts earlier from ``docs`` (doc_id, text).

    Earlier means in a document of smaller doc_id, or before it in the same one. Strings
    are judged on the texts as given, and may overlap. A null text counts as empty and a
    null doc_id as smaller than all others. Rows equal in both are one document, so none
    is a repeat of another; rows that only share an id are told apart by their text.

    Returns doc_id, n_bytes, n_removed, n_spans (separate stretches removed) and kept, the
    bytes left, which may end within a character. ``length`` is a multiple of 50.
    """
    # Both joins below use these columns and this key, so texts are shuffled once.
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    version = F.xxhash64("text").alias("version")
    runs = texts.mapInArrow(
        lambda batches: (_runs_of_batch(b, length) for b in batches),
        "id long, key long, run long",
    )
    # Only one run of a key and batch is compared by key; the rest are dealt out evenly.
    met = Window.partitionBy(F.when(F.expr("run & 1 = 1"), F.col("key")).otherwise(F.xxhash64("id", "run"))).orderBy("key")
    found = (
        runs.withColumn("met", F.lag("key").over(met).isNotNull() | F.lead("key").over(met).isNotNull())
        .where("run & 2 = 2 or met")
        .groupBy("id")
        .agg(F.collect_list(F.struct(F.shiftright("run", 2).alias("run"), "key")).alias("runs"))
    )
    pieces = texts.join(found, "id").select("id", version, "text", "runs").mapInArrow(
        lambda batches: (_pieces_of_batch(b, length) for b in batches),
        "id long, version long, run long, key long, piece binary",
    )
    dealt = pieces.withColumn("key", F.when(F.col("piece").isNull(), F.xxhash64("id", "run")).otherwise(F.col("key")))
    ranges = (
        dealt.repartition("key")
        .sortWithinPartitions("key", "id", "version", "run")
        .mapInArrow(lambda batches: _compare_pieces(batches, length), "id long, version long, start long, stop long")
        .groupBy("id")
        .agg(F.collect_list(F.struct("version", "start", "stop")).alias("ranges"))
    )
    own = F.filter("ranges", lambda r: r["version"] == F.xxhash64("text")).alias("ranges")
    return texts.join(ranges, "id", "left").select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "text", own).mapInArrow(
        lambda batches: map(_cut_batch, batches), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that stood earlier from all documents, and digest the rest."""
    return remove_repeats(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
