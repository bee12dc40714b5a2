"""Packing tokenized documents into sequences of fixed length by bin completion.

How well documents pack depends only on how many there are of each length, so the
search runs on that table (at most one row per length, however many documents there
are). It takes the largest document left, lists the undominated sets of others that
fill its sequence, and branches over them; a branch ends when its waste rules out
beating the best packing so far, which starts as the best-fit one. The result is a list
of fillings with repeat counts; documents are then matched to it by their rank among
those of their length.

Documents that come in a chosen order are packed window by window instead, so that the
sequences, read by their ids, keep it.
"""

import json
import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.tables import ranked_within, read, stored, with_place
from threadloom.operators.ordinal import global_ordinal

CAPACITY = 1024
END_ID = 2
# Consecutive pieces that are packed together where their order counts.
WINDOW = 16_384

# How the vocabulary's byte-level tokenizer splits text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Filling = tuple[int, ...]


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, with the same ids.

    The file writes each byte as one visible character: printable bytes as themselves,
    the others as characters from 256 on, in order. Added tokens keep their ids where
    they stand in a text.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with ``end_id`` and cut the long ones.

    Returns doc_id, piece, start, length, ids_crc32 and the columns ``carried``, which hold
    whole numbers. A null text counts as empty.
    All pieces of a cut document are full but the first. ``tokenizer`` is a file that
    every executor can open.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            out: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    out.append((row, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            rows, *columns = list(zip(*out)) or [()] * 5
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            own = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", *carried)]
            yield pa.RecordBatch.from_arrays(
                [own[0], *[pa.array(c, t) for c, t in zip(columns, types)], *own[1:]],
                ["doc_id", "piece", "start", "length", "ids_crc32", *carried],
            )

    return docs.select(F.col("doc_id").cast("long"), "text", *[F.col(c).cast("long") for c in carried]).mapInArrow(
        cut, ", ".join(["doc_id long, piece int, start long, length long, ids_crc32 long", *[f"{c} long" for c in carried]])
    )


def _fits_into(items: Filling, spaces: Filling) -> bool:
    """Whether ``items`` can be placed within the lengths ``spaces``."""
    if not items:
        return True
    return any(
        items[0] <= s and _fits_into(items[1:], spaces[:i] + (s - items[0],) + spaces[i + 1 :])
        for i, s in enumerate(spaces)
    )


def fillings(counts: np.ndarray, room: int, most: int = 6, depth: int = 3) -> list[Filling]:
    """Undominated ways to fill ``room`` with lengths that ``counts`` has, least waste first.

    Each begins with up to ``depth`` chosen lengths and is completed best-fit. One is
    dominated if its items would fit into the places of another's. At most ``most``.
    """
    found: dict[Filling, int] = {}

    def extend(chosen: Filling, left: int) -> None:
        sizes = np.flatnonzero(counts[: left + 1])
        sizes = sizes[::-1][: 4 * most].tolist()
        sizes = [s for s in sizes if (not chosen or s <= chosen[-1]) and counts[s] > chosen.count(s)]
        if not sizes:
            found[chosen] = left
            return
        for size in sizes if len(chosen) < depth else sizes[:1]:
            extend((*chosen, size), left - size)
            if len(found) > 40 * most:
                return

    extend((), room)
    kept: list[Filling] = []
    for filling in sorted(found, key=lambda f: (found[f], len(f), [-x for x in f])):
        if len(kept) == most:
            break
        if len(filling) > 6 or not any(_fits_into(filling, k) for k in kept):
            kept.append(filling)
    return kept


def _best_fit(counts: np.ndarray, room: int) -> Filling:
    """The largest lengths that fit, one after the other."""
    chosen: list[int] = []
    while room > 0:
        size = room
        while size and counts[size] <= chosen.count(size):
            size -= 1
        if not size:
            break
        chosen.append(size)
        room -= size
    return tuple(chosen)


def _take(counts: np.ndarray, largest: int, filling: Filling) -> tuple[np.ndarray, int]:
    """Counts after filling as many sequences this way as there are documents for."""
    used = np.bincount((largest, *filling), minlength=len(counts))
    times = int((counts[used > 0] // used[used > 0]).min())
    return counts - times * used, times


def complete_bins(counts: np.ndarray, capacity: int, max_nodes: int = 3000) -> list[tuple[Filling, int]]:
    """Fillings with repeat counts that place ``counts[length]`` documents of each length.

    Branch and bound over the fillings of the largest document's sequence. ``max_nodes``
    bounds the search, never what is packed: the best packing found so far is complete.
    """
    counts = np.asarray(counts, dtype=np.int64).copy()
    counts[0] = 0
    tokens = int(counts @ np.arange(len(counts)))
    least = max(-(-tokens // capacity), int(counts[capacity // 2 + 1 :].sum()))

    def best_fit_all(left: np.ndarray) -> list[tuple[Filling, int]]:
        plan = []
        while left.any():
            largest = int(np.flatnonzero(left)[-1])
            rest = left.copy()
            rest[largest] -= 1
            filling = _best_fit(rest, capacity - largest)
            left, times = _take(left, largest, filling)
            plan.append(((largest, *filling), times))
        return plan

    best = best_fit_all(counts)
    fewest, nodes = sum(t for _, t in best), 0
    stack: list[tuple[np.ndarray, tuple | None, int, int]] = [(counts, None, 0, 0)]
    while stack and fewest > least and nodes < max_nodes:
        left, chosen, bins, waste = stack.pop()
        nodes += 1
        if waste > (fewest - 1) * capacity - tokens:
            continue
        if not left.any():
            if bins < fewest:
                fewest, best = bins, []
                while chosen:
                    chosen, step = chosen
                    best.append(step)
            continue
        largest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[largest] -= 1
        for filling in reversed(fillings(rest, capacity - largest)):
            after, times = _take(left, largest, filling)
            spare = (capacity - largest - sum(filling)) * times
            stack.append((after, (chosen, ((largest, *filling), times)), bins + times, waste + spare))
    return best


def place(pieces: DataFrame, plan: Sequence[tuple[Filling, int]], hottest: int) -> DataFrame:
    """Add sequence_id and offset to each piece, following ``plan``."""
    used: dict[int, int] = {}
    slots, sequence = [], 0
    for filling, times in plan:
        offset = 0
        # Places that take the same length in a filling take consecutive runs of ranks.
        for length in filling:
            slots.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    starts = (table[:, 0] << 48) + table[:, 1]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            slot = table[np.searchsorted(starts, (rows["length"].to_numpy() << 48) + rows["rank"].to_numpy(), "right") - 1]
            rows["sequence_id"], rows["offset"] = slot[:, 2] + rows["rank"].to_numpy() - slot[:, 1], slot[:, 3]
            yield rows.drop(columns="rank")

    ranked = ranked_within(pieces, "length", ["doc_id", "piece"], hottest).select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInPandas(
        assign, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. Documents are tokenized once; the pieces are kept in the checkpoint folder.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # one row per length at most
        counts[length] = count
    return place(pieces, complete_bins(counts, capacity), int(counts.max()))


def pack_in_order(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, window: int = WINDOW
) -> DataFrame:
    """Like ``pack``, but sequences follow the order of ``docs``, sorted before or when written.

    Every ``window`` consecutive pieces fill sequences of their own, which costs at most a
    part-filled sequence or so each. Sequences are numbered by their earliest piece.
    """

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("turn", ignore_index=True)
        lengths = rows["length"].to_numpy()
        counts = np.bincount(lengths, minlength=capacity + 1)
        by_length, next_of = np.argsort(lengths, kind="stable"), np.cumsum(counts) - counts
        sequence, offsets, base = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), 0
        for filling, times in complete_bins(counts, capacity, max_nodes=300):
            offset = 0
            for length in filling:
                taken = by_length[next_of[length] : next_of[length] + times]
                sequence[taken], offsets[taken] = base + np.arange(times), offset
                next_of[length] += times
                offset += length
            base += times
        earliest = np.unique(sequence, return_index=True)[1]
        number = np.argsort(np.argsort(earliest))
        rows["sequence_id"], rows["offset"] = rows["window"] * window + number[sequence], offsets
        return rows.drop(columns=["turn", "window", "place"])

    pieces = stored(token_pieces(with_place(docs), tokenizer, capacity, end_id, ("place",)), "token-pieces")
    turns = global_ordinal(pieces, ["place", "piece"], "turn").withColumn("window", F.expr(f"(turn - 1) div {window}"))
    return turns.groupBy("window").applyInPandas(
        fill, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents with the 50,000-entry byte-level vocabulary."""
    return pack(read(spark, sf_dir, "documents"), vocabulary_file())
