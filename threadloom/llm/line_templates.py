"""Removal of lines and passages that recur across documents.

Lines are parsed like log messages by a tree of fixed depth: first by their number of
tokens, then by their leading tokens. Below that, a template is a line with its
variable fields left open. Tokens with a digit are open if two tokens in five stay fixed
words; other lines, such as rows of figures, are compared as they are. A longer line has two
templates, each leaving every second token open, so two lines that differ in one field
share the template in which it is open, whatever the field says.

A passage of more than 50 words that two documents share goes too, wherever it begins
in their lines. Of every 26 consecutive runs of 26 words, the one with the smallest hash
is sampled, so documents that share 51 words share a sample. Only around such samples
are all runs of 51 words compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.shingles import WORD_BYTE, hashed_words, mix, runs_of_words, slabs
from threadloom.llm.tables import read, stored

LEADING = 3
STRIDE = 2
LONG_LINE = 8
SHORT_LINE = 3
# How often a line must occur, by its size: long, short, and under three tokens.
COPIES, SHORT_LINE_COPIES, TINY_LINE_COPIES = 2, 5, 20
# Scripts that put no spaces between words count three characters as a token.
WIDE_TOKEN = 3
NO_ID = -(1 << 63)
FIXED_SHARE = 0.4
PASSAGE = 51
SAMPLE = 26

_TOKEN_BYTE = np.arange(256) > 32
_DIGIT = np.array([chr(b).isdigit() and b < 128 for b in range(256)])
# First bytes of characters from U+3000 to U+DFFF, where those scripts are.
_WIDE = (np.arange(256) >= 0xE3) & (np.arange(256) <= 0xED)
_OPEN = np.uint64(0x2545F4914F6CDD1D)


# Overlapping ranges become one; what is left of a text lies between them.
MERGED_SQL = """
aggregate(
  array_sort(collect_set(struct(start, stop))), cast(array() as array<struct<start: int, stop: int>>),
  (merged, x) -> if(
    size(merged) > 0 and x.start <= element_at(merged, -1).stop,
    concat(slice(merged, 1, size(merged) - 1), array(named_struct(
      'start', element_at(merged, -1).start, 'stop', greatest(element_at(merged, -1).stop, x.stop)))),
    concat(merged, array(x))))
"""
LEFT_SQL = """
cast(aggregate(
  recurring_passages, named_struct('at', 0, 'left', cast('' as binary)),
  (state, x) -> named_struct(
    'at', x.stop, 'left', concat(state.left, substring(cast(text as binary), state.at + 1, x.start - state.at))),
  state -> concat(state.left, substring(cast(text as binary), state.at + 1))) as string)
"""


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``row``, which tells apart texts that have the same doc_id.

    A null doc_id counts as smaller than all others.
    """
    return docs.select(_id().alias("doc_id"), "text", _row().alias("row"))


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def _row() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def recurrence_keys(docs: DataFrame) -> DataFrame:
    """The template keys of every line of ``docs`` (doc_id, text) that has a token.

    Returns doc_id, row, line (from 0), need (how many copies make the line recur) and
    keys. A text's samples for passages have the line -1.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_numpy(), batch.column("row").to_numpy()
            for first, end, data, edges in slabs(pc.utf8_lower(pc.fill_null(batch.column("text"), ""))):
                breaks = np.flatnonzero(data == 10) + 1
                starts = np.sort(np.concatenate([edges[:-1], breaks]), kind="stable")
                # A break at the end of a text opens its last, empty line; both edges stay.
                owner = np.concatenate([np.arange(len(edges) - 1), np.searchsorted(edges, breaks - 1, "right") - 1])
                order = np.lexsort((owner, np.concatenate([edges[:-1], breaks])))
                owner = owner[order]
                number = np.arange(len(owner)) - np.searchsorted(owner, owner, "left")
                yield _lines(ids[first + owner], rows[first + owner], number, *_line_keys(data, np.append(starts, len(data))))
                yield _samples(ids[first:end], rows[first:end], data, edges)

    return _keyed(docs).mapInArrow(parse, "doc_id long, row long, line int, need int, keys array<long>")


def _extreme(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` consecutive values."""
    reach, out = 1, values
    while reach < size:
        step = min(reach, size - reach)
        out = pick(out[:-step], out[step:])
        reach += step
    return out


def _samples(ids: np.ndarray, rows: np.ndarray, data: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """Each text's sampled runs of words: the smallest hash of those in any passage."""
    owner, _, _, word = hashed_words(data, edges, WORD_BYTE)
    sampled, texts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    if len(word) >= PASSAGE:
        least = _extreme(runs_of_words(word, SAMPLE), PASSAGE - SAMPLE + 1, np.minimum)
        inside = owner[PASSAGE - 1 :] == owner[: len(owner) - PASSAGE + 1]
        sampled, texts = least[inside], owner[: len(least)][inside]
        new = np.append(True, (sampled[1:] != sampled[:-1]) | (texts[1:] != texts[:-1]))[: len(sampled)]
        sampled, texts = sampled[new], texts[new]
    having, sizes = np.unique(texts, return_counts=True)
    lists = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(sampled.view(np.int64), pa.int64())
    )
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[having], pa.int64()), pa.array(rows[having], pa.int64()), pa.array(np.full(len(having), -1), pa.int32()),
         pa.array(np.full(len(having), COPIES), pa.int32()), lists],
        ["doc_id", "row", "line", "need", "keys"],
    )


def _line_keys(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens and size per line and, for each line, its templates' keys; a line of few tokens has only the first.

    The size is the number of tokens, or what it would be if every few characters of a
    script without spaces were one.
    """
    lines = len(edges) - 1
    owner, start, end, token = hashed_words(data, edges, _TOKEN_BYTE)
    digits = np.append(0, np.cumsum(_DIGIT[data]))
    number = digits[end] > digits[start]
    tokens = np.bincount(owner, minlength=lines)
    place = np.arange(len(owner)) - (np.cumsum(tokens) - tokens)[owner]
    step = place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    entry, exact = mix(np.where(number, _OPEN, token) + step), mix(token + step)

    def total(chosen: np.ndarray, entry: np.ndarray = entry) -> np.ndarray:
        sums = np.append(np.uint64(0), np.cumsum(np.where(chosen, entry, np.uint64(0)), dtype=np.uint64))
        ends = np.cumsum(tokens)
        return sums[ends] - sums[ends - tokens]

    leaf = mix(total(place < LEADING) + tokens.astype(np.uint64))
    rest = [total((place >= LEADING) & (place % STRIDE == k)) for k in range(STRIDE)]
    keys = [mix(leaf + mix(part + np.uint64(k + 1))) for k, part in enumerate(rest)]
    keys[0] = np.where(tokens < LONG_LINE, mix(leaf + mix(rest[0] + mix(rest[1]))), keys[0])
    whole = mix(total(place >= 0, exact) ^ _OPEN)
    for k in range(STRIDE):
        kept = ~number & ((place < LEADING) | (place % STRIDE == k) | (tokens[owner] < LONG_LINE))
        keys[k] = np.where(np.bincount(owner[kept], minlength=lines) >= FIXED_SHARE * tokens, keys[k], whole)
    wide = np.append(0, np.cumsum(_WIDE[data]))
    size = np.maximum(tokens, (wide[edges[1:]] - wide[edges[:-1]]) // WIDE_TOKEN)
    return tokens, size, np.stack(keys, axis=1).view(np.int64)


def _lines(ids: np.ndarray, rows: np.ndarray, number: np.ndarray, tokens: np.ndarray, size: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    kept = np.flatnonzero(tokens > 0)
    need = np.select([size[kept] >= LONG_LINE, size[kept] >= SHORT_LINE], [COPIES, SHORT_LINE_COPIES], TINY_LINE_COPIES)
    sizes = np.where(tokens[kept] >= LONG_LINE, keys.shape[1], 1)
    taken = keys[kept][np.arange(keys.shape[1])[None, :] < sizes[:, None]]
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(taken, pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[kept], pa.int64()), pa.array(rows[kept], pa.int64()), pa.array(number[kept], pa.int32()), pa.array(need, pa.int32()), lists],
        ["doc_id", "row", "line", "need", "keys"],
    )


def recurring_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) to drop: row and the arrays ``lines`` and ``tiny``.

    A template recurs if two documents have it; one of fewer than eight tokens must
    also occur five times, and one under three twenty times, as short lines meet by
    chance; those are the ``tiny`` ones. The document with the smallest doc_id keeps its lines, the others lose theirs.
    ``samples`` are the text's samples that another document has as well.
    """
    keys = stored(recurrence_keys(docs), "line-templates").select("doc_id", "row", "line", "need", F.explode("keys").alias("key"))
    recurring = (
        keys.groupBy("key", "need")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("copies"))
        .where((F.col("first") < F.col("last")) & (F.col("copies") >= F.col("need")))
        .select("key", "need", "first")
    )
    sample, tiny = F.col("line") < 0, F.col("need") == TINY_LINE_COPIES
    return (
        keys.join(recurring, ["key", "need"])
        .where(sample | (F.col("doc_id") > F.col("first")))
        .groupBy("row")
        .agg(
            F.collect_set(F.when(~sample & ~tiny, F.col("line"))).alias("lines"), F.collect_set(F.when(tiny, F.col("line"))).alias("tiny"),
            F.collect_set(F.when(sample, F.col("key"))).alias("samples"),
        )
    )


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of PASSAGE words around the samples of each text, and their bytes in it."""
    for batch in batches:
        ids, rows, texts = batch.column("doc_id").to_numpy(), batch.column("row").to_numpy(), batch.column("text")
        samples = batch.column("samples")
        for first, end, data, edges in slabs(pc.utf8_lower(texts)):
            owner, _, _, word = hashed_words(data, edges, WORD_BYTE)
            if len(word) < PASSAGE:
                continue
            mine = samples.slice(first, end - first)
            text_of = mix(np.arange(end - first, dtype=np.uint64))
            wanted = mine.flatten().to_numpy().view(np.uint64) ^ np.repeat(text_of, pc.list_value_length(mine).to_numpy())
            found = np.isin(runs_of_words(word, SAMPLE) ^ text_of[owner[: len(word) - SAMPLE + 1]], wanted)
            near = _extreme(found, PASSAGE - SAMPLE + 1, np.maximum)
            at = np.flatnonzero(near & (owner[PASSAGE - 1 :] == owner[: len(near)]))
            # Lower case can differ in length; the words are the same.
            originals = texts.slice(first, end - first).cast(pa.binary()).to_pylist()
            raw, edges = np.frombuffer(b"".join(originals), dtype=np.uint8), np.append(0, np.cumsum([len(x) for x in originals]))
            _, start, stop, _ = hashed_words(raw, edges, WORD_BYTE)
            # Marks after the last word go with it, and so does the space behind them.
            spaces = np.append(np.flatnonzero(raw <= 32), len(raw))
            space = spaces[np.searchsorted(spaces, stop)]
            space = np.minimum(space + (np.append(raw, 10)[space] == 32), edges[owner + 1])
            stop = np.where(space <= np.append(start[1:], len(raw)), space, stop)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first + owner[at]], pa.int64()), pa.array(rows[first + owner[at]], pa.int64()),
                 pa.array(start[at] - edges[owner[at]], pa.int32()), pa.array(stop[at + PASSAGE - 1] - edges[owner[at]], pa.int32()),
                 pa.array(runs_of_words(word, PASSAGE)[at].view(np.int64), pa.int64())],
                ["doc_id", "row", "start", "stop", "key"],
            )


def recurring_passages(docs: DataFrame) -> DataFrame:
    """The passages to cut from ``docs`` (doc_id, row, text, samples): row and ``recurring_passages``.

    They are ranges of bytes that do not overlap. As with lines, the document with the
    smallest doc_id keeps a passage.
    """
    runs = stored(docs.mapInArrow(_passages, "doc_id long, row long, start int, stop int, key long"), "passages")
    recurring = runs.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return (
        runs.join(recurring.select("key", "first"), "key").where("doc_id > first")
        .groupBy("row").agg(F.expr(MERGED_SQL).alias("recurring_passages"))
    )


def _without_lines(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` after the lines in ``gone`` (row, lines) are dropped, with recurring_row and recurring_lines.

    Tiny lines are still there, and ``recurring_tiny`` has what they say.
    """
    gone = gone.select(
        F.col("row").alias("gone_row"), F.col("lines").alias("recurring_lines"), F.col("samples").alias("recurring_samples"),
        F.col("tiny").alias("recurring_tiny"),
    )
    # Split before the join: what a join returns is not computed again for each line.
    split = docs.withColumn("recurring_row", _row()).withColumn("text", F.split("text", "\n", -1))
    rows = split.join(gone, F.col("recurring_row") == F.col("gone_row"), "left").drop("gone_row")
    left = F.array_except(F.sequence(F.lit(0), F.size("text") - 1), "recurring_lines")
    rows = rows.withColumn("recurring_tiny", F.transform("recurring_tiny", lambda i: F.get("text", i)))
    return rows.withColumn("text", F.array_join(
        F.when(F.coalesce(F.size("recurring_lines"), F.lit(0)) == 0, F.col("text")).otherwise(
            F.transform(left, lambda i: F.get("text", i))
        ),
        "\n",
    ))


def drop_recurring_lines(docs: DataFrame, dropped: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines and passages that recur.

    Every row and column stays; a text that loses all its lines is empty, a null text
    stays null. ``dropped`` names a column to add with the number of lines and of
    passages within the other lines that were removed.
    """
    gone = stored(recurring_lines(docs), "recurring-lines")
    sampled = _without_lines(docs.select("doc_id", "text"), gone.where(F.size("samples") > 0)).where("recurring_samples is not null")
    passages = recurring_passages(
        sampled.select(_id().alias("doc_id"), F.col("recurring_row").alias("row"), "text", F.col("recurring_samples").alias("samples"))
    )
    rows = _without_lines(docs, gone).join(passages.withColumnRenamed("row", "recurring_row"), "recurring_row", "left")
    text = F.when(F.col("recurring_passages").isNull(), F.col("text")).otherwise(F.expr(LEFT_SQL))
    # Tiny lines go last: they often stand inside a passage, which is found with them.
    rest = F.filter(F.split(text, "\n", -1), lambda x: ~F.array_contains("recurring_tiny", x))
    text = F.when(F.coalesce(F.size("recurring_tiny"), F.lit(0)) == 0, text).otherwise(F.array_join(rest, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if dropped:
        many = [F.coalesce(F.size(c), F.lit(0)) for c in ("recurring_lines", "recurring_tiny", "recurring_passages")]
        columns.append(sum(many[1:], many[0]).alias(dropped))
    return rows.select(*columns)


def documents_without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without recurring lines and passages, and how many it lost."""
    return drop_recurring_lines(read(spark, sf_dir, "documents").select("doc_id", "text"), "dropped_lines")
