"""Document fingerprints as invertible Bloom lookup tables of passage digests.

A text is cut into passages: its lines, in pieces of at most 100 characters. Each
passage's digest goes into one cell of each of three tables; a cell holds how many
digests it has, their XOR and the XOR of their check values. Subtracting the tables of
two texts cancels what they share. A cell left with one digest reveals it; taking that
digest out of the other two tables uncovers more (peeling). If cells remain, the pair is
compared again with larger tables. The passages recovered are exactly those that differ.

Cells are rows, and the rows of a document stay in the partition that its text is in, so
building, subtracting and peeling are aggregations without a shuffle of their own.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.tables import read, stored

PASSAGE = r"[^\n]{1,100}"
TABLES = 3
ROUNDS = 2
# Rows whose cells one task holds, unless that takes over MAX_RANGES tasks.
RANGE_ROWS = 1_000
MAX_RANGES = 10_000
CELL = ["bucket", "row", "pair", "size", "cell"]
RECOVERED = -1


def passages(text: str | Column) -> Column:
    """The set of digests of a text's passages."""
    found = F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(PASSAGE), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _cell(digest: Column, table: int, size: Column) -> Column:
    return (F.pmod(F.xxhash64(digest, F.lit(table)), size) + table * size).cast("int")


def sketch_text(digests: str) -> Column:
    """A sketch folded into one cell, as hexadecimal text: count, digests and check values.

    Two texts have the same one if their passages are the same.
    """
    fold = F.aggregate(
        digests,
        F.struct(F.lit(0).cast("long").alias("digest"), F.lit(0).cast("long").alias("check")),
        lambda cell, d: F.struct(
            cell["digest"].bitwiseXOR(d).alias("digest"), cell["check"].bitwiseXOR(_check(d)).alias("check")
        ),
    )
    return F.lower(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in (F.size(digests).cast("long"), fold["digest"], fold["check"]))))


def next_in_order(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` (doc_id, text) the text of the next row by descending doc_id.

    The first row follows the last. Ids are cut into ranges of about equal counts, and
    each range is sorted by itself, in a task of its own; the largest row of a range is also
    given to the range above it, as the row that follows there. Also adds ``bucket`` and
    ``row``, which tell rows apart; the result is partitioned by ``bucket``. Ranges grow in
    number with the rows, as what a task holds later grows with the rows of its range.
    """
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(MAX_RANGES, max(2, shuffles, -(-docs.count() // RANGE_ROWS)))
    cuts = docs.agg(
        F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges), F.max("doc_id")
    ).first()
    ends = sorted({*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])}) or [0]
    bounds = F.array(*map(F.lit, ends)) if len(ends) < 3 else F.from_json(F.lit(str(ends)), "array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(ends).bit_length()))))
    # Binary search: how many ranges end below this id.
    bucket = F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when((at + step <= len(ends)) & (F.try_element_at(bounds, at + step) < F.col("doc_id")), at + step)
        .otherwise(at),
    )
    above = F.when(F.get(bounds, F.col("own")) == F.col("doc_id"), (F.col("own") + 1) % len(ends))
    dealt = docs.withColumn("own", bucket).withColumn(
        "bucket", F.explode(F.array_compact(F.array(F.col("own"), F.when(above.isNotNull(), above + len(ends)))))
    )
    # Buckets from len(ends) on mark the copies given to the range above.
    dealt = dealt.withColumn("follows", F.col("bucket") >= len(ends))
    # Never null, so that joins on it add no filter and can share the shuffle below.
    dealt = dealt.withColumn("bucket", F.coalesce(F.col("bucket") % len(ends), F.lit(0)))
    # The tie is a column, so that both windows share one sort.
    ranged = dealt.repartitionById(len(ends), "bucket").withColumn("tie", F.xxhash64("text"))
    order = Window.partitionBy("bucket").orderBy("follows", F.desc("doc_id"), "tie")
    return (
        ranged.withColumn("next_text", F.lead("text").over(order))
        .withColumn("row", F.row_number().over(order))
        .where(~F.col("follows"))
        .drop("own", "follows", "tie")
    )


def _emit(rows: DataFrame, cells: Column) -> DataFrame:
    """Cells summed over the entries that each row emits; empty cells go."""
    return (
        rows.select("bucket", "row", "pair", "size", F.explode(cells).alias("c"))
        .select("bucket", "row", "pair", "size", "c.*")
        .groupBy(*CELL)
        .agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
        .where("n <> 0 or digest <> 0 or check <> 0")
    )


def _entry(cell: Column, n: Column, digest: Column, check: Column) -> Column:
    return F.struct(cell.alias("cell"), n.alias("n"), digest.alias("digest"), check.alias("check"))


def differing_passages(pairs: DataFrame) -> DataFrame:
    """Subtract and peel the sketches of ``pairs`` (bucket, row, pair, size, left, right).

    ``left`` and ``right`` are digest sets and ``size`` is the cells per table. Returns
    bucket, row, pair, ``differing`` (digests recovered) and ``stuck`` (cells left). A
    pair without differences has no row.
    """
    signed = F.concat(
        F.transform("left", lambda d: F.struct(d.alias("digest"), F.lit(1).cast("long").alias("n"))),
        F.transform("right", lambda d: F.struct(d.alias("digest"), F.lit(-1).cast("long").alias("n"))),
    )
    size, digest = F.col("size"), F.col("digest")
    entries = pairs.select("bucket", "row", "pair", "size", F.inline(signed))
    cells = _emit(entries, F.array(*(_entry(_cell(digest, t, size), F.col("n"), digest, _check(digest)) for t in range(TABLES))))
    for turn in range(ROUNDS * TABLES):
        table = turn % TABLES
        single = (
            (F.floor(F.col("cell") / size) == table) & (F.abs("n") == 1) & (F.col("check") == _check(digest))
        )
        # One table at a time, so that no digest is taken out twice.
        taken = [_entry(F.lit(RECOVERED), F.lit(1).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"))] + [
            _entry(_cell(digest, t, size), -F.col("n"), digest, F.col("check")) for t in range(TABLES) if t != table
        ]
        cells = _emit(
            cells, F.when(single, F.array(*taken)).otherwise(F.array(_entry(F.col("cell"), F.col("n"), digest, F.col("check"))))
        )
    return cells.groupBy("bucket", "row", "pair").agg(
        F.coalesce(F.max(F.when(F.col("cell") == RECOVERED, F.col("n"))), F.lit(0)).alias("differing"),
        F.count(F.when(F.col("cell") != RECOVERED, 1)).alias("stuck"),
    )


def _table_size(left: str, right: str, factor: int) -> Column:
    """A power of two of at least ``factor`` cells for each passage of either text."""
    many = F.greatest(F.lit(4), F.size(left) + F.size(right)) * factor
    return F.pow(F.lit(2), F.ceil(F.log2(many))).cast("int")


def likeness(pairs: DataFrame) -> DataFrame:
    """Add to ``pairs`` (bucket, row, pair, left, right) the ``likeness`` of their sketches.

    It is the share of the two texts' passages that both have (intersection over union),
    and 1 for two texts without any. Pairs whose peeling gets stuck are tried again, with
    tables eight times as large each time, until none is left. Also returns the rows'
    other columns but ``left`` and ``right``. The result is written once.
    """
    own = [c for c in pairs.columns if c not in ("left", "right")]
    factor, done = 1, []
    while True:
        sized = pairs.withColumn("size", _table_size("left", "right", factor))
        found = differing_passages(sized)
        both = F.size("left") + F.size("right")
        share = F.when(both == 0, 1.0).otherwise((both - F.col("differing")) / (both + F.col("differing")))
        stuck = F.col("stuck") > 0
        tried = stored(
            pairs.join(found, ["bucket", "row", "pair"], "left")
            .fillna(0, ["differing", "stuck"])
            .select(
                *own, F.when(~stuck, share).alias("likeness"),
                F.when(stuck, F.col("left")).alias("left"), F.when(stuck, F.col("right")).alias("right"),
            ),
            "sketch-pairs",
        )
        done.append(tried.where("likeness is not null").drop("left", "right"))
        pairs, factor = tried.where("likeness is null").drop("likeness"), factor * 8
        if pairs.isEmpty():
            break
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs`` (doc_id, text) and of an edited version.

    The edit replaces the last half of a text, rounded down, by as many first characters
    of the text next by descending doc_id, or by all of it if it is shorter. A null text
    counts as empty. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and the likeness to the edited and to the next text.
    """
    rows = next_in_order(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    sketched = rows.select(
        "bucket", "row", "doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
        passages("text").alias("own_set"), passages("next_text").alias("next_set"),
    ).withColumn("edited_set", passages("edited"))
    described = F.struct("n_chars", F.sha2("edited", 256).alias("edited_sha256"), sketch_text("own_set").alias("fingerprint"),
                         sketch_text("edited_set").alias("edited_fingerprint"))
    pairs = sketched.select(
        "bucket", "row", "doc_id", F.col("own_set").alias("left"),
        F.inline(F.array(
            F.struct(F.lit(0).alias("pair"), F.col("edited_set").alias("right"), described.alias("about")),
            F.struct(F.lit(1).alias("pair"), F.col("next_set").alias("right"), F.lit(None).alias("about")),
        )),
    )
    compared = likeness(pairs)
    return (
        compared.groupBy("bucket", "row", "doc_id")
        .agg(
            F.max("about").alias("about"),
            F.max(F.when(F.col("pair") == 0, F.col("likeness"))).alias("near_edited"),
            F.max(F.when(F.col("pair") == 1, F.col("likeness"))).alias("near_next"),
        )
        .select("doc_id", "about.*", "near_edited", "near_next")
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and its edited version."""
    return fingerprint_edits(read(spark, sf_dir, "documents"))
