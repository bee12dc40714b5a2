"""Dense positions in a sort order, computed without funnelling rows into one task.

A ``row_number()`` window without a partition key, or over a key that holds a third of
the rows, sorts all of those rows in a single task. Instead the rows are range
partitioned and sorted by the full key (Spark samples the key to cut balanced ranges,
so one large group spreads over many tasks), each task numbers its own rows, and a
per-task count table - one row per partition, so its size is bounded by the partition
count - turns those local numbers into global ones. Positions within a group are the
global position minus the group's first position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from threadloom.session import materialize

_LOW_BITS = (1 << 33) - 1


def _key(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_ordinal(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """Add ``name``: the row's place from 1 in ``order`` over the whole DataFrame.

    ``order`` must be total (end it with a unique column). The sorted, numbered rows
    are checkpointed to the shared checkpoint folder so that both the count pass and
    the numbering pass see the same rows even when an executor is lost.
    """
    numbered = materialize(
        df.orderBy(*[_key(c) for c in order]).withColumn("_mid", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    # One row per sort partition: how many rows precede it.
    offsets = (
        numbered.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_before")
    )
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_before") + local + F.lit(1))
        .drop("_mid", "_part", "_before")
    )


def ordinal_within(
    df: DataFrame, group: list[str], order: list[str | Column], name: str = "position"
) -> DataFrame:
    """Add ``name``: the row's place from 1 within its ``group`` in ``order``.

    Groups are contiguous in the global order, so a group's first global position is
    subtracted. The table of first positions has one row per group; the join to it
    is planned adaptively (broadcast when small, split when a group is hot).
    """
    glob = global_ordinal(df, [*group, *order], "_gpos")
    starts = glob.groupBy(*[F.col(g).alias(f"_group_{g}") for g in group]).agg(F.min("_gpos").alias("_start"))
    same = F.lit(True)
    for g in group:  # NULL is a group like any other
        same = same & F.col(g).eqNullSafe(F.col(f"_group_{g}"))
    return (
        glob.join(starts, same, "inner")
        .withColumn(name, F.col("_gpos") - F.col("_start") + F.lit(1))
        .drop("_gpos", "_start", *[f"_group_{g}" for g in group])
    )


def first_k_within(
    df: DataFrame, group: list[str], order: list[str | Column], k: int, name: str = "slot"
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    For small ``k`` a ranking window is cheapest: Spark applies the limit per map
    partition before the shuffle (a group-limit pre-pass), so a hot group ships at
    most ``k`` rows from each task. Large ``k`` uses the balanced ordinal above.
    """
    if k <= 0:
        return df.withColumn(name, F.lit(None).cast("long")).limit(0)
    if k <= 1000:
        w = Window.partitionBy(*group).orderBy(*[_key(c) for c in order])
        return df.withColumn(name, F.row_number().over(w).cast("long")).where(
            F.col(name) <= F.lit(k)
        )
    return ordinal_within(df, group, order, name).where(F.col(name) <= F.lit(k))
