"""Interleaving sources by target weights with a Pfair schedule.

Each source's documents form blocks. With weights that are whole numbers of blocks per
period, the k-th block of a source with weight w may start at slot floor(k * D / w) and
must be done by slot ceil((k + 1) * D / w), D being the sum of the weights. Taking the
earliest deadline among the blocks that may start keeps every source within one block
of its exact share at every slot.

The schedule repeats each period until a source runs out; from the next period on the
others share its place in proportion to their weights. So only one period per set of
sources still running is scheduled, whatever the number of documents, and each document
computes its own place from its rank in its source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.tables import ranked_within, read

BLOCK = 16
PERIOD = 200

# One period by earliest deadline: per slot the source that is served, and how many
# blocks each source has had before.
PERIOD_SQL = """
aggregate(
  sequence(0, cast(total as int) - 1),
  named_struct(
    'had', transform(share, x -> 0),
    'slots', cast(array() as array<struct<source_number: int, had: array<int>>>)),
  (state, slot) -> element_at(transform(
    array(array_min(transform(share, (w, i) -> if(
      state.had[i] < w and floor(state.had[i] * total / w) <= slot,
      named_struct('deadline', ceil((state.had[i] + 1) * total / w), 'source_number', i),
      null))).source_number),
    served -> named_struct(
      'had', transform(state.had, (n, i) -> if(i = served, n + 1, n)),
      'slots', concat(state.slots, array(named_struct('source_number', served, 'had', state.had))))), 1),
  state -> state.slots)
"""


def tempered_weights(docs: DataFrame, power: float = 0.5, period: int = PERIOD) -> DataFrame:
    """Weights per source in proportion to its document count to the ``power``.

    A power below 1 gives small sources more than their share. Weights are whole, at
    least 1, and add up to about ``period``. Returns source and weight.
    """
    counts = docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("size"))
    whole = counts.agg(F.sum("size").alias("whole"))
    return counts.join(F.broadcast(whole)).select(
        "source", F.greatest(F.lit(1), F.round(period * F.col("size") / F.col("whole"))).cast("int").alias("weight")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, block: int = BLOCK, carried: tuple[str, ...] = ()) -> DataFrame:
    """Place every row of ``docs`` (doc_id, source) in one mixed order.

    ``weights`` has source and weight, a whole number of blocks per period; a source
    that it does not name, or gives no positive weight, has weight 1. Its sources and
    those of ``docs`` are few enough for one row. A null source is a source of its own.
    Returns doc_id, source, weight and position, from 0 without gaps, and the columns
    ``carried``. Equal rows get places of their own.
    """
    named = docs.select(F.col("doc_id").cast("long"), "source", F.to_json(F.struct("source")).alias("name"), *carried)
    given = weights.groupBy(F.to_json(F.struct("source")).alias("name")).agg(F.max("weight").alias("weight"))
    sources = named.groupBy("name").agg(F.count("*").alias("docs")).join(given, "name", "left").select(
        "name", "docs", F.greatest(F.coalesce("weight", F.lit(1)), F.lit(1)).cast("int").alias("weight")
    )
    table = (
        sources.agg(F.array_sort(F.collect_list(F.struct("name", "docs", "weight"))).alias("sources"))
        .withColumn("periods", F.expr(f"transform(sources, s -> ceil(ceil(s.docs / {block}) / s.weight))"))
        .where(F.size("sources") > 0)
    )
    # ``until`` is the first period without one of the sources running so far.
    slots = (
        table.withColumn("until", F.explode(F.array_distinct("periods")))
        .withColumn("share", F.expr("transform(sources, (s, i) -> if(periods[i] >= until, s.weight, 0))"))
        .withColumn("total", F.expr("aggregate(share, 0L, (a, w) -> a + w)"))
        .select("until", "sources", F.explode(F.expr(PERIOD_SQL)).alias("slot"))
        .selectExpr(
            "until", "sources[slot.source_number].name as name", "slot.had[slot.source_number] as turn", "slot.had as had"
        )
    )
    own = table.select(
        "sources", "periods", F.explode("sources").alias("own")
    ).selectExpr("own.name as name", "own.weight as weight", "sources", "periods")
    placed = (
        ranked_within(named, "name", ["doc_id"])
        .join(F.broadcast(own), "name")
        .withColumn("period", F.expr(f"rank div {block} div weight"))
        .withColumn("turn", F.expr(f"cast(rank div {block} % weight as int)"))
        .withColumn("until", F.expr("array_min(filter(periods, p -> p > period))"))
        .join(F.broadcast(slots), ["until", "name", "turn"])
    )
    # Documents of every source in the slots before, then those before this one in its block.
    before = f"""aggregate(
        zip_with(sources, had, (s, h) -> least(s.docs, {block} * (s.weight * period + h))), 0L, (a, n) -> a + n)"""
    return placed.selectExpr("doc_id", "source", "weight", f"{before} + rank % {block} as position", *carried)


def in_mixed_order(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The rows of ``docs`` sorted by their place in the mix, with the same columns.

    Rows travel whole instead of being looked up by doc_id, so repeated rows and rows
    without one stay as they are.
    """
    rows = docs.select("doc_id", "source", F.struct("*").alias("whole_row"))
    return mix_sources(rows, weights, carried=("whole_row",)).orderBy("position").select("whole_row.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in one order that mixes their sources by tempered weights."""
    docs = read(spark, sf_dir, "documents")
    return mix_sources(docs, tempered_weights(docs))
