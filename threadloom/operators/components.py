"""Connected components of large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.session import materialize


def smallest_connected(links: DataFrame) -> DataFrame:
    """``node, smallest``: for every node of ``links`` (a, b) the smallest node it is connected to.

    Each turn hangs a node's larger neighbours below its smallest one, then its smaller
    neighbours and itself, until only stars are left. Connections stay intact, and the
    number of turns grows with the logarithm of the number of nodes, not with the length of
    chains. A node's neighbours are never gathered in one row.
    """
    pair = F.struct(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    links = materialize(links.where("a <> b").select(pair.alias("pair")).distinct().select("pair.*"))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("to").alias("smallest")).unionByName(
                links.select(F.col("to").alias("node"), F.col("to").alias("smallest")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min(F.least("node", "to")).alias("least"))
        hung = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        hung = materialize(hung.distinct())
        least = hung.groupBy("node").agg(F.min("to").alias("least"))
        rest = hung.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = materialize(rest.unionByName(least.withColumnRenamed("least", "to")).distinct())
