"""Plain text output: one line per row, appended beside the topic writes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def append_lines(rows: DataFrame, line: Column, folder: str, run: str | None = None) -> None:
    """Append one text line per row to the text files under ``folder``.

    Lines must hold no line break (see ``functions.text.row_text``). Each run adds
    new files, so a rerun appends again rather than replacing. With ``run``, they go to a
    partition of that name, by which the lines of one run can be read.
    """
    if run is None:
        rows.select(line.alias("value")).write.mode("append").text(folder)
    else:
        rows.select(line.alias("value"), F.lit(run).alias("run")).write.mode("append").partitionBy("run").text(folder)


def read_lines(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The appended lines, one row per line, column ``line``; only those of ``run`` if given."""
    lines = spark.read.text(folder)
    return (lines if run is None else lines.where(F.col("run") == run)).select(F.col("value").alias("line"))
