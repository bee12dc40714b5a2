"""Quality scores for texts from a byte-level convolutional network.

The network learns from labelled texts (1 good, 0 bad) and scores whole texts: windows
that overlap cover every byte, and their class scores are averaged into one
probability. Only the text is an input of a score.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.convnet import ByteConvNet
from threadloom.llm.samples import labelled_windows
from threadloom.llm.tables import read

KEEP_FROM = 0.3
WINDOW = 256
TRAINING_TEXTS = 6000


def train_quality(labelled: DataFrame, max_texts: int = TRAINING_TEXTS, windows_per_text: int = 4) -> ByteConvNet | None:
    """A network fitted on at most ``max_texts`` rows of (doc_id, text, label).

    The sample is a fixed pseudo-random choice by id, so the same rows give the same
    network. None when no row has a label of 0 or 1.
    """
    windows, labels = labelled_windows(labelled.where(F.col("label").isin(0, 1)), WINDOW, max_texts, windows_per_text)
    if not len(labels):
        return None
    return ByteConvNet(["0", "1"], window=WINDOW).fit(windows, labels.astype(int))


def score_quality(docs: DataFrame, model: ByteConvNet | None, threshold: float = KEEP_FROM) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score and predicted.

    A null text counts as empty; an empty text scores 0, as it has nothing to keep.
    Without a model every other text scores 0.5. Other columns are not read.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = model.probabilities(texts)[:, 1] if model else [0.5] * len(texts)
            score = [float(p) if t else 0.0 for p, t in zip(found, texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scores, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; one fold in five is held out from training."""
    docs = read(spark, sf_dir, "documents")
    labels = read(spark, sf_dir, "labels").where((fold("doc_id", 5) != 0) & F.col("quality").isin(0, 1))
    # The sample is chosen among the labels, so that only its texts are looked up.
    chosen = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen.limit(TRAINING_TEXTS)), "doc_id")
    return score_quality(docs, train_quality(labelled)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted"
    )
