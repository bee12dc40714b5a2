"""Language identification by a byte convolutional network.

Filters of two widths slide over windows of a fixed number of bytes; max pooling and a
softmax give each window's language scores, and a text's scores are the mean over the
windows that cover it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.convnet import ByteConvNet
from threadloom.llm.text_quality import fold
from threadloom.llm.samples import labelled_windows
from threadloom.llm.tables import read

UNDETERMINED = "und"
WINDOW = 128
LETTER = r"\p{L}"


def train_language(labelled: DataFrame, max_texts: int = 6000, windows_per_text: int = 3) -> ByteConvNet | None:
    """A network fitted on at most ``max_texts`` rows of (doc_id, text, label).

    Rows without a label or a text are left out; None when none remains.
    """
    windows, labels = labelled_windows(labelled, WINDOW, max_texts, windows_per_text)
    if not len(labels):
        return None
    languages, codes = np.unique(labels, return_inverse=True)
    return ByteConvNet([str(x) for x in languages], window=WINDOW, widths=(2, 4)).fit(windows, codes)


def _identify(texts: pa.Array, model: ByteConvNet | None) -> tuple[list[str], list[float]]:
    """Language and probability of each text; undetermined and 0 where it has no letter."""
    spoken = pc.fill_null(pc.match_substring_regex(texts, LETTER), False).to_pylist()
    data = texts.cast(pa.binary()).to_pylist()
    names, scores = [UNDETERMINED] * len(data), [0.0] * len(data)
    rows = [i for i, has in enumerate(spoken) if has and model]
    if rows:
        found = model.probabilities([data[i] for i in rows])
        for i, p in zip(rows, found):
            names[i], scores[i] = model.classes[int(p.argmax())], float(p.max())
    return names, scores


def identify_language(docs: DataFrame, model: ByteConvNet | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred and score.

    ``lang_pred`` is ``und`` with score 0 for a null text, a text without letters, or
    when there is no model. Other columns are not read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _identify(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: ByteConvNet | None, min_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text is in a language the model knows.

    Every column passes through unchanged. Rows with an undetermined language, or one
    less probable than ``min_score``, go. Without a model every text with a letter stays.
    """
    if model is None:
        return docs.where(F.col("text").rlike(LETTER))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _identify(batch.column("text"), model)
            yield batch.filter(pa.array([n != UNDETERMINED and s >= min_score for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def training_rows(docs: DataFrame) -> DataFrame:
    """Two folds in three of ``docs``, with ``lang`` as the label."""
    return docs.where(fold("doc_id", 3) != 1).select("doc_id", "text", F.col("lang").alias("label"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; one fold in three is held out from training."""
    docs = read(spark, sf_dir, "documents")
    return identify_language(docs, train_language(training_rows(docs))).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"
    )
