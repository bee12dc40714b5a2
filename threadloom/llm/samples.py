"""Bounded training samples of labelled text."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.convnet import cut_windows


def labelled_windows(
    labelled: DataFrame, window: int, max_texts: int, windows_per_text: int
) -> tuple[np.ndarray, np.ndarray]:
    """Byte windows of at most ``max_texts`` rows of (doc_id, text, label), and their labels.

    Rows are chosen, and windows placed in each text, by a hash of the id, so the same rows
    give the same windows however they are partitioned. What reaches
    the driver is at most ``max_texts * windows_per_text`` pieces of ``window`` characters.
    """
    # Little more than the share that is kept gets as far as the sort.
    share = min(1.0, max_texts / max(1, labelled.where(F.col("label").isNotNull()).count()))
    places = F.transform(
        F.sequence(F.lit(1), F.lit(windows_per_text)),
        lambda k: F.substring(
            F.col("text"),
            (F.pmod(F.xxhash64("doc_id", k), F.greatest(F.length("text") - window, F.lit(0)) + 1) + 1).cast("int"),
            F.lit(window),
        ),
    )
    chosen = (
        labelled.where(F.col("label").isNotNull() & (F.length("text") > 0) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1))
        .select(F.xxhash64("doc_id").alias("place"), "label", places.alias("pieces"))
        .orderBy("place", "label", "pieces")
        .limit(max_texts)
        .collect()
    )
    pieces = [p.encode()[:window] for row in chosen for p in row.pieces]
    labels = np.array([row.label for row in chosen for _ in row.pieces])
    return cut_windows(pieces, window, 0)[0], labels
