"""Turns a table of documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept. Its result is written to
the shared checkpoint folder before the next begins, so a lost executor costs at most
the work of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from threadloom.llm import language, line_templates, mixing, near_duplicates, packing
from threadloom.llm.tables import read, stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, as learned from labelled ones."""
    return language.keep_identified(docs, language.train_language(language.training_rows(docs)))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that other documents have already."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that gives small sources more than their share."""
    return mixing.in_mixed_order(docs, mixing.tempered_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences that follow the mixed order."""
    return packing.pack_in_order(docs, packing.vocabulary_file())


STAGES = [
    ("identify language", identify_language),
    ("drop recurring lines", drop_recurring_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
