"""The pipeline: stages keep the documents' columns and pass on what they kept."""

import sys
from pathlib import Path

from local_tables import data_root
from text_tables import table, words  # fixtures

from threadloom.llm import mixing, near_duplicates
from threadloom.llm.tables import read

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


def test_stage_by_stage(spark, sf_dir):
    docs = read(spark, sf_dir, "documents")
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).checkpoint()
        assert docs.columns == columns and 0.7 * count < docs.count() <= count
        count = docs.count()
    packed = corpus_pipeline.run(spark, sf_dir)
    assert packed.select("doc_id").distinct().count() == count


def test_odd_table(spark):
    assert corpus_pipeline.run(spark, f"{data_root()}/odd").count() > 0


def test_repeated_rows_and_missing_ids(spark, tmp_path, table, words):
    # Made-up texts: one five times over, one with and without an id, two without any.
    texts = [(1, 1)] * 5 + [(2, 2), (None, 2), (None, 3), (None, 4), (5, 5)]
    rows = [(i, words(seed, 120), "en", "web", 0, "x") for i, seed in texts] + [(None, None, None, None, None, None)]
    docs = table(rows, "doc_id long, text string, lang string, source string, n_chars int, recurring string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "recurring"], name
        if name == "drop near duplicates":
            assert sorted(str(r.doc_id) for r in docs.where("text <> ''").collect()).count("1") == 1
            left = docs.count()
    assert docs.count() == left
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.where("piece = 0").count() == left


def test_mixing_neither_multiplies_nor_loses_rows(table):
    docs = table([(1, "t", "a")] * 5 + [(None, "u", "b"), (7, None, None)], "doc_id long, text string, source string")
    mixed = mixing.in_mixed_order(docs, mixing.tempered_weights(docs))
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))


def test_one_row_of_each_class_stays(table, words):
    rows = [(1, words(1, 80))] * 5 + [(2, words(2, 80)), (None, words(3, 80)), (None, words(3, 80)), (None, words(4, 80))]
    kept = near_duplicates.one_per_class(table(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "None", "None"]
