"""Language identification on a table without a single label."""

from text_tables import table  # a fixture

from threadloom.llm.language import keep_identified, train_language, training_rows


def test_texts_stay_without_a_model(table):
    docs = table([(1, "Hello", None), (2, "12 ?", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    kept = keep_identified(docs, train_language(training_rows(docs)))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}
