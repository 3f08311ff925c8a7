"""Stages of the corpus pipeline on rows without an id and on repeated rows, all made up here."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(name):
    return " ".join(f"{name}{k}" for k in range(60))


def test_good_documents_without_an_id_stay(spark):
    rows = [(1, prose("a"), "en", "s", 1), (None, prose("b"), "en", "s", 1), (None, "too short", "en", "s", 1), (2, None, None, None, None)]
    kept = corpus_pipeline.keep_good(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.text for r in kept.collect()) == [prose("a"), prose("b")] and kept.columns[0] == "doc_id"


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, prose("a"), "en", "s", 1)] * 3 + [(2, prose("a"), "en", "s", 1), (3, prose("b"), None, "s", 1)]
    rows += [(None, prose("c"), "en", "s", 1)] * 2 + [(None, prose("b"), "en", "s", 1), (4, None, "en", "s", None)]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(1, prose("a")), (3, prose("b")), (4, None), (None, prose("c"))]


def test_personal_data_is_masked_in_each_row_without_an_id(spark):
    rows = [(None, "ask a@b.example", "en", "s", 1), (None, "or write to c@d.example now", "en", "s", 1)]
    masked = corpus_pipeline.mask_personal_data(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.text, r.doc_id) for r in masked.collect()) == [("ask [EMAIL]", None), ("or write to [EMAIL] now", None)]
