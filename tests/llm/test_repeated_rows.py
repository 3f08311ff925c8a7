"""Archives and token ids of repeated rows and of long texts without an id, all made up here."""

import re

from formline.llm import bpe, warc


def test_repeated_pages_are_archived_as_they_came(spark, tmp_path):
    rows = [(1, "u", "<p>a</p>"), (3, "u", "<p>a</p>"), (3, "u", "<p>a</p>"), (4, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/archive")
    got = sorted((r.page_id, r.record_type, r.refers_to) for r in warc.archived_pages(spark, f"{tmp_path}/archive").collect())
    assert got == [(1, "revisit", 3), (3, "response", None), (3, "response", None), (4, "response", None)]
    assert sorted(map(tuple, warc.original_pages(spark, f"{tmp_path}/archive").collect())) == [(i, h) for i, _, h in rows]
    for r in warc.read_archive(spark, f"{tmp_path}/archive").collect():
        assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r.record)


def test_long_texts_without_an_id_are_encoded(spark, monkeypatch):
    monkeypatch.setattr(bpe.cut_long_texts, "__defaults__", (50, 20))
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in ("one", "two", "three")]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2])], "doc_id long, text string")
    pieces = bpe.cut_long_texts(docs).collect()
    assert sorted(r.text for r in pieces if r.doc_id == 7 and r.piece == 0)[0].startswith("three0")
    assert sum(len(r.text) for r in pieces) == sum(map(len, texts))
