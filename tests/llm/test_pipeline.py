"""The stages of the corpus pipeline and the queries on invented rows."""

from __future__ import annotations

import base64
import hashlib
import random

import corpus_pipeline
from cadastro.llm import queries

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed, n=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def test_an_id_used_twice_costs_no_other_text(spark):
    one, own, other = words(1), words(2), words(3)
    rows = [(3, one), (5, one), (5, own), (5, own), (None, one), (None, other), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], DOC)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    kept = [(3, one), (5, own), (None, one), (None, other), (7, None)]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(kept, key=str)


def test_pages_without_an_id_come_back(spark, scratch):
    pages = [(1, "u", "<p>é</p>"), (2, "u", "<p>é</p>"), (None, "u", "<p>é</p>"), (None, None, "other"), (3, "u", None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = [tuple(r) for r in queries.page_archive(spark, scratch).collect()]

    def row(page, html, kind="response", refers=None):
        body = (html or "").encode()
        return page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), kind, refers

    expected = [row(1, pages[0][2], "revisit", 2), row(2, pages[0][2]), row(None, pages[0][2]), row(None, "other"), row(3, None)]
    assert sorted(found, key=str) == sorted(expected, key=str)
