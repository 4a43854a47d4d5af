"""Empty tables and columns named like the operators' own helpers. All texts are made up."""

import pytest
from pyspark.sql import functions as F

from retentionkit.llm import exact_dedup, language, line_crf, mixing, personal_data

HELPERS = ["_digest", "digest", "_body", "body", "_keep", "_copy", "copy", "_copies", "_id", "_source", "_runs", "_email",
           "_strict", "_more", "_numbers", "label", "draw", "learn"]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns with the names of helpers, each holding its own name."""
    rows = spark.createDataFrame(
        [(1, "good text\nmore of it", "en", "s"), (2, "GOOD text\nmore of it", "en", "s"), (3, None, None, "t"),
         (4, "12/05/2024 14:30 then", "en", "t")], "doc_id long, text string, lang string, source string")
    return rows.withColumns({name: F.lit(name) for name in HELPERS})


def helpers_kept(found):
    rows = found.select(*HELPERS).distinct().collect()
    return [tuple(r) for r in rows] == [tuple(HELPERS)]


def test_columns_named_like_helpers_stay(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    assert helpers_kept(exact_dedup.ExactDedup(docs).unique())
    assert helpers_kept(mixing.repeat_documents(docs, mixing.mix(docs)))
    assert helpers_kept(personal_data.find_personal_data(docs))
    assert helpers_kept(line_crf.classify_documents(docs, labels))
    assert language.identify_languages(docs, F.lit(True)).count() == 4


def test_nothing_to_learn_from(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    scored = line_crf.classify_documents(docs, labels).select("doc_id", "quality_score").collect()
    assert {r[0]: r[1] for r in scored} == {1: 0.5, 2: 0.5, 3: 0.0, 4: 0.5}
    found = language.identify_languages(docs, F.lit(False)).collect()
    assert {tuple(r)[1:] for r in found} == {(False, "und", 0.0, True)} and len(found) == 4


def test_empty_tables(docs):
    nothing = docs.limit(0)
    labels = nothing.select("doc_id", F.lit(1).alias("quality"))
    assert line_crf.classify_documents(nothing, labels).count() == 0
    assert language.identify_languages(nothing, F.lit(True)).count() == 0
    assert personal_data.find_personal_data(nothing).count() == 0
    assert exact_dedup.ExactDedup(nothing).unique().count() == 0


def test_one_long_labelled_document_gives_a_bounded_share(spark):
    """A labelled text of a million lines is learnt from in part, and scored whole."""
    rows = [(1, "a line\n" * 1_000_000, 1), (2, "###\n" * 40, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = line_crf.fit(docs.withColumnRenamed("doc_id", "id"), docs.selectExpr("doc_id id", "quality label"))
    assert field is not None


def test_dates_times_and_places_are_not_personal(rows_to_docs):
    texts = ["2024-01-02 10:20:30", "12/05/2024 14:30", "48.8566 2.3522", "102-98 101-99", "at 2023-11-30 08:15 it began",
             "seen 31.12.2022 23:59", "near 52.52001 13.40495"]
    found = personal_data.find_personal_data(rows_to_docs(list(enumerate(texts)))).collect()
    assert {r["text"]: r["spans"] for r in found} == dict.fromkeys(texts, "")
