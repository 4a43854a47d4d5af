"""The pipeline from documents to token ids, and the columns of the corpus jobs."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retentionkit.llm import queries
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_folder('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pipeline_keeps_one_document_of_each_text(spark):
    folder = data_folder("sf0.001")
    docs = {r["doc_id"]: r["text"] for r in queries.documents(spark, folder).collect()}
    found = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in found}
    assert kept <= docs.keys() and len(kept) > len(docs) / 3
    texts = [docs[i].lower() for i in kept]
    assert len(set(texts)) == len(texts)
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in found)


def test_pipeline_of_no_documents(spark, empty_folder):
    assert corpus_pipeline.run(spark, empty_folder).count() == 0


@pytest.mark.parametrize("job, parts, part, columns", [
    (queries.document_languages, 4, 2, ["doc_id", "held_out", "lang_pred", "score", "rejected"]),
    (queries.document_quality, 5, 0, ["doc_id", "held_out", "score", "predicted"])])
def test_held_out_documents_and_columns(spark, job, parts, part, columns):
    found = job(spark, data_folder("sf0.001"))
    assert found.columns == columns
    wrong = found.where(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string")) % parts == part))
    assert found.count() == 200 and wrong.isEmpty()
