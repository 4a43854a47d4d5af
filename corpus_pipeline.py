"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept, as ``(spark, docs, folder)``, and
returns the documents that go on; the last returns their token ids. ``run`` writes every
stage's result as Parquet in the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.llm import exact_dedup, line_crf, mixing, near_duplicates, sentencepiece_codec
from retentionkit.llm.columns import unused_name
from retentionkit.llm.queries import PIECE_MODEL, documents, tokenizer_path
from retentionkit.sources.store import TableStore


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines the classifier, trained on all labels, finds good enough."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = unused_name(docs, "quality_score")
    scored = line_crf.classify_documents(docs, labels, score_column=score)
    return scored.filter(F.col(score) >= line_crf.GOOD_SCORE).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.ExactDedup(docs).unique()


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group; documents without an id stay."""
    dropped = near_duplicates.find_near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as its source's target asks for."""
    return mixing.repeat_documents(docs, mixing.mix(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return sentencepiece_codec.encode_documents(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near-duplicate dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    store = TableStore.fresh(spark, "corpus")
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store.write(stage(spark, docs, folder), "pipeline", f"stage_{number}")
    return docs
