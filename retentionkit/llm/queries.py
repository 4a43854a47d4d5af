"""The corpus jobs: each reads the tables of a folder and returns its whole result.

``folder`` holds ``documents.parquet`` (doc_id, text, lang, source) and, for the quality
classifier, ``labels.parquet`` (doc_id, quality); for resampling, ``benchmark.parquet`` (text). Tokenizer files come from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.llm import (exact_dedup, host_rules, language, lattice_lm, line_crf, mixing,
                              near_duplicates, personal_data, sentencepiece_codec, target_resampling, token_alignment,
                              token_files)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """The fixed share of documents that models are tested on instead of trained."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data, by the strict patterns and in all."""
    found = personal_data.find_personal_data(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("strict_spans", 256).alias("base_sha256"), "spans")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    found = language.identify_languages(documents(spark, folder), ~held_out(4, 2))
    return found.select("doc_id", (~F.col("learnt_from")).alias("held_out"), "lang_pred", "score", "rejected")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measurements of every document and whether it and its host pass."""
    return host_rules.judge_documents(documents(spark, folder))


def corpus_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models of the training share."""
    found = lattice_lm.score_documents(documents(spark, folder), tokenizer_path(PIECE_MODEL), ~held_out(7, 2))
    return found.select("doc_id", (~F.col("learnt_from")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what reading them back gives."""
    docs = documents(spark, folder)
    target = token_files.new_folder(docs)
    index = token_files.write_token_files(docs, tokenizer_path(WORD_TOKENIZER), END_ID, target)
    return token_files.checksum_documents(index, target)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.find_near_duplicates(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix with sources weighted 5, 2, 1 in turn."""
    return mixing.mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the training share of the labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(5, 0))
    scored = line_crf.classify_documents(docs, labels)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= line_crf.GOOD_SCORE).cast("int").alias("predicted"))


def subword_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with the round trip and parity checks."""
    return sentencepiece_codec.encode_documents(documents(spark, folder), tokenizer_path(PIECE_MODEL))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every text, and how many share it."""
    return exact_dedup.ExactDedup(documents(spark, folder)).report().withColumnRenamed("digest", "text_sha256")


def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and the rank of the 5% drawn for it."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return target_resampling.resample(documents(spark, folder), target).select(
        "doc_id", "n_features", "weight", "score", "rank")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece tokenizer line up in every document."""
    found = token_alignment.align_tokenizers(documents(spark, folder), tokenizer_path(BYTE_TOKENIZER),
                                             tokenizer_path(PIECE_MODEL))
    return found.documents.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links",
        "n_best", "count_sum", "groups_sha256")
