"""Quality rules judged per host.

Every document is measured against two repetition and length rules. The failures are
summed per host, each host's failure rate is shrunk towards the rate of all hosts by a
beta prior fitted to the hosts themselves, and the verdict on a host is joined back to its
documents: a host that mostly publishes failing pages loses its other pages too, while a
host with two pages is not condemned for one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.words import split_words, text_slices, window_hashes
from retentionkit.session import ship_package
from retentionkit.sources.store import TableStore

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A host is rejected when its shrunk failure rate is above this share.
MAX_HOST_RATE = 0.5

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``METRICS`` for each text; a null text counts as empty."""
    n = len(texts)
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    n_words = np.bincount(words.document, minlength=n)
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    word_chars = np.bincount(words.document, lengths[words.codes], minlength=n)
    symbols = pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(zero_copy_only=False)
    return [n_words, word_chars, symbols, _repeated_lines(texts), _words_in_repeats(words, n)]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    lists = pc.split_pattern(texts, "\n")
    lines, document = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.match_substring_regex(lines, r"[^ \t\n\v\f\r]")
    codes = lines.filter(real).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    document = document.filter(real).to_numpy(zero_copy_only=False)
    distinct = np.unique(document.astype(np.int64) << 32 | codes) >> 32
    n = len(texts)
    return np.bincount(document, minlength=n) - np.bincount(distinct, minlength=n)


def _words_in_repeats(words, n: int) -> np.ndarray:
    """Per document, the words inside eight-word windows that occur twice or more in it."""
    document = words.document.astype(np.uint64)
    windows = window_hashes(words.codes.astype(np.uint64) + np.uint64(1), WINDOW_WORDS)
    whole = document[:len(windows)] == document[WINDOW_WORDS - 1:]
    starts = np.flatnonzero(whole)
    keys = (windows[starts] + document[starts]) * np.uint64(0xD6E8FEB86659FD93)
    order = np.sort(keys)
    repeated = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(repeated):
        return np.zeros(n, np.int64)
    place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
    starts = starts[repeated[place] == keys]
    change = np.zeros(len(document) + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + WINDOW_WORDS, 1)
    covered = np.cumsum(change[:-1]) > 0
    return np.bincount(words.document[covered], minlength=n)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            metrics = [pa.array(x.astype(np.int64)) for x in measure_texts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("host"), *metrics],
                                             ["id", "host", *METRICS])


def host_verdicts(failures: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Per ``host``: documents, failures, shrunk failure rate and whether the host is rejected.

    ``failures`` has ``host`` and the boolean ``base_failed``; a null host is a host of its
    own. The beta prior has the mean failure rate of all documents, and a strength that
    matches how much the hosts' rates differ beyond chance.
    """
    hosts = failures.groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("documents")
    found = hosts.agg(F.sum("documents"), F.sum("failed"), F.count("*"),
                      F.sum(F.col("documents") * rate * rate),
                      F.sum(F.col("documents") * F.col("documents"))).first()
    total, failed, n_hosts, squares, size_squares = (float(x or 0) for x in found)
    mean = failed / total if total else 0.0
    strength = _prior_strength(total, mean, n_hosts, squares, size_squares)
    shrunk = (F.col("failed") + F.lit(mean * strength)) / (F.col("documents") + F.lit(strength))
    return hosts.withColumn("host_rate", shrunk).withColumn("rejected", F.col("host_rate") > max_rate)


def _prior_strength(total: float, mean: float, hosts: float, squares: float,
                    size_squares: float) -> float:
    """Documents that the prior counts for, by the method of moments; within 1 and a million."""
    noise = mean * (1 - mean)
    spread = total - size_squares / total if total else 0.0
    if not noise or spread <= 0:
        return 1.0
    between = (squares - total * mean * mean - (hosts - 1) * noise) / spread
    return min(1e6, max(1.0, noise / between - 1)) if between > 0 else 1e6


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    host_column: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per document: id, host, the metrics, ``base_failed``, ``host_rate``, ``kept``.

    A document fails by itself with under 20 words or with over 30% of its words inside
    repeated eight-word windows. It is kept if neither it nor its host fails. Null and empty
    texts have no words and fail; rows that repeat are judged each; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"),
                       F.col(text_column).alias("text"))
    schema = rows.select("id", "host").schema
    for name in METRICS:
        schema = schema.add(name, "long")
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    measured = rows.mapInArrow(_measure, schema).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repeats)
    # Read twice below, so it is written instead of measuring every text again.
    measured = TableStore.fresh(spark, "host-rules").write(measured, "llm", "measured")
    verdicts = host_verdicts(measured, max_host_rate).select(
        F.col("host").alias("judged_host"), "host_rate", "rejected")
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
    return joined.select(F.col("id").alias(id_column), "host", *METRICS, "base_failed", "host_rate",
                         (~F.col("base_failed") & ~F.col("rejected")).alias("kept"))
