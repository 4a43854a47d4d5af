"""Language-model scores that sum over all ways to cut a text into subwords.

The pieces of an existing SentencePiece vocabulary are the symbols of a unigram model. A text
can be cut into them in many ways; its probability is the sum over all of them, which a
forward recursion in log space finds without listing any. Pieces never reach over white
space, so the sum is taken once per distinct word of the corpus and documents add up their
words. Piece weights are counted over the whole training text.

Words are counted in one shuffle. The most frequent, up to a fixed number, travel to the tasks
that read the documents; the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.sentencepiece_codec import BYTE, MARKER, NORMAL, parse_model
from retentionkit.llm.words import split_words, text_slices
from retentionkit.session import ship_package
from retentionkit.sources.store import TableStore

#: Words whose scores are sent to every task; about 6 MB.
FREQUENT_WORDS = 200_000


class Lattice:
    """Marginal log probabilities of words under a unigram model of pieces."""

    def __init__(self, pieces: list[tuple[str, float, int]], counts: np.ndarray, ends: int):
        # One is added to every count, so that each piece and the end have some weight.
        total = math.log(counts.sum() + len(pieces) + ends + 1)
        logs = (np.log(counts + 1.0) - total).tolist()
        self.end = math.log(ends + 1) - total
        self._logs = {p: logs[i] for i, (p, _, kind) in enumerate(pieces) if kind == NORMAL}
        self._bytes = {int(p[3:5], 16): logs[i] for i, (p, _, kind) in enumerate(pieces) if kind == BYTE}
        self._longest = max(map(len, self._logs), default=1)
        self._floor = -total

    def _spelled(self, character: str) -> float:
        """A character outside the vocabulary, byte by byte."""
        return sum(self._bytes.get(b, self._floor) for b in character.encode())

    def log_probability(self, word: str) -> float:
        text, logs = MARKER + word, self._logs
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = [forward[start] + logs[piece]
                    for start in range(max(0, end - self._longest), end)
                    if (piece := text[start:end]) in logs]
            if text[end - 1] not in logs:
                ways.append(forward[-1] + self._spelled(text[end - 1]))
            best = max(ways)
            forward.append(best if len(ways) == 1 else
                           best + math.log(sum([math.exp(way - best) for way in ways])))
        return forward[-1]


@lru_cache(maxsize=2)
def _vocabulary(data: bytes) -> list[tuple[str, float, int]]:
    return parse_model(data).pieces


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, slice_bytes=8 << 20):
            words = split_words(part.column("text"), lower=True)
            learn = part.column("learn").to_numpy(zero_copy_only=False)[words.document]
            counts = np.bincount(words.codes, learn, minlength=len(words.vocabulary))
            yield pa.RecordBatch.from_arrays(
                [words.vocabulary, pa.array(counts.astype(np.int64))], ["word", "count"])


def count_pieces(words: DataFrame, model: bytes) -> np.ndarray:
    """Uses of every piece when the vocabulary's own tokenizer cuts the counted words."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        totals = np.zeros(tokenizer.get_piece_size())
        for batch in batches:
            found = tokenizer.encode(batch.column("word").to_pylist(), num_threads=1)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            weights = np.repeat(batch.column("count").to_numpy(), lengths)
            ids = np.fromiter(chain.from_iterable(found), np.int64, len(weights))
            totals += np.bincount(ids, weights, minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals[used].astype(np.int64))], ["piece", "uses"])

    # One row per piece of the vocabulary at most.
    rows = words.filter("count > 0").mapInArrow(count, "piece long, uses long").groupBy("piece").agg(
        F.sum("uses").alias("uses")).toArrow()
    totals = np.zeros(len(_vocabulary(model)))
    totals[rows["piece"].to_numpy()] = rows["uses"].to_numpy()
    return totals


def score_documents(docs: DataFrame, model_file: str, learn: Column, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per document: id, ``learnt_from``, token counts and two log10 probabilities.

    Tokens are the words, with A-Z folded, and one end. ``n_known`` of the ``n_tokens`` occur
    in the documents that ``learn`` selects, which hold ``train_tokens``. ``base_score`` is
    the text's probability under add-one word frequencies and ``score`` that under the subword
    lattice. A null or empty text is its end alone. Each row is scored by itself, whatever its
    id; a null in ``learn`` counts as false; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    store = TableStore.fresh(spark, "lattice-lm")
    with open(model_file, "rb") as source:
        model = source.read()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    words = rows.select("text", "learn").mapInArrow(_count_words, "word string, count long")
    words = store.write(words.groupBy("word").agg(F.sum("count").alias("count")), "llm", "words")
    ends = rows.filter("learn").count()
    known, total = words.agg(F.count(F.when(F.col("count") > 0, 1)), F.sum("count")).first()
    train_tokens, distinct = (total or 0) + ends, known + (ends > 0)
    lattice = spark.sparkContext.broadcast(
        Lattice(_vocabulary(model), count_pieces(words, model), ends))
    smoothing = math.log10(train_tokens + distinct + 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probability = lattice.value.log_probability
        for batch in batches:
            logs = np.fromiter(map(probability, batch.column("word").to_pylist()), float, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs / math.log(10))],
                                             ["word", "count", "subword"])

    scored = store.write(words.mapInArrow(weigh, "word string, count long, subword double"),
                         "llm", "word_scores")
    frequent = spark.sparkContext.broadcast(
        scored.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).toArrow())
    end_base, end_subword = math.log10(ends + 1), lattice.value.end / math.log(10)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value.combine_chunks()
        listed = table["word"].combine_chunks() if table.num_rows else pa.array([], pa.string())
        count, subword = (np.append(table[c].to_numpy(), 0) for c in ("count", "subword"))
        base = np.log10(count + 1.0)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch):
                n = part.num_rows
                found = split_words(part.column("text"), lower=True)
                place = pc.fill_null(pc.index_in(found.vocabulary, listed), len(listed))
                place = place.to_numpy(zero_copy_only=False)[found.codes]
                n_words, known_words, base_sum, subword_sum = (
                    np.bincount(found.document, weights, minlength=n)
                    for weights in (None, (count > 0)[place], base[place], subword[place]))
                rare = place == len(listed)
                per_row = np.bincount(found.document[rare], minlength=n)
                offsets = np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32)
                rest = found.vocabulary.take(pa.array(found.codes[rare]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), part.column("id"), part.column("learn"),
                     pa.array(n_words.astype(np.int64) + 1),
                     pa.array(known_words.astype(np.int64) + (ends > 0)),
                     pa.array(base_sum + end_base), pa.array(subword_sum + end_subword),
                     pa.ListArray.from_arrays(offsets, rest)],
                    ["row", "id", "learn", "n_tokens", "n_known", "base", "subword", "rare"])
                row += n

    id_type = rows.schema["id"].dataType.simpleString()
    parts = store.write(rows.mapInArrow(
        add_up, f"row long, id {id_type}, learn boolean, n_tokens long, n_known long, base double, "
                "subword double, rare array<string>"), "llm", "parts")
    rest = parts.select("row", F.explode("rare").alias("word")).join(scored, "word").groupBy("row").agg(
        F.sum((F.col("count") > 0).cast("long")).alias("rest_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rest_base"), F.sum("subword").alias("rest_subword"))
    zero = F.lit(0)
    base_score = F.col("base") + F.coalesce("rest_base", zero) - F.col("n_tokens") * smoothing
    return parts.drop("rare").join(rest, "row", "left").select(
        F.col("id").alias(id_column), F.col("learn").alias("learnt_from"), "n_tokens",
        (F.col("n_known") + F.coalesce("rest_known", zero)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), base_score.alias("base_score"),
        (F.col("subword") + F.coalesce("rest_subword", zero)).alias("score"))
