"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad. What speaks for either are shares measured on the
line and on its two neighbours (symbols, capitals, repeated words and the like), and which
label the line before has. Forward and backward sums give each line's probability of being
good, and a document's quality is their mean weighted by line length. The field is trained on
a bounded sample of labelled documents, whose lines all take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.words import split_words, text_slices
from retentionkit.session import ship_package

#: Labelled documents that the field is trained on at most, give or take a few per cent.
TRAIN_DOCUMENTS = 3000
#: Training cuts documents into chains of at most this many lines.
CHAIN_LINES = 64
#: Chains that one document gives to learn from, spread evenly over its lines.
CHAINS_PER_DOCUMENT = 20
#: Score of every text with a word when there are no labels to learn from.
UNKNOWN_QUALITY = 0.5
GOOD_SCORE = 0.3


def _is_any(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[np.frombuffer(characters.encode(), np.uint8)] = 1
    return table


#: Shares of a line's bytes, each scaled so that common values fill 0 to 1.
SHARES = [(_is_any("#*$%&<>=~^_\\{}[]@"), 10), (_is_any("|"), 10), (_is_any("!?"), 10),
          (_is_any("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), 2), (_is_any("0123456789"), 5), (_is_any(".,;:"), 10)]
OWN_FEATURES = len(SHARES) + 5


class Lines(NamedTuple):
    features: np.ndarray    # a row per line: its own, its neighbours', 1
    weight: np.ndarray      # bytes of the line; 0 if blank
    first: np.ndarray       # per document: its first line
    count: np.ndarray       # per document: its lines


def read_lines(texts: pa.Array) -> Lines:
    """The lines of all texts; a null or empty text is one blank line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    count = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(count) - count
    lines = lists.flatten()
    n = len(lines)
    document = np.repeat(np.arange(len(texts)), count)
    size = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(lines.to_pylist()).encode(), np.uint8)
    starts = np.cumsum(size) - size
    filled = np.flatnonzero(size)
    own = np.zeros((n, OWN_FEATURES), np.float32)
    for column, (table, scale) in enumerate(SHARES):
        if len(filled):
            found = np.add.reduceat(table[data], starts[filled], dtype=np.int64)
            own[filled, column] = np.minimum(1, scale * found / size[filled])
    words = split_words(lines, lower=True)
    n_words = np.bincount(words.document, minlength=n)
    distinct = np.unique(words.document.astype(np.int64) << 32 | words.codes) >> 32
    repeated = 1 - np.bincount(distinct, minlength=n) / np.maximum(n_words, 1)
    codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    _, earliest = np.unique(document.astype(np.int64) << 32 | codes, return_index=True)
    seen = np.ones(n, np.float32)
    seen[earliest] = 0
    blank = n_words == 0
    own[:, len(SHARES):] = np.stack([
        np.where(blank, 0, repeated), np.where(blank, 0, seen), blank, np.log1p(n_words) / 8,
        np.minimum(1, size / np.maximum(n_words, 1) / 20)], 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = document[1:] == document[:-1]
    before[1:][same] = own[:-1][same]
    after[:-1][same] = own[1:][same]
    features = np.concatenate([own, before, after, np.ones((n, 1), np.float32)], 1)
    return Lines(features, np.where(blank, 0, size), first, count)


def marginals(good: np.ndarray, moves: np.ndarray, first: np.ndarray,
              count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each move.

    ``good`` is a line's evidence for good over bad, ``moves[a, b]`` that for label b after a.
    Chains are handled side by side, one line of all of them at a time.
    """
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    longest = int(count[0]) if len(count) else 0
    running = np.searchsorted(-count, -np.arange(longest), side="left")
    forward = np.zeros((len(good), 2))
    backward = np.zeros((len(good), 2))
    forward[:, 1] = good
    for t in range(1, longest):
        at = first[:running[t]] + t
        came = forward[at - 1]
        forward[at] += np.logaddexp(came[:, :1] + moves[0], came[:, 1:] + moves[1])
    for t in range(longest - 1, 0, -1):
        at = first[:running[t]] + t
        comes = backward[at]
        comes[:, 1] += good[at]
        backward[at - 1] = np.logaddexp(comes[:, :1] + moves[:, 0], comes[:, 1:] + moves[:, 1])
    joint = forward + backward
    total = np.logaddexp(joint[:, 0], joint[:, 1])
    later = np.ones(len(good), bool)
    later[first] = False
    later = np.flatnonzero(later)
    ends = backward[later]
    ends[:, 1] += good[later]
    pairs = forward[later - 1][:, :, None] + moves + ends[:, None, :] - total[later][:, None, None]
    return np.exp(joint[:, 1] - total), np.exp(pairs).sum(0)


class LineField(NamedTuple):
    weights: np.ndarray
    moves: np.ndarray

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Mean probability of good lines, weighted by length; 0 for blank texts."""
        lines = read_lines(texts)
        good, _ = marginals(lines.features @ self.weights, self.moves, lines.first, lines.count)
        document = np.repeat(np.arange(len(texts)), lines.count)
        sums = np.bincount(document, good * lines.weight, minlength=len(texts))
        return np.clip(sums / np.maximum(np.bincount(document, lines.weight, minlength=len(texts)), 1), 0, 1)


def train(features: np.ndarray, labels: np.ndarray, first: np.ndarray, count: np.ndarray,
          steps: int = 300, rate: float = 0.1, penalty: float = 1e-4) -> LineField:
    """Maximise the likelihood of the lines' labels by Adam steps over all chains."""
    n, width = features.shape
    later = np.ones(n, bool)
    later[first] = False
    later = np.flatnonzero(later)
    seen_moves = np.bincount(labels[later - 1] * 2 + labels[later], minlength=4)
    seen = np.concatenate([features.T @ labels, seen_moves])
    theta, mean, square = np.zeros((3, width + 4))
    for step in range(1, steps + 1):
        good, moves = marginals(features @ theta[:width], theta[width:].reshape(2, 2), first, count)
        slope = (seen - np.concatenate([features.T @ good, moves.ravel()])) / n - penalty * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope * slope
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return LineField(theta[:width], theta[width:].reshape(2, 2))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            lines = read_lines(part.column("text"))
            labels, chains = [], []
            for label, values in zip(part.column("label").to_pylist(), np.split(lines.features, lines.first[1:]),
                                     strict=True):
                starts = np.arange(0, len(values), CHAIN_LINES)
                if len(starts) > CHAINS_PER_DOCUMENT:
                    starts = starts[np.linspace(0, len(starts) - 1, CHAINS_PER_DOCUMENT).astype(int)]
                labels += [label] * len(starts)
                chains += [values[start:start + CHAIN_LINES].astype(np.float64).ravel() for start in starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.int64()), pa.array(chains, pa.list_(pa.float64()))], ["label", "features"])


def fit(docs: DataFrame, labels: DataFrame) -> LineField | None:
    """Train on documents (``id``, ``text``) whose ``id`` has a ``label`` of 0 or 1; None without any."""
    labels = labels.filter("label in (0, 1) and id is not null")
    share = TRAIN_DOCUMENTS / max(1, labels.count())
    sample = labels.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    # The sample is bounded, so the texts stay where they are.
    rows = docs.join(F.broadcast(sample), "id").select("text", F.col("label").cast("long"))
    found = rows.mapInArrow(_measure, "label long, features array<double>").toArrow()
    if not found.num_rows:
        return None
    width = 3 * OWN_FEATURES + 1
    features = found["features"].combine_chunks()
    count = features.value_lengths().to_numpy() // width
    return train(features.flatten().to_numpy().reshape(-1, width), np.repeat(found["label"].to_numpy(), count),
                 np.cumsum(count) - count, count)


def classify_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", label_column: str = "quality",
                       score_column: str = "quality_score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 added as ``score_column``.

    ``labels`` has the id and label of the documents to learn from. A null or blank text scores
    0. Rows that repeat are scored each; null or other labels are not learnt from. With nothing
    to learn from, all other texts score ``UNKNOWN_QUALITY``.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    field = fit(texts, known)
    if field is None:
        has_word = F.coalesce(F.col(text_column).rlike("[^\\x20\\x09-\\x0D]"), F.lit(False))
        return docs.withColumn(score_column, F.when(has_word, UNKNOWN_QUALITY).otherwise(0.0))
    return docs.withColumn(score_column, quality_function(docs, field)(F.col(text_column)))


def quality_function(docs: DataFrame, field: LineField):
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [shared.value.quality(p.column(0)) for p in text_slices(batch)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return quality
