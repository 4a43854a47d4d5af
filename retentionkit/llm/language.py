"""Language identification with Kneser-Ney character models.

One interpolated Kneser-Ney model of character n-grams is estimated per language. All
languages' values stand side by side in one table per order, keyed by a sorted array of
64-bit hashes, so one binary search per character scores every language at once. The
language with the lowest cross-entropy per character wins. Labelled documents set aside from
the counts calibrate how much a difference in cross-entropy is worth and above which
cross-entropy a text is in none of the languages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.words import text_slices
from retentionkit.session import ship_package

ORDER = 4
#: Labelled documents per language that the counts, and the calibration, are taken from.
TRAIN_DOCUMENTS = 1500
CALIBRATION_DOCUMENTS = 300
#: Languages with fewer labelled documents set none aside: all of them are counted.
FEWEST_TO_DIVIDE = 12
#: Share of calibration documents that rejection may cost.
REJECTED_SHARE = 0.001
UNDETERMINED = "und"
SPACE = 32
SLICE_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Per code point: its lower-case letter, or a space for everything but letters."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            lower = character.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letter_stream(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded letters of all texts with single spaces between words, and each text's start.

    A text starts with ``ORDER - 1`` spaces, so that its first letter has a full context.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _folded()[codes]
    document = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    first = np.ones(len(codes), bool)
    first[1:] = document[1:] != document[:-1]
    # The padding already separates a text's first word.
    keep = codes != SPACE
    keep[1:] |= (codes[:-1] != SPACE) & ~first[1:]
    codes, document = codes[keep], document[keep]
    pad = ORDER - 1
    stream = np.full(len(codes) + pad * len(texts), SPACE, np.uint32)
    stream[np.arange(len(codes)) + pad * (document + 1)] = codes
    starts = np.searchsorted(document, np.arange(len(texts))) + pad * np.arange(len(texts))
    return stream, starts


def _hash(grams: np.ndarray) -> np.ndarray:
    """A hash per row of character codes."""
    out = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


class _Table(NamedTuple):
    keys: np.ndarray      # sorted hashes
    values: np.ndarray    # a row per key, a column per language

    @classmethod
    def build(cls, grams: list[str], values: list[list[float]]) -> "_Table":
        codes = np.array([[ord(c) for c in g] for g in grams], np.uint32).reshape(len(grams), -1)
        keys = _hash(codes)
        order = np.argsort(keys)
        return cls(keys[order], np.array(values, np.float32)[order])

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hash(grams)
        place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return place, self.keys[place] == hashes


class CharacterModels:
    """Interpolated Kneser-Ney models of several languages over shared tables."""

    def __init__(self, counts: dict[str, Counter]):
        """``counts`` has the n-grams of the highest order per language."""
        self.languages = sorted(counts)
        per_order: list[list[dict[str, float]]] = [[] for _ in range(ORDER + 1)]
        leftover: list[list[dict[str, float]]] = [[] for _ in range(ORDER + 1)]
        letters = {c for grams in counts.values() for g in grams for c in g}
        for language in self.languages:
            grams = counts[language]
            orders = {ORDER: grams}
            # Lower orders count in how many contexts a gram occurs, not how often.
            for n in range(ORDER - 1, 0, -1):
                orders[n] = Counter(g[1:] for g in orders[n + 1])
            below = defaultdict(lambda share=1 / (len(letters) + 1): share)
            for n in range(1, ORDER + 1):
                below, spare = self._interpolate(orders[n], below)
                per_order[n].append(below)
                leftover[n].append(spare)
        self._unseen = np.log(np.full(len(self.languages), 1 / (len(letters) + 1), np.float32))
        self._spare = [None] + [self._join(leftover[n], lambda n, i, g: 1.0, n)
                                for n in range(1, ORDER + 1)]

        def backed_off(n: int, i: int, gram: str) -> float:
            """A language's value for a gram that only others have."""
            if n == 0:
                return 1 / (len(letters) + 1)
            found = per_order[n][i].get(gram)
            return found if found is not None else \
                leftover[n][i].get(gram[:-1], 1.0) * backed_off(n - 1, i, gram[1:])

        self._grams = [None] + [self._join(per_order[n], backed_off, n) for n in range(1, ORDER + 1)]

    @staticmethod
    def _interpolate(counts: Counter, below: dict[str, float]) -> tuple[dict, dict]:
        """Probabilities of the counted grams, and what each context leaves to shorter ones."""
        frequency = Counter(counts.values())
        discount = frequency[1] / (frequency[1] + 2 * frequency[2]) if frequency[1] else 0.5
        totals, kinds = Counter(), Counter()
        for gram, count in counts.items():
            totals[gram[:-1]] += count
            kinds[gram[:-1]] += 1
        spare = {context: discount * kinds[context] / totals[context] for context in totals}
        return {gram: (count - discount) / totals[gram[:-1]] + spare[gram[:-1]] * below[gram[1:]]
                for gram, count in counts.items()}, spare

    @staticmethod
    def _join(tables: list[dict], missing, n: int) -> _Table:
        grams = sorted(set().union(*tables))
        return _Table.build(grams, [[
            float(np.log(table[g] if g in table else missing(n, i, g)))
            for i, table in enumerate(tables)] for g in grams])

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Per row of codes and language, the last character's log probability after the others."""
        n = grams.shape[1]
        if n == 0:
            return np.broadcast_to(self._unseen, (len(grams), len(self.languages)))
        place, found = self._grams[n].find(grams)
        out = self._grams[n].values[place]
        if not found.all():
            rest = grams[~found]
            at, known = self._spare[n].find(rest[:, :-1])
            out[~found] = self.log_probabilities(rest[:, 1:]) + \
                np.where(known[:, None], self._spare[n].values[at], 0)
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability per character and language, and each text's length."""
        stream, starts = letter_stream(texts)
        ends = np.append(starts[1:], len(stream))
        lengths = ends - starts - (ORDER - 1)
        sums = np.zeros((len(texts), len(self.languages)))
        if len(stream) >= ORDER:
            grams = np.lib.stride_tricks.sliding_window_view(stream, ORDER)
            logs = self.log_probabilities(grams)
            real = np.flatnonzero(lengths > 0)
            # Windows that reach into the next text begin after a text's last full one.
            bounds = np.stack([starts[real], starts[real] + lengths[real]], 1).ravel()
            logs = np.concatenate([logs, np.zeros_like(logs[:1])])
            sums[real] = np.add.reduceat(logs, bounds, axis=0, dtype=np.float64)[::2]
        return -sums / np.maximum(lengths, 1)[:, None], lengths


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, slice_bytes=SLICE_BYTES):
            texts = part.column("text").to_pylist()
            languages = np.array(part.column("lang").to_pylist(), object)
            for language in set(languages.tolist()):
                own = [t for t, x in zip(texts, languages, strict=True) if x == language]
                stream, starts = letter_stream(own)
                if len(stream) < ORDER:
                    continue
                grams = np.lib.stride_tricks.sliding_window_view(stream, ORDER)
                # Windows over the padding between two texts end in a space after spaces.
                grams = grams[(grams[:, -1] != SPACE) | (grams[:, -2] != SPACE)]
                _, first, count = np.unique(_hash(grams), return_index=True, return_counts=True)
                found = ["".join(map(chr, g)) for g in grams[first].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found)), pa.array(found), pa.array(count)],
                    ["lang", "gram", "count"])


class LanguageIdentifier(NamedTuple):
    models: CharacterModels
    sharpness: float    # how much a difference in cross-entropy counts
    limit: float        # cross-entropy above which a text is in none of the languages

    def identify(self, texts: list[str | None]) -> list[np.ndarray]:
        """Best language's number (-1: no letter), confidence from 0 to 1, rejected or not."""
        entropy, lengths = self.models.cross_entropies([t or "" for t in texts])
        best = entropy.argmin(1)
        lowest = entropy.min(1)
        share = 1 / np.exp(-self.sharpness * (entropy - lowest[:, None])).sum(1)
        blank = lengths <= 0
        return [np.where(blank, -1, best), np.where(blank, 0.0, share), blank | (lowest > self.limit)]


def fit(labelled: DataFrame) -> LanguageIdentifier | None:
    """Learn from ``id``, ``text`` and ``lang``; at most the documented number per language.

    Rows without text or language are left out. The sample follows a hash of the id, so it is
    the same on every run. None when no labelled text has a letter.
    """
    real = labelled.filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in real.groupBy("lang").count().collect()}
    if not sizes:
        return None
    wanted = TRAIN_DOCUMENTS + CALIBRATION_DOCUMENTS
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, wanted / n))))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003 / F.element_at(shares, F.col("lang"))
    sample = real.withColumn("draw", draw).filter("draw < 1")
    split = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (
        lang, TRAIN_DOCUMENTS / wanted if n >= FEWEST_TO_DIVIDE else 1.0))), F.col("lang"))
    counts: dict[str, Counter] = defaultdict(Counter)
    grams = sample.filter(F.col("draw") < split).select("text", "lang").mapInArrow(
        _count_grams, "lang string, gram string, count long")
    for row in grams.groupBy("lang", "gram").agg(F.sum("count").alias("n")).toArrow().to_pylist():
        counts[row["lang"]][row["gram"]] = row["n"]
    if not counts:
        return None
    models = CharacterModels(counts)
    aside = sample.filter(F.col("draw") >= split).select("text", "lang")
    return _calibrate(models, aside)


def _calibrate(models: CharacterModels, aside: DataFrame) -> LanguageIdentifier:
    shared = aside.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, slice_bytes=SLICE_BYTES):
                entropy, lengths = shared.value.cross_entropies(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array(lengths), pa.array(list(entropy))],
                    ["lang", "length", "entropy"])

    rows = [r for r in aside.mapInArrow(measure, "lang string, length long, entropy array<double>")
            .toArrow().to_pylist() if r["length"] > 0 and r["lang"] in models.languages]
    if not rows:
        return LanguageIdentifier(models, 10.0, float("inf"))
    entropy = np.array([r["entropy"] for r in rows])
    right = np.array([models.languages.index(r["lang"]) for r in rows])
    own = entropy[np.arange(len(rows)), right]
    losses = {s: np.log(np.exp(-s * (entropy - own[:, None])).sum(1)).mean() for s in (1, 2, 5, 10, 20, 50)}
    limit = np.quantile(entropy.min(1), 1 - REJECTED_SHARE) * 1.25
    return LanguageIdentifier(models, float(min(losses, key=losses.get)), float(limit))


def identify_languages(docs: DataFrame, learn: Column, id_column: str = "doc_id",
                       text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Per document: id, ``learnt_from``, ``lang_pred``, ``score`` and ``rejected``.

    Learns from the rows that ``learn`` selects and predicts from the text alone. A text that
    is null or has no letter is ``und`` with score 0. ``rejected`` marks texts unlike any of
    the languages; ``lang_pred`` is still the nearest one. With nothing to learn from, every
    text is ``und`` and rejected. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.col(lang_column).alias("lang"), F.coalesce(learn, F.lit(False)).alias("learn"))
    learnt = fit(rows.filter("learn"))
    if learnt is None:
        return rows.select(F.col("id").alias(id_column), F.col("learn").alias("learnt_from"),
                           F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("rejected"))
    shared = spark.sparkContext.broadcast(learnt)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = shared.value
        names = pa.array([*identifier.models.languages, UNDETERMINED])
        for batch in batches:
            for part in text_slices(batch, slice_bytes=SLICE_BYTES):
                best, score, rejected = identifier.identify(part.column("text").to_pylist())
                named = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("learn"), named, pa.array(score), pa.array(rejected)],
                    ["id", "learnt_from", "lang_pred", "score", "rejected"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text", "learn").mapInArrow(
        predict, f"id {id_type}, learnt_from boolean, lang_pred string, score double, rejected boolean"
    ).withColumnRenamed("id", id_column)
