"""SimHash fingerprints, and the search for all of them within a Hamming distance.

Every distinct word and pair of neighbouring words of a text has a hash, and each bit of the
hash votes for or against that bit of the fingerprint, with a weight that grows with the log of
how often the term occurs. Texts that share many terms agree in most bits.

Two fingerprints that differ in at most ``radius`` bits agree in at least one of ``radius + 1``
blocks. The search therefore keeps one table per block, each with another block in front as its
key, and measures the distance of the pairs that meet in a table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.llm.words import split_words, stable_hashes, text_slices, window_hashes
from retentionkit.session import ship_package

BITS = 256
#: Longest run of words that counts as a term.
TERM_WORDS = 2
#: Weights are whole numbers, so votes add up to the same in any order.
WEIGHT_UNIT = 16
#: Texts voted on at once; bounds the memory for their votes.
TEXTS_AT_ONCE = 1024
#: Bits of a term's hash that are kept beside the number of its text.
TERM_BITS = 48

#: Row v: the eight votes of a byte v, first its highest bit.
BYTE_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1.0


def _scrambled(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _weighted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and weight of every distinct term of each text."""
    words = split_words(texts, lower=True)
    hashes = stable_hashes(words.vocabulary)[words.codes]
    keys = []
    for width in range(1, TERM_WORDS + 1):
        terms = window_hashes(hashes, width)
        first, last = words.document[:len(terms)], words.document[width - 1:]
        inside = first == last
        keys.append((first[inside].astype(np.uint64) << np.uint64(TERM_BITS))
                    | (terms[inside] >> np.uint64(64 - TERM_BITS)))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return ((keys >> np.uint64(TERM_BITS)).astype(np.int64), keys & np.uint64((1 << TERM_BITS) - 1),
            np.rint(WEIGHT_UNIT * (1 + np.log(counts))))


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """The fingerprint of each text as hexadecimal digits."""
    text, hashes, weights = _weighted_terms(texts)
    votes = np.zeros((len(texts), BITS))
    for first_bit in range(0, BITS, 64):
        hashes = _scrambled(hashes + np.uint64(0x9E3779B97F4A7C15))
        for byte in range(8):
            values = (hashes >> np.uint64(56 - 8 * byte)).astype(np.uint8)
            # Add up the weights of equal bytes first, then let each byte value vote once.
            by_value = np.bincount(text * 256 + values, weights, len(texts) * 256).reshape(-1, 256)
            start = first_bit + 8 * byte
            votes[:, start:start + 8] = by_value @ BYTE_VOTES
    return [row.tobytes().hex() for row in np.packbits(votes > 0, axis=1)]


def fingerprint(spark: SparkSession, text: Column) -> Column:
    """SimHash of a text column: ``BITS`` bits as hexadecimal digits, never null.

    Case of A-Z and the amount of white space make no difference. A null text counts as empty,
    and texts without words have the fingerprint of zeros.
    """
    ship_package(spark)

    @F.arrow_udf("string")
    def simhash(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        found = []
        for part in text_slices(rows):
            for start in range(0, part.num_rows, TEXTS_AT_ONCE):
                found += fingerprint_texts(part.column("text").slice(start, TEXTS_AT_ONCE))
        return pa.array(found, pa.string())

    return simhash(text)


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    parts = [[F.conv(F.substring(c, start, 8), 16, 10).cast("long") for c in (a, b)]
             for start in range(1, BITS // 4 + 1, 8)]
    differing = [F.bit_count(left.bitwiseXOR(right)) for left, right in parts]
    return sum(differing[1:], differing[0])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about one half for unrelated texts."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def find_within(queries: DataFrame, fingerprints: DataFrame, radius: int = 7) -> DataFrame:
    """All fingerprints at most ``radius`` bits from each query: ``query``, ``found``, ``distance``.

    Both inputs have a column ``fingerprint``, other columns are left out. Each distinct value
    takes part once, however many texts share it, and finds itself if it is among both. NULL
    finds nothing. The smaller the radius, the fewer pairs meet in a table.
    """
    digits = BITS // 4
    edges = [digits * i // (radius + 1) for i in range(radius + 2)]

    def blocks(value: str) -> list[Column]:
        return [F.substring(value, start + 1, stop - start) for start, stop in zip(edges, edges[1:])]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        values = rows.filter("fingerprint IS NOT NULL").select(F.col("fingerprint").alias(name)).distinct()
        return values.select(name, F.posexplode(F.array(*blocks(name))).alias("table", "key"))

    met = tables(queries, "query").join(tables(fingerprints, "found"), ["table", "key"])
    # A pair that agrees in several blocks counts in the first of them only.
    first = F.coalesce(*[F.when(a == b, i) for i, (a, b) in enumerate(zip(blocks("query"), blocks("found")))])
    return (met.filter(F.col("table") == first)
            .select("query", "found", distance(F.col("query"), F.col("found")).alias("distance"))
            .filter(F.col("distance") <= radius))
