"""SimHash fingerprints and the search among them. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retentionkit.llm import simhash


def differing(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


def fingerprints_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    found = rows.select("i", simhash.fingerprint(spark, F.col("text")).alias("f")).collect()
    return [r["f"] for r in sorted(found)]


def test_equal_words_give_equal_fingerprints_and_edits_stay_near(spark):
    rng = random.Random(13)
    words = [f"w{i}" for i in range(4000)]
    texts = [rng.choices(words, k=200) for _ in range(40)]
    edited = [t[:190] + rng.choices(words, k=10) for t in texts]
    lines = [" ".join(t) for t in texts + edited]
    found = fingerprints_of(spark, lines + [lines[0].upper() + " \n", None, "", " \t", "x" * 300_000])
    assert all(len(f) == simhash.BITS // 4 for f in found)
    assert found[80] == found[0] and found[81] == found[82] == found[83] == "0" * 64 != found[84]
    near = [differing(found[i], found[40 + i]) for i in range(40)]
    far = [differing(found[i], found[j]) for i in range(40) for j in range(i)]
    assert max(near) < 50 < 80 < min(far)


def test_weights_match_single_votes(spark):
    """One text's fingerprint is the sign of the votes of its terms, one at a time."""
    text = "b a a c a b a a"
    _, hashes, weights = simhash._weighted_terms(pa.array([text]))
    terms = {"a": 5, "b": 2, "c": 1, "b a": 2, "a a": 2, "a c": 1, "c a": 1, "a b": 1}
    assert sorted(weights) == sorted(round(16 * (1 + np.log(n))) for n in terms.values())
    votes = [0] * simhash.BITS
    for value, weight in zip(hashes, weights):
        for first in range(0, simhash.BITS, 64):
            value = simhash._scrambled(np.array([value]) + np.uint64(0x9E3779B97F4A7C15))[0]
            for bit in range(64):
                votes[first + bit] += weight if int(value) >> (63 - bit) & 1 else -weight
    assert fingerprints_of(spark, [text]) == [f"{int(''.join('01'[int(v > 0)] for v in votes), 2):064x}"]


@pytest.mark.parametrize("radius", [0, 3, 7, 20])
def test_search_finds_exactly_the_fingerprints_within_the_radius(spark, radius):
    rng = random.Random(radius)
    values = []
    for _ in range(20):
        center = rng.getrandbits(256)
        values += [center] + [center ^ sum(1 << b for b in rng.sample(range(256), rng.randrange(1, 26))) for _ in range(20)]
    values = [f"{v:064x}" for v in values]
    rows = spark.createDataFrame([(v, i) for i, v in enumerate([*values, values[0], None])], "fingerprint string, key int")
    queries = rows.filter(F.col("key") % 5 == 0)
    got = simhash.find_within(queries, rows, radius).collect()
    expected = {(a, b, differing(a, b)) for a in values[::5] for b in values if differing(a, b) <= radius}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert simhash.find_within(queries.limit(0), rows, radius).count() == 0


def test_likeness_is_the_share_of_equal_bits(spark):
    row = spark.createDataFrame([("f" * 64, "7" + "f" * 62 + "0")], "a string, b string")
    assert row.select(simhash.likeness(F.col("a"), F.col("b"))).first()[0] == 1 - 5 / 256
