"""Draws for a target collection, against a plain-Python statement. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retentionkit.llm import target_resampling, word_runs


def features(text):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected_rows(rows, target, percent):
    """(n_features, weight, score, rank) of every row, in order."""
    found = [features(text) for _, text in rows]
    buckets = [[zlib.crc32(f.encode()) % 10000 for f in runs] for _, runs in found]
    ours = Counter(b for row in buckets for b in row)
    theirs = Counter(zlib.crc32(f.encode()) % 10000 for text in target for f in features(text)[1])
    total, total_target = ours.total() + 10000, theirs.total() + 10000

    def gain(b):
        return math.floor(1000 * math.log((theirs[b] + 1) * total / ((ours[b] + 1) * total_target)))

    out = []
    for (i, _), row in zip(rows, buckets):
        share = (int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, row))
        out.append([len(row), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None])
    long = [k for k, (n, _) in enumerate(found) if n >= 20]
    long.sort(key=lambda k: (-out[k][2], rows[k][0] is not None, rows[k][0]))
    for rank, k in enumerate(long[:percent * len(long) // 100], 1):
        out[k][3] = rank
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("Alpha", "bét", "x9", "Ünder", "词") for b in range(60)]
    rows = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.choice([0, 5, 19, 20, 21, 90]))))
            for i in range(400)]
    return rows + [(500, None), (501, ""), (502, "..!"), (None, " ".join(words[:30])), (503, "long" * 40000 + " end")]


@pytest.mark.parametrize("pivots", [2, 16])
def test_draw_matches_plain_python(spark, rows_to_docs, texts, monkeypatch, pivots):
    monkeypatch.setattr(target_resampling, "PIVOTS", pivots)
    target = ["bét1 bét2 bét3 x91", "词5 Ünder7, bét2", None]
    got = target_resampling.resample(rows_to_docs(texts), spark.createDataFrame([(t,) for t in target], "text string"),
                                     percent=30).collect()
    assert len(got) == len(texts)
    found = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got}
    assert found == {i: row for (i, _), row in zip(texts, expected_rows(texts, target, 30))}


def test_repeated_rows_are_each_ranked_once(spark, rows_to_docs):
    """Rows that are equal in id and score fill the last places, no more."""
    same = " ".join(f"w{i}" for i in range(25))
    target = spark.createDataFrame([("w1 w2",)], "text string")
    got = target_resampling.resample(rows_to_docs([(7, same)] * 10), target, percent=35).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 10


def test_empty_tables(spark, rows_to_docs):
    nothing = rows_to_docs([(1, "a")]).limit(0)
    assert target_resampling.resample(nothing, nothing).count() == 0
    got = target_resampling.resample(rows_to_docs([(1, "a b")]), nothing).first()
    assert (got["n_features"], got["rank"]) == (3, None)


def test_selected_key_is_exact(spark):
    rng = random.Random(5)
    values = [rng.randrange(30) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(F.struct("v").alias("key"))
    for k in (1, 77, 150, 300):
        assert target_resampling.select_key(rows, k)[0] == sorted(values)[k - 1]


def test_run_checksums_equal_those_of_the_joined_words():
    sums, document, n_words = word_runs.run_checksums(pa.array(["Bb  a-ccc", None, "é" * 300 + " z", "q"]).slice(0, 4))
    runs = ["bb", "a", "ccc", "bb a", "a ccc", "bb a ccc"], [], ["é" * 300, "z", "é" * 300 + " z"], ["q"]
    for i, expected in enumerate(runs):
        assert sorted(sums[document == i]) == sorted(zlib.crc32(r.encode()) for r in expected)
    assert n_words.tolist() == [3, 0, 2, 1]
