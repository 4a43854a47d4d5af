"""Operators that compare documents with each other, against brute force on small rows.

All texts are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from retentionkit.llm import components, exact_dedup, mixing, near_duplicates


def brute_force_groups(rows):
    """Shingles and smallest reachable id of every document."""
    sets = {}
    for i, text in rows:
        fold = {c: c + 32 for c in range(65, 91)}
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.fixture(scope="module")
def near_copies():
    """Near copies of one text, texts that share a passage, short texts, and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    base, passage = rng.choices(words, k=150), rng.choices(words, k=55)
    rows = []
    for i in range(450):
        text = list(base) if i % 3 == 0 else rng.choices(words, k=rng.choice([1, 4, 10, 60]))
        if i % 3 == 0:
            for _ in range(rng.choice([0, 0, 1, 3, 5, 8, 12])):
                text[rng.randrange(len(text))] = rng.choice(words)
        elif i % 3 == 1:
            text += passage
        rows.append((i, " ".join(text)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO")]


@pytest.mark.parametrize("block", [4096, 40])
def test_near_duplicates_match_brute_force(rows_to_docs, near_copies, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    got = near_duplicates.find_near_duplicates(rows_to_docs(near_copies)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force_groups(near_copies)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_short_texts_with_longer_copies_match_brute_force(rows_to_docs):
    """The shorter text's sketch is its whole set, the longer one's is cut."""
    rows = []
    for short in range(60, 64):
        for long in range(78, 85):
            for _ in range(5):
                words = [f"w{len(rows)}x{i}" for i in range(long + 4)]
                rows += [(len(rows), " ".join(words[:short + 4])), (len(rows) + 1, " ".join(words))]
    got = near_duplicates.find_near_duplicates(rows_to_docs(rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force_groups(rows)


def test_near_duplicates_of_odd_tables(rows_to_docs):
    assert near_duplicates.find_near_duplicates(rows_to_docs([]).limit(0)).count() == 0
    got = near_duplicates.find_near_duplicates(rows_to_docs([(None, "a b"), (3, "a b"), (3, "a b"), (2, "A b")]))
    assert sorted(map(tuple, got.collect()), key=str) == [
        (2, 1, 2, True), (3, 1, 2, False), (3, 1, 2, False), (None, 1, None, True)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(101, 100), (100, 102)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda body: F.lit("clash")])
def test_exact_copies(rows_to_docs, digest):
    rows = [(1, "A b"), (2, "a B"), (2, "a B"), (None, "a b"), (3, None), (4, ""), (None, "q"), (None, "r"), (9, "Ä")]
    found = exact_dedup.ExactDedup(rows_to_docs(rows), digest=digest)
    report = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found.report().collect()), key=str)
    assert report == sorted([(1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, True), (None, 2, 4, False),
                             (3, 4, 2, False), (4, 4, 2, True), (None, None, 1, True), (None, None, 1, True),
                             (9, 9, 1, True)], key=str)
    stay = found.unique()
    assert stay.columns == rows_to_docs(rows).columns
    assert sorted(r["text"] for r in stay.collect()) == ["", "a B", "q", "r", "Ä"]


def test_exact_dedup_remembers_earlier_runs(spark, rows_to_docs):
    from retentionkit.session import run_folder

    folder, first = run_folder(spark, "remember"), rows_to_docs([(5, "old text"), (6, "other")])
    exact_dedup.ExactDedup(first, folder=folder)
    later = exact_dedup.ExactDedup(rows_to_docs([(1, "OLD text"), (7, "new")]), folder=folder, earlier=first)
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in later.report().collect()} == {
        1: (5, False), 7: (7, True)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([0, 1, 3, 10, 40, 40, 300]), rng.choice(["a", "a", "a", "b", "c", None]))
            for i in range(3000)] + [(i, "copy " * 40, "a") for i in range(3000, 6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).collect()
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    # Weights 5, 2, 1 and again 5; the small null source stops at three times its size.
    total, stopped = {s: 0 for s in sizes}, 3 * sizes[None]
    rest = (sum(sizes.values()) - stopped) / 8
    expected = {"a": 5 * rest, "b": 2 * rest, "c": rest, None: stopped}
    for r in mixed:
        assert 0 <= r["copies"] <= 3 and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
        total[r["source"]] += r["size"] * r["copies"]
    assert all(abs(total[s] - expected[s]) <= 5 for s in sizes)
    assert sorted(map(str, mixing.mix(docs).collect())) == sorted(map(str, mixed))
    repeated = mixing.repeat_documents(docs, mixing.mix(docs))
    assert repeated.columns == docs.columns and repeated.count() == sum(r["copies"] for r in mixed)


def test_mix_of_an_empty_table_and_of_priors(spark):
    docs = spark.createDataFrame([(i, "a b c d", "s", float(i % 3)) for i in range(300)],
                                 "doc_id long, text string, source string, prior double")
    assert mixing.mix(docs.limit(0)).count() == 0
    taken = {}
    for r in mixing.mix(docs, prior_column="prior").collect():
        taken.setdefault(r["doc_id"] % 3, []).append(r["copies"])
    # Twice the prior gives twice the rate, and no prior none.
    assert sum(taken[0]) == 0 and sum(taken[1]) == 100 and sum(taken[2]) == 200
