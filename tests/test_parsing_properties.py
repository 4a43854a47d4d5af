"""Parsers, rule tables and the latest-row rule agree with plain-Python statements of them.

Generated values are made up for the test, many of them junk on purpose.
"""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retentionkit.functions import rules
from retentionkit.functions.parsing import parse_date, parse_whole_number
from retentionkit.functions.text import canonicalize
from retentionkit.operators.relational import latest_per_key

NUMBER_TEXT = st.one_of(
    st.decimals(min_value=-200, max_value=200, places=3, allow_nan=False).map(str),
    st.integers(min_value=-200, max_value=200).map(lambda i: f" {i} "),
    st.sampled_from(["", "abc", "ten", "$9.99", "9,99", "1e2", "+5", "-0.5", "50.5", "0.5"]),
)


def whole_number(text, lo, hi):
    try:
        value = Decimal(text.strip(" ")).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None
    return int(value) if lo <= value <= hi else None


def canonical(text, ruleset):
    if text is None:
        return ruleset.default
    t = text.strip(" ").lower()
    for rule in ruleset.rules:
        if t in rule.exact or any(s in t for s in rule.contains):
            return rule.canonical
    return ruleset.default


def iso_date(text):
    parts = text.strip(" ").split("-")
    if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[0]) != 4 \
            or not (1 <= len(parts[1]) <= 2 and 1 <= len(parts[2]) <= 2):
        return None
    try:
        return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=50, max_size=200))
def test_whole_numbers(spark, values):
    assert run(spark, values, lambda c: parse_whole_number(c, 16, 100)) == \
        [whole_number(v, 16, 100) for v in values]


SPELLINGS = sorted({s for rs in (rules.GENDER, rules.ACQUISITION_CHANNEL, rules.EVENT_TYPE)
                    for r in rs.rules for s in r.exact + r.contains})
RULE_TEXT = st.one_of(
    st.none(),
    st.builds(lambda pad, word, case: pad + (word.upper() if case else word) + pad,
              st.sampled_from(["", " ", "  "]), st.sampled_from(SPELLINGS + ["x", "non binary", "e-mail"]),
              st.booleans()),
    st.text(alphabet="abcfgilmnoprt_ -", max_size=12),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(RULE_TEXT, min_size=50, max_size=200))
def test_rule_tables(spark, values):
    for ruleset in (rules.GENDER, rules.ACQUISITION_CHANNEL, rules.EVENT_TYPE, rules.PLAN_TYPE):
        assert run(spark, values, lambda c: canonicalize(c, ruleset)) == \
            [canonical(v, ruleset) for v in values]


DATE_TEXT = st.one_of(
    st.builds(lambda y, m, d, pm, pd: f"{y}-{m:0{pm}d}-{d:0{pd}d}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from([1, 2]), st.sampled_from([1, 2])),
    st.sampled_from(["", "soon", "2023/03/05", "2023-03-05x", "23-03-05"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_TEXT, min_size=50, max_size=200))
def test_iso_dates(spark, values):
    assert run(spark, values, lambda c: parse_date(c, ("yyyy-M-d",))) == [iso_date(v) for v in values]


KEYED_ROWS = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3", None]),
              st.one_of(st.none(), st.dates(dt.date(2023, 1, 1), dt.date(2023, 1, 10))),
              st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é", ""])),
              st.one_of(st.none(), st.integers(-2, 2))),
    min_size=1, max_size=120)


def latest_rows(rows):
    """Per key: latest date with NULL above every date, then smallest (s, n), NULL first."""
    def rank(r):
        _, d, s, n = r
        return (d is not None, -(d.toordinal() if d else 0),
                s is not None, s.encode() if s is not None else b"", n is not None, n or 0)
    best = {}
    for r in rows:
        if r[0] not in best or rank(r) < rank(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: (r[0] is not None, r[0] or ""))


@settings(max_examples=8, deadline=None)
@given(KEYED_ROWS)
def test_latest_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k string, d date, s string, n int")
    got = latest_per_key(df.repartition(3), ["k"], "d", ["s", "n"]).collect()
    got = sorted((tuple(r) for r in got), key=lambda r: (r[0] is not None, r[0] or ""))
    assert got == latest_rows(rows)
