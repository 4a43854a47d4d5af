"""Text normalisation, rule-based canonicalisation and comment flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentionkit.functions.rules import RuleSet

# One markup tag: '<', one or more characters other than '>', then '>'.
MARKUP_TAG_PATTERN = r"<[^>]+>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c: str | Column) -> Column:
    """Trimmed, lower-cased text: the form every rule table is matched against."""
    return F.lower(F.trim(_col(c)))


def canonicalize(c: str | Column, rules: RuleSet) -> Column:
    """Map raw spellings to a canonical value by ordered exact and substring rules."""
    t = normalized(c)
    expr = None
    for rule in rules.rules:
        tests = []
        if rule.exact:
            tests.append(t.isin(*rule.exact))
        tests.extend(t.contains(s) for s in rule.contains)
        test = tests[0]
        for extra in tests[1:]:
            test = test | extra
        expr = F.when(test, F.lit(rule.canonical)) if expr is None \
            else expr.when(test, F.lit(rule.canonical))
    return expr.otherwise(F.lit(rules.default))


def strip_markup(c: str | Column) -> Column:
    """Remove every markup tag, then trim; URLs, emoji, inner spaces and line breaks stay."""
    return F.trim(F.regexp_replace(_col(c), MARKUP_TAG_PATTERN, ""))


def has_url(c: str | Column) -> Column:
    """Text mentions 'http' in any case; false for NULL."""
    return F.coalesce(F.lower(_col(c)).contains("http"), F.lit(False))


def has_html(c: str | Column) -> Column:
    """Text holds both '<' and '>' in any order; false for NULL."""
    text = _col(c)
    return F.coalesce(text.contains("<") & text.contains(">"), F.lit(False))


def is_meaningful(clean: str | Column, min_chars: int) -> Column:
    """1 when the cleaned text is longer than ``min_chars`` code points, else 0."""
    return F.when(F.length(_col(clean)) > min_chars, 1).otherwise(0)
