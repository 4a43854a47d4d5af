"""Personal data in texts: strict patterns, and boosted trees for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers in their standard forms are
found by strict patterns with checks (value range, checksum, number of digits). Looser
patterns then propose further spans, which may overlap. Gradient-boosted trees score each
proposal by its format and the words before it; a threshold per kind, calibrated on examples
set aside, decides. All of it is column expressions: the trained trees become conditions, so
documents are neither shuffled nor leave the JVM.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.llm.columns import unused_name

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats and the look-behinds change no match; they keep long runs linear.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"
CARD = r"[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Looser forms: spelled-out addresses, and digits in any grouping.
LOOSE_EMAIL = (r"[A-Za-z0-9._%+-]{1,64} ?[\[(]? ?(?:at|AT|@) ?[\])]? ?[A-Za-z0-9-]{1,63}"
               r"(?: ?[\[(](?:dot|DOT|\.)[\])] ?| dot )[A-Za-z]{2,24}")
LOOSE_NUMBER = r"(?<![0-9A-Za-z.])[(]?[0-9][0-9 ()./-]{5,40}[0-9](?![0-9A-Za-z])"
#: Single numbers in their usual groupings, which a run of numbers side by side may hold.
SINGLE_NUMBERS = [rf"(?<![0-9A-Za-z.-]){form}(?![0-9A-Za-z]|[.-][0-9])" for form in (
    r"(?<!\b00[0-9]{1,3} )(?:[(][0-9]{3}[)] ?|[0-9]{3}[ ./-])[0-9]{3}[ .-][0-9]{4}",
    r"0[0-9]{1,4}(?:[ /.-][0-9]{5,8}|[ /.-][0-9]{3,4}[ .-][0-9]{3,4}|(?:[ /.-][0-9]{2}){3,4}|(?: [0-9]{3}){2} [0-9]{4})",
    r"[0-9]{4}(?:(?:[ ./-][0-9]{4}){3}|[ ./-][0-9]{6}[ ./-][0-9]{5})",
    r"[0-9]{9,19}")]
CONTEXT_CHARACTERS = 24
#: Share of accepted proposals that must be right among the examples set aside.
PRECISION = 0.99

#: Made-up examples to learn from: kind proposed, personal or not, text with # for a digit.
EXAMPLES = [
    ("phone", 1, "call me on (###) ###-####"), ("phone", 1, "phone ###-###-####"),
    ("phone", 1, "tel. 0## #### ####"), ("phone", 1, "mobile: 07### ######"),
    ("phone", 1, "my cell is ### ### ####"), ("phone", 1, "fax 0#/## ## ## ##"),
    ("phone", 1, "phone: 00## ### ### ####"), ("phone", 1, "text (###)###-####"),
    ("phone", 1, "then ###-###-####"), ("phone", 1, "and (###) ###-####"),
    ("phone", 0, "call on ####-##-##"), ("phone", 0, "text of ##/##/####"),
    ("phone", 0, "order ########"), ("phone", 0, "on ####-##-## we met"),
    ("phone", 0, "from ## / ## / #### on"), ("phone", 0, "isbn ###-#-###-#####-#"),
    ("phone", 0, "invoice no. ####-####"), ("phone", 0, "population ### ### ###"),
    ("phone", 0, "pages ###-### and"), ("phone", 0, "the number ############ was"),
    ("phone", 0, "in ####-#### they"), ("phone", 0, "ratio ##.##/##.## of"),
    ("phone", 0, "20##-##-## ##:##:## start"), ("phone", 0, "at 20##-##-## ##:##"),
    ("phone", 0, "##/##/20## ##:##"), ("phone", 0, "on 1#.##.20## ##:## we"), ("phone", 0, "##.#### #.####"),
    ("phone", 0, "near ##.##### ###.#####"), ("phone", 0, "##.#### ##.#### is"), ("phone", 0, "###-## ###-##"),
    ("phone", 0, "won ##-## ##-## ##-##"), ("phone", 0, "20##/##/## ##.##"), ("phone", 0, "20## 20## 20##"),
    ("phone", 0, "it is ################ then"), ("phone", 0, "id ### ### ####"),
    ("card", 1, "credit card ####/####/####/####"), ("card", 1, "visa ####.####.####.####"),
    ("card", 1, "card number: #### #### #### ####"), ("card", 1, "my mastercard ################"),
    ("card", 0, "tracking ################"), ("card", 0, "the number ################ was"),
    ("card", 0, "serial ####-####-####-####"), ("card", 0, "order ############"),
    ("card", 0, "account of ####.##.##"), ("card", 0, "phone ###-###-####"),
    ("card", 0, "sum ### ### ### ### ###"), ("card", 0, "it was #### #### #### #### then"),
    ("email", 1, "write to ann# (at) mail## (dot) com"), ("email", 1, "mail bob.lee## [at] host#[dot]org"),
    ("email", 1, "contact: eve#@site## dot net"), ("email", 1, "kim## at mail#.(dot)com"),
    ("email", 1, "so joe.k## [at] host##[dot]org said"), ("email", 1, "then eva# (at) site#(dot)com"),
    ("email", 0, "met at noon dot matrix"), ("email", 0, "look at page## dot plots"),
    ("email", 0, "stay at home## dot"), ("email", 0, "we sat at table# dot dot"),
]
COPIES = 60

FEATURES = {
    "digits": lambda body, before: F.length(F.regexp_replace(body, "[^0-9]", "")),
    "length": lambda body, before: F.length(body),
    "groups": lambda body, before: F.size(F.split(body, "[^0-9A-Za-z]+")),
    "last_group": lambda body, before: F.length(F.regexp_extract(body, "[0-9]*$", 0)),
    "brackets": lambda body, before: body.rlike(r"[(\[]").cast("int"),
    "slashes": lambda body, before: F.length(F.regexp_replace(body, "[^/]", "")),
    "dots": lambda body, before: F.length(F.regexp_replace(body, "[^.]", "")),
    "date": lambda body, before: body.rlike(
        r"^(?:[12][0-9]{3} ?[-/.] ?[0-9]{1,2} ?[-/.]|[0-9]{1,2} ?[-/.] ?[0-9]{1,2} ?[-/.] ?[12][0-9]{3}(?![0-9]))").cast("int"),
    "decimals": lambda body, before: body.rlike(r"^[0-9]{1,3}\.[0-9]{2,} +-?[0-9]{1,3}\.[0-9]{2,}$").cast("int"),
    "short_pairs": lambda body, before: body.rlike(r"^[0-9]{1,3}-[0-9]{1,3}(?: [0-9]{1,3}-[0-9]{1,3})+$").cast("int"),
    "phone_word": lambda body, before: before.rlike(r"(?i)\b(?:phone|tel|call|mobile|cell|fax|text)\b|[+]0").cast("int"),
    "card_word": lambda body, before: before.rlike(r"(?i)\b(?:card|visa|mastercard|amex|credit)\b").cast("int"),
    "mail_word": lambda body, before: before.rlike(r"(?i)\b(?:e-?mail|mail|write|contact)\b").cast("int"),
    "label_word": lambda body, before: before.rlike(
        r"(?i)(?:\b(?:order|isbn|invoice|no|id|ref|serial|tracking|pages?|version)\b|[#$€£]) ?\.? ?$").cast("int"),
}


class Detector(NamedTuple):
    trees: list[tuple[float, str]]    # weight and nested conditions as text, from the trained model
    thresholds: dict[str, float]


def _running_totals(numbers: Column) -> Column:
    """Sum of all numbers up to each place. Blocks keep long arrays from being copied per entry."""
    def totals(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda done, x: F.concat(
            done, F.array(F.element_at(done, -1) + x)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / 256).cast("int")),
                         lambda i: F.slice(numbers, i * 256 + 1, 256))
    joined = F.aggregate(
        blocks, F.struct(F.lit(0).alias("total"), F.expr("cast(array() as array<array<int>>)").alias("done")),
        lambda state, block: F.struct(
            F.aggregate(block, state["total"], lambda a, x: a + x).alias("total"),
            F.concat(state["done"], F.array(F.slice(totals(block, state["total"]), 2, 256))).alias("done")),
        lambda state: state["done"])
    return F.flatten(joined)


def find_spans(text: Column, pattern: str, needed: tuple[str, ...] = ()) -> Column:
    """All matches in order as ``start``, ``end`` (exclusive) and ``body``, in code points.

    ``needed``: strings of which every match has one, for a quick look before the search.
    """
    bodies = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, 1, F.size(bodies)), bodies, lambda gap, b: F.length(gap) + F.length(b))
    spans = F.zip_with(_running_totals(steps), bodies, lambda end, body: F.struct(
        (end - F.length(body)).alias("start"), end.alias("end"), body.alias("body")))
    none = F.expr("cast(array() as array<struct<start: int, end: int, body: string>>)")
    possible = reduce(Column.__or__, map(text.contains, needed)) if needed else text.rlike(pattern)
    return F.when(possible & (F.size(bodies) > 0), spans).otherwise(none)


def _digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digits' checksum is right: every second one from the right counts double."""
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(places, F.lit(0), lambda total, i: total + F.when(
        (F.length(digits) - i) % 2 == 0, F.substr(digits, i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                     F.substr(digits, i, F.lit(1)).cast("int") + 1)))
    return total % 10 == 0


def strict_spans(text: Column) -> dict[str, Column]:
    """Per kind the standard forms that pass their checks."""
    address = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

    def is_card(span: Column) -> Column:
        digits = _digits(span["body"])
        return F.length(digits).between(12, 19) & passes_luhn(digits)

    return {
        "email": find_spans(text, EMAIL, ("@",)),
        "ip": F.filter(find_spans(text, IP), lambda s: s["body"].rlike(address)),
        "card": F.filter(find_spans(text, CARD), is_card),
        "phone": F.filter(find_spans(text, PHONE), lambda s: F.length(_digits(s["body"])).between(9, 15)),
    }


def _number_spans(text: Column, runs: Column, strict: Column) -> Column:
    """Runs of digits, the single numbers in them, and what strict spans leave of them."""
    def rest(run: Column) -> Column:
        left = F.aggregate(F.filter(strict, lambda s: _overlap(run, s)), run["body"], lambda body, s: F.concat(
            F.substr(body, F.lit(1), F.greatest(s["start"] - run["start"], F.lit(0))),
            F.repeat(F.lit("x"), F.least(s["end"], run["end"]) - F.greatest(s["start"], run["start"])),
            F.substr(body, F.least(s["end"], run["end"]) - run["start"] + 1)))
        return F.transform(find_spans(left, LOOSE_NUMBER), lambda s: F.struct(
            (s["start"] + run["start"]).alias("start"), (s["end"] + run["start"]).alias("end"), s["body"].alias("body")))

    cut = F.filter(runs, lambda run: F.exists(strict, lambda s: _overlap(run, s)))
    singles = [F.when(F.size(runs) > 0, find_spans(text, form)).otherwise(F.slice(runs, 1, 0))
               for form in SINGLE_NUMBERS]
    return F.array_distinct(F.concat(runs, *singles, F.flatten(F.transform(cut, rest))))


def _proposals(text: Column, numbers: Column) -> Column:
    """Loose addresses and ``numbers`` with their kind and the features of ``FEATURES``."""
    def propose(spans: Column, *kinds: str) -> Column:
        def described(span: Column) -> Column:
            first = F.greatest(span["start"] - 4 * CONTEXT_CHARACTERS, F.lit(0))
            # A number counts as one digit, so that the words before a list hold for all of it.
            before = F.right(F.regexp_replace(F.substr(text, first + 1, span["start"] - first),
                                              "[0-9][0-9 ()./-]*[0-9]", "0"), F.lit(CONTEXT_CHARACTERS))
            values = [measure(span["body"], before).cast("double") for measure in FEATURES.values()]
            return F.array(*(F.struct(
                span["start"].alias("start"), span["end"].alias("end"), F.lit(kind).alias("kind"),
                F.array(*values, F.lit(float(KINDS.index(kind)))).alias("features")) for kind in kinds))
        return F.flatten(F.transform(spans, described))

    return F.concat(propose(find_spans(text, LOOSE_EMAIL, ("dot", "DOT", "(.)", "[.]")), "email"),
                    propose(numbers, "card", "phone"))


def _forms() -> list[tuple[str, float, str, list[int]]]:
    """The examples, and those of numbers with a second one beside; last, where right spans start and end."""
    forms = []
    for kind, label, text in EXAMPLES:
        number = re.search(r"[(]?[0-9#][0-9# ()./-]*#", text)
        if kind == "email" or not label:
            forms.append((kind, float(label), text, []))
            continue
        start, end = number.span()
        forms.append((kind, 1.0, text, [start, end]))
        forms += [(kind, 1.0, text[:end] + gap + number[0], [start, end, end + len(gap), 2 * end - start + len(gap)])
                  for gap in (" ", " / ")]
    return forms


def _examples(spark: SparkSession) -> DataFrame:
    """Each example ``COPIES`` times with other digits, as proposals with features and label.

    Of personal numbers only the whole number is right, under its own kind: neither a part nor
    two in one.
    """
    rows = F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(label).alias("label"), F.lit(text).alias("form"),
                              F.array(*map(F.lit, places)).cast("array<int>").alias("places"))
                     for k, label, text, places in _forms()))
    forms = spark.range(COPIES, numPartitions=1).select("id", F.inline(rows))
    filled = F.expr("""array_join(transform(sequence(1, length(form)), i -> if(substr(form, i, 1) = '#',
        cast(pmod(xxhash64(form, id, i), 10) as string), substr(form, i, 1))), '')""")
    texts = forms.withColumn("text", filled).withColumn("runs", find_spans(F.col("text"), LOOSE_NUMBER))
    numbers = _number_spans(F.col("text"), F.col("runs"), F.slice("runs", 1, 0))
    found = texts.select("id", "label", "places", F.col("kind").alias("meant"),
                         F.inline(_proposals(F.col("text"), numbers)))
    place = F.array_position("places", F.col("start"))
    whole = (F.size("places") == 0) | ((place > 0) & (F.get("places", place.cast("int")) == F.col("end")))
    right = whole & (F.col("kind") == F.col("meant"))
    return found.filter("kind = meant or label = 1").withColumn("label", F.when(right, F.col("label")).otherwise(0.0))


def train_detector(spark: SparkSession) -> Detector:
    """Fit the trees on three quarters of the examples and the thresholds on the rest."""
    rows = _examples(spark).withColumn("vector", array_to_vector("features")).cache()
    model = GBTClassifier(featuresCol="vector", maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(
        rows.filter("id % 4 <> 0"))
    aside = model.transform(rows.filter("id % 4 = 0")).select(
        "kind", "label", vector_to_array("probability")[1].alias("score"))
    levels = aside.select("kind", "label", "score", F.explode(
        F.array(*(F.lit(x / 100) for x in range(50, 100)))).alias("level")).filter("score >= level")
    good = levels.groupBy("kind", "level").agg(F.avg("label").alias("precision")).filter(
        F.col("precision") >= PRECISION).groupBy("kind").agg(F.min("level").alias("level"))
    # A kind that never gets precise enough is never accepted.
    thresholds = {kind: 2.0 for kind in KINDS} | {r["kind"]: r["level"] for r in good.collect()}
    trees = re.split(r"Tree \d+ \(weight ([\d.eE+-]+)\):", model.toDebugString)[1:]
    rows.unpersist()
    return Detector([(float(w), t) for w, t in zip(trees[::2], trees[1::2], strict=True)], thresholds)


def _as_condition(lines: list[str], features: Column) -> Column:
    """A printed tree, taken line by line from the front, as nested conditions."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _as_condition(lines, features)
    lines.pop(0)    # the matching Else
    return F.when(features[int(feature)] <= float(limit), low).otherwise(_as_condition(lines, features))


def personal_score(detector: Detector, features: Column) -> Column:
    margin = sum((F.lit(weight) * _as_condition([x for x in tree.split("\n") if x.strip()], features)
                  for weight, tree in detector.trees), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _accepted(detector: Detector, text: Column, numbers: Column, strict: Column) -> Column:
    """Proposals above their kind's threshold that overlap no strict span."""
    limits = F.create_map(*(F.lit(x) for pair in detector.thresholds.items() for x in pair))
    names = F.array(*map(F.lit, KINDS))
    scored = F.transform(_proposals(text, numbers), lambda p: F.struct(
        p["start"].alias("start"), F.array_position(names, p["kind"]).cast("int").alias("kind"),
        p["end"].alias("end"), personal_score(detector, p["features"]).alias("score"),
        F.element_at(limits, p["kind"]).alias("limit")))
    good = F.filter(scored, lambda p: p["score"] >= p["limit"])
    return F.filter(good, lambda p: ~F.exists(strict, lambda s: _overlap(p, s)))


def _best(found: Column) -> Column:
    """Of overlapping proposals the one with the highest score; of equal ones the longest."""
    def better(p: Column, q: Column) -> Column:
        def rank(x: Column) -> Column:
            return F.struct(x["score"], -x["kind"], x["end"] - x["start"], -x["start"])

        return _overlap(p, q) & (rank(q) > rank(p))

    return _of_kind(F.filter(found, lambda p: ~F.exists(found, lambda q: better(p, q))))


def _of_kind(spans: Column, kind: int | None = None) -> Column:
    """Start, kind and end of each span; ``kind`` counts from 1 in ``KINDS``."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (s["kind"] if kind is None else F.lit(kind)).alias("kind"),
        s["end"].alias("end")))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``strict_spans`` and ``spans``.

    The counts and ``strict_spans`` are those of the strict patterns; ``spans`` also has what
    the trees accept. Places are code points, ends exclusive. A null text has no spans. Each
    row is searched by itself; columns of ``docs`` with those names are replaced.
    """
    detector = train_detector(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = strict_spans(text)
    own = {name: unused_name(docs, f"_{name}") for name in (*KINDS, "strict", "runs", "numbers", "more")}
    out = docs
    for number, kind in enumerate(KINDS, 1):
        out = out.withColumn(own[kind], _of_kind(found[kind], number))
    strict, runs, numbers, more = (F.col(own[name]) for name in ("strict", "runs", "numbers", "more"))
    out = out.withColumn(own["strict"], F.concat(*(F.col(own[kind]) for kind in KINDS)))
    out = out.withColumn(own["runs"], find_spans(text, LOOSE_NUMBER))
    out = out.withColumn(own["numbers"], _number_spans(text, runs, strict))
    out = out.withColumn(own["more"], _accepted(detector, text, numbers, strict))
    # The text may stand in a column that the results replace, so they come last, all at once.
    out = out.withColumns({f"n_{kind}": F.size(own[kind]).cast("long") for kind in KINDS} | {
        "strict_spans": _listed(strict), "spans": _listed(F.concat(strict, _best(more)))})
    return out.drop(*own.values())
