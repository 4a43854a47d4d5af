"""Typed parsing of raw text columns.

Raw feeds arrive as text. These parsers never throw on bad input (the session may run
in ANSI mode): anything that does not fit the expected shape becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentionkit.functions.rules import FALSE_SPELLINGS, TRUE_SPELLINGS

# ISO local date, optionally followed by T or a space and a time of day.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, formats: Sequence[str]) -> Column:
    """Trimmed text as a date under the first of ``formats`` that parses, else NULL."""
    text = F.trim(_col(c))
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats]) if len(formats) > 1 \
        else F.try_to_date(text, formats[0])


def parse_iso_timestamp(c: str | Column) -> Column:
    """Trimmed ISO text as a zoneless timestamp; epoch numbers, slashes and junk give NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_decimal(c: str | Column, lo: int, hi: int, scale: int) -> Column:
    """Trimmed decimal text rounded half away from zero, kept only inside ``[lo, hi]``.

    ``scale`` is the number of decimal places kept; values outside the inclusive range become
    NULL rather than being clamped.
    """
    number = F.trim(_col(c)).try_cast(f"decimal(38,{scale})")
    return F.when(number.between(lo, hi), number)


def parse_whole_number(c: str | Column, lo: int, hi: int) -> Column:
    """Like ``parse_decimal`` without decimal places: '9.99' is 10 and '32.0' is 32."""
    return parse_decimal(c, lo, hi, 0).cast("int")


def parse_boolean(c: str | Column) -> Column:
    """TRUE/1/T is true and FALSE/0/F false, in any case; anything else is NULL."""
    text = F.upper(F.trim(_col(c)))
    return (F.when(text.isin(*TRUE_SPELLINGS), F.lit(True))
            .when(text.isin(*FALSE_SPELLINGS), F.lit(False)))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with an empty result as NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))
