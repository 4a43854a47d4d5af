"""Band labels for ages, scores and activity measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands by exclusive upper bound; ages 16 and 17 fall in the first band.
AGE_BANDS = ((25, "18-24"), (35, "25-34"), (45, "35-44"), (60, "45-59"))
AGE_TOP_BAND = "60+"
# NPS and CSAT bands by inclusive upper bound.
NPS_BANDS = ((6, "detractor"), (8, "passive"), (10, "promoter"))
CSAT_BANDS = ((2, "low"), (3, "neutral"), (5, "high"))
NO_RESPONSE = "no response"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_below(c: str | Column, bands: Sequence[tuple[float, str]], top: str,
               null_label: str | None) -> Column:
    """First band whose exclusive upper bound exceeds the value; ``top`` above all."""
    value = _col(c)
    expr = F.when(value.isNull(), F.lit(null_label))
    for upper, label in bands:
        expr = expr.when(value < upper, F.lit(label))
    return expr.otherwise(F.lit(top))


def band_at_most(c: str | Column, bands: Sequence[tuple[float, str]],
                 null_label: str | None, top: str | None = None) -> Column:
    """First band whose inclusive upper bound is at least the value."""
    value = _col(c)
    expr = F.when(value.isNull(), F.lit(null_label))
    for upper, label in bands:
        expr = expr.when(value <= upper, F.lit(label))
    return expr.otherwise(F.lit(top))


def age_bucket(c: str | Column) -> Column:
    return band_below(c, AGE_BANDS, AGE_TOP_BAND, "unknown")


def nps_category(c: str | Column) -> Column:
    return band_at_most(c, NPS_BANDS, NO_RESPONSE)


def csat_category(c: str | Column) -> Column:
    return band_at_most(c, CSAT_BANDS, NO_RESPONSE)
