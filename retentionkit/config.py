"""Business parameters shared by every job.

One frozen object carries the reference date, the churn window and the validity ranges,
so that a label, its features and the audits always agree on them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RetentionConfig:
    # Day on which churn is judged and recency is measured.
    ref_date: _dt.date = _dt.date(2024, 12, 31)
    # A user is churned when active or paid history ends more than this many days earlier.
    churn_days: int = 45
    # Trailing activity windows, in days; both include their first day.
    recent_days_long: int = 30
    recent_days_short: int = 7
    # The experiment whose arm is carried into the feature table.
    experiment: str = "onboarding_v2"
    # Inclusive valid ranges of raw numbers.
    age_range: tuple[int, int] = (16, 100)
    price_range: tuple[int, int] = (0, 50)
    # Decimal places of prices: 0 rounds to whole units, 2 keeps cents.
    price_scale: int = 0
    nps_range: tuple[int, int] = (0, 10)
    csat_range: tuple[int, int] = (1, 5)
    # Billing terms that count as standard, and the longest credible subscription.
    standard_terms: tuple[int, ...] = (30, 365)
    max_duration_days: int = 1825
    # A comment is meaningful when its cleaned text is longer than this.
    meaningful_chars: int = 50
    # Model split and seed.
    test_fraction: float = 0.25
    seed: int = 42

    @property
    def cutoff_date(self) -> _dt.date:
        """Last day of activity that still counts as retained is this day."""
        return self.ref_date - _dt.timedelta(days=self.churn_days)

    def with_ref_date(self, ref_date: _dt.date | str) -> "RetentionConfig":
        if isinstance(ref_date, str):
            ref_date = _dt.date.fromisoformat(ref_date)
        return replace(self, ref_date=ref_date)


DEFAULT_CONFIG = RetentionConfig()
