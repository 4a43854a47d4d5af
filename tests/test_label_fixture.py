"""End-to-end churn label on hand-built feeds around the cutoff (reference date 2024-12-31).

The users, events and subscriptions are made up for the test.
"""

import pytest

from retentionkit.plans.warehouse import Warehouse
from retentionkit.sources.feeds import FEED_COLUMNS, RawFeeds

USERS = ["on_cutoff", "past_cutoff", "no_history", "future", "edges", "lapsed", "bad_price",
         "reversed", "paid_idle"]
EVENTS = {"on_cutoff": ["2024-11-16"], "past_cutoff": ["2024-11-15"], "future": ["2025-01-20"],
          "edges": ["2024-11-30", "2024-12-01", "2024-12-23", "2024-12-24"],
          "lapsed": ["2024-12-30"], "bad_price": ["2024-12-30"], "reversed": ["2024-12-30"],
          "paid_idle": ["2024-10-01"]}
SUBS = {"lapsed": ("2024-01-01", "2024-01-31", "9.99"), "bad_price": ("2024-01-01", "2024-01-31", "9999.99"),
        "reversed": ("2024-11-20", "2024-11-10", "15"), "paid_idle": ("2024-06-01", "2025-06-01", "30")}
# user: days since, last 30d, last 7d, subs, revenue, churned
EXPECTED = {
    "on_cutoff": (45, 0, 0, 0, 0, 0), "past_cutoff": (46, 0, 0, 0, 0, 1),
    "no_history": (None, 0, 0, 0, 0, 0), "future": (0, 1, 1, 0, 0, 0),
    "edges": (7, 3, 1, 0, 0, 0), "lapsed": (1, 1, 1, 1, 10, 1), "bad_price": (1, 1, 1, 0, 0, 0),
    "reversed": (1, 1, 1, 1, 15, 0), "paid_idle": (91, 0, 0, 1, 30, 1),
}


@pytest.fixture(scope="module")
def features(spark):
    def frame(feed, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS[feed]))

    users = frame("users_raw", [(u, "2023-01-01", "usa", "30", "f", "free", "fb", "ios") for u in USERS])
    events = frame("events_raw", [(f"{u}-{i}", u, f"{d}T10:00:00", "app_open", "s", "ios", "ios")
                                  for u, ds in EVENTS.items() for i, d in enumerate(ds)])
    subs = frame("subscriptions_raw", [(f"s-{u}", u, s, e, "monthly", p, "true")
                                       for u, (s, e, p) in SUBS.items()])
    surveys = frame("survey_responses_raw", [])
    assignments = frame("experiment_assignments_raw", [])
    raw = RawFeeds(users, subs, events, surveys, assignments)
    return {r["user_id"]: r for r in Warehouse.build(raw).ftr_churn.collect()}


@pytest.mark.parametrize("user", USERS)
def test_label_fixture(features, user):
    r = features[user]
    got = (r["days_since_last_event"], r["events_last_30d"], r["events_last_7d"],
           r["num_subscriptions"], int(r["total_revenue"]), r["churned"])
    assert got == EXPECTED[user]


def test_every_user_has_one_row(features):
    assert sorted(features) == sorted(USERS)
    assert features["no_history"]["experiment_variant"] == "no_experiment"
    assert features["no_history"]["no_survey_flag"] == 1
