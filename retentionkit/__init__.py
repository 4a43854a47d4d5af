"""Spark-native customer-retention analytics.

Cleans five raw subscription-app feeds (users, subscriptions, events, surveys and
experiment assignments) into a star schema, audits their quality, rolls them up into
per-user features and a churn label, compares experiment arms, and trains, evaluates and
explains churn models. Every step is a ``DataFrame -> DataFrame`` function that Spark
plans and runs in parallel; see ``retentionkit.plans`` for the end-to-end jobs.
"""

from retentionkit.config import RetentionConfig, DEFAULT_CONFIG

__all__ = ["RetentionConfig", "DEFAULT_CONFIG"]
