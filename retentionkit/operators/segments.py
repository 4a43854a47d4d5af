"""Behavioural segments of users: k-means over activity and spending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.sources.store import TableStore

SEGMENT_FEATURES = ("total_events", "active_days", "events_last_30d", "num_subscriptions", "total_revenue")
#: Share of users that must be nearest to the mean of their own segment.
SETTLED_SHARE = 0.99
ATTEMPTS = 10


def _coordinates(features: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Logarithms of the columns, with mean 0 and deviation 1 over all users; 0 if constant."""
    logs = [F.log1p(F.col(c).cast("double")) for c in columns]
    found = features.agg(*(f(x) for x in logs for f in (F.avg, F.stddev_pop, F.min, F.max))).first()
    return [(x - found[i]) / found[i + 1] if found[i + 2] != found[i + 3] else F.lit(0.0)
            for i, x in zip(range(0, len(found), 4), logs, strict=True)]


def _nearest(point: list[Column], centres: Sequence[Sequence[float]]) -> Column:
    """Number of the centre with the smallest straight-line distance."""
    distances = F.array(*(sum(((x - float(c)) * (x - float(c)) for x, c in zip(point, centre, strict=True)), F.lit(0.0))
                          for centre in centres))
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _means(points: DataFrame, point: list[Column], segment: Column) -> list:
    """Per segment, by rising mean of the first feature: its centre. ``points`` are weighted."""
    def mean(x: Column) -> Column:
        return F.sum(x * F.col("users")) / F.sum("users")

    rows = points.groupBy(segment.alias("segment")).agg(
        mean(F.col(SEGMENT_FEATURES[0])).alias("level"), F.array(*map(mean, point)).alias("centre"))
    return [r["centre"] for r in rows.orderBy("level", "segment").collect()]


def _settled(points: DataFrame, point: list[Column], centres: Sequence, segments: int) -> list | None:
    """Centres moved to the means of their users, if that leaves nearly everyone in place."""
    means = _means(points, point, _nearest(point, centres))
    if len(means) < segments:
        return None
    again = _means(points, point, _nearest(point, means))
    stay = F.sum(F.when(_nearest(point, means) == _nearest(point, again), F.col("users")).otherwise(0))
    share = points.agg(stay / F.sum("users")).first()[0]
    return means if len(again) == segments and share >= SETTLED_SHARE else None


def segment_users(features: DataFrame, store: TableStore, segments: int = 5, seed: int = 42) -> DataFrame:
    """``user_id`` and ``segment`` of every user, numbered by rising mean of events.

    Users with equal values share a segment. With fewer different users than ``segments``,
    each kind is a segment of its own. Also writes ``segment_profile``: users and churn rate
    per segment.
    """
    if not features.take(1):
        return features.select("user_id", F.lit(0).alias("segment"))
    point = _coordinates(features, SEGMENT_FEATURES)
    points = store.write(features.groupBy(*SEGMENT_FEATURES).agg(F.count(F.lit(1)).alias("users")),
                         "analytics", "segment_points")
    few = points.select(F.array(*point).alias("centre"), SEGMENT_FEATURES[0]).limit(segments).collect()
    if len(few) < segments:
        centres = [r["centre"] for r in sorted(few, key=lambda r: r[1])]
    else:
        # Numbers follow the users that end up in a segment, not those its centre was taken from.
        vectors = points.withColumn("point", array_to_vector(F.array(*point)))
        for attempt in range(ATTEMPTS):
            model = KMeans(k=segments, featuresCol="point", weightCol="users", maxIter=300, tol=1e-6,
                           seed=seed + attempt).fit(vectors)
            centres = _settled(points, point, model.clusterCenters(), segments)
            if centres:
                break
        centres = centres or model.clusterCenters()
        level = F.sum(F.col(SEGMENT_FEATURES[0]) * F.col("users")) / F.sum("users")
        order = points.groupBy(_nearest(point, centres).alias("centre")).agg(level.alias("level")).orderBy(
            "level", "centre").collect()
        centres = [centres[r["centre"]] for r in order]
    labelled = store.write(features.select("user_id", "churned", _nearest(point, centres).alias("segment")),
                           "analytics", "user_segments")
    store.write(labelled.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), F.avg("churned").alias("churn_rate")),
                "analytics", "segment_profile")
    return labelled.select("user_id", "segment")
