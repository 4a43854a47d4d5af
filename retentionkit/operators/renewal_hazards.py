"""Which traits of a subscription speed up or slow down its renewal (proportional hazards)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAITS = ("annual", "price", "duration", "earlier", "plan_basic", "plan_premium")


def renewal_traits(waits: DataFrame, users: DataFrame) -> DataFrame:
    """``wait_days``, ``renewed`` and the array ``x`` of each ended subscription's traits."""
    plans = users.select("user_id", "plan_type")

    def flag(condition):
        return F.when(condition, 1.0).otherwise(0.0)

    return waits.join(plans, "user_id", "left").select("wait_days", "renewed", F.array(
        flag(F.col("billing_period") == "annual"), F.col("price_usd").cast("double") / 10,
        F.col("duration_days") / 365, F.col("earlier").cast("double"),
        flag(F.col("plan_type") == "basic"), flag(F.col("plan_type") == "premium")).alias("x"))


def _slopes(observed: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Value, gradient and curvature of the penalised partial log-likelihood.

    Sums per number of days come from the cluster; at most one row per day of the calendar
    reaches the driver.
    """
    n = len(weights)
    x = [F.get("x", F.lit(i)) for i in range(n)]
    risk = F.exp(sum((xi * float(w) for xi, w in zip(x, weights)), F.lit(0.0)))
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    rows = observed.groupBy("wait_days").agg(
        F.count_if("renewed"), *(F.sum(F.when(F.col("renewed"), xi).otherwise(0.0)) for xi in x),
        F.sum(risk), *(F.sum(risk * xi) for xi in x), *(F.sum(risk * x[i] * x[j]) for i, j in pairs)).collect()
    table = np.array(sorted(map(tuple, rows), reverse=True), float)
    renewed, chosen = table[:, 1], table[:, 2:2 + n].sum(0)
    # Subscriptions at risk on a day are those that waited at least as long.
    at_risk = np.cumsum(table[:, 2 + n:], axis=0)
    total, first = at_risk[:, 0], at_risk[:, 1:1 + n] / at_risk[:, :1]
    second = np.zeros((len(table), n, n))
    for (i, j), column in zip(pairs, at_risk[:, 1 + n:].T):
        second[:, i, j] = second[:, j, i] = column / total
    value = chosen @ weights - renewed @ np.log(total) - weights @ weights / 2
    gradient = chosen - renewed @ first - weights
    curvature = np.einsum("t,tij->ij", renewed, second - first[:, :, None] * first[:, None, :]) + np.eye(n)
    return value, gradient, curvature


def renewal_hazards(observed: DataFrame, steps: int = 50) -> DataFrame:
    """``hazard_ratio`` and ``standard_error`` per trait; a ratio above 1 means sooner renewal.

    Maximises the partial likelihood (ties by Breslow) less half the squared weights, by Newton
    steps that are halved until the value rises. ``observed`` should be a written table, since
    every step reads it. Without renewals both results are 1.
    """
    weights = np.zeros(len(TRAITS))
    errors = np.ones(len(TRAITS))
    if not observed.where("renewed").isEmpty():
        value, gradient, curvature = _slopes(observed, weights)
        for _ in range(steps):
            move = np.linalg.solve(curvature, gradient)
            if np.abs(move).max() < 1e-10:
                break
            found = _slopes(observed, weights + move)
            while found[0] < value - 1e-9 * abs(value):
                move /= 2
                found = _slopes(observed, weights + move)
            weights, (value, gradient, curvature) = weights + move, found
        errors = np.sqrt(np.diag(np.linalg.inv(curvature)))
    rows = list(zip(TRAITS, np.exp(weights).tolist(), errors.tolist(), strict=True))
    return observed.sparkSession.createDataFrame(rows, "trait string, hazard_ratio double, standard_error double")
