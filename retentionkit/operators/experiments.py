"""Experiment evaluation: arm balance, outcomes per arm, effects and significance.

Arms come from ``experiment_variant``: users of the experiment assigned to control or
treatment. Users outside the experiment are excluded, so ``is_treatment`` (which is 0
for them and for control alike) never forms an arm. Per-arm statistics are one grouped
aggregation; everything after it works on a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.functions.stats import Z_95, chi2_1df_upper_tail, normal_two_sided_p, safe_divide

ARMS = ("control", "treatment")
# Outcome metrics: name -> whether it is a proportion (0/1) or a mean.
OUTCOME_METRICS = (
    ("churned", True), ("has_active_sub", True), ("total_events", False),
    ("engagement_events", False), ("total_revenue", False), ("avg_nps_score", False),
)
BALANCE_ATTRIBUTES = ("age", "plan_free", "plan_basic", "plan_premium", "age_missing")
PRACTICAL_EFFECT = 0.2
ALPHA = 0.05
BALANCE_MAX_STANDARDIZED_DIFF = 0.1


def arms(features: DataFrame) -> DataFrame:
    """Users assigned to an arm, with their arm."""
    return features.where(F.col("experiment_variant").isin(*ARMS)) \
        .withColumn("arm", F.col("experiment_variant"))


def experiment_balance(features: DataFrame, planned_treatment_share: float = 0.5) -> DataFrame:
    """Arm sizes against the planned split and standardised differences of attributes."""
    a = arms(features).select(
        "arm",
        F.col("age").cast("double").alias("age"),
        *[F.when(F.col("plan_type") == p, 1.0).otherwise(0.0).alias(f"plan_{p}")
          for p in ("free", "basic", "premium")],
        F.when(F.col("age").isNull(), 1.0).otherwise(0.0).alias("age_missing"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for attr in BALANCE_ATTRIBUTES:
        aggs += [F.avg(attr).alias(f"{attr}__mean"), F.var_samp(attr).alias(f"{attr}__var")]
    per_arm = a.groupBy("arm").agg(*aggs)
    # Pivot the two arm rows into one row with control and treatment columns.
    wide = per_arm.agg(*[
        F.max(F.when(F.col("arm") == arm, F.col(c))).alias(f"{arm}__{c}")
        for arm in ARMS for c in per_arm.columns if c != "arm"])
    nc = F.coalesce(F.col("control__n"), F.lit(0)).cast("double")
    nt = F.coalesce(F.col("treatment__n"), F.lit(0)).cast("double")
    total = nc + nt
    exp_t = total * planned_treatment_share
    exp_c = total * (1 - planned_treatment_share)
    chi2 = F.when(total > 0, (nc - exp_c) * (nc - exp_c) / exp_c + (nt - exp_t) * (nt - exp_t) / exp_t)
    rows = [F.struct(F.lit("arm_size").alias("attribute"), nc.alias("control_value"),
                     nt.alias("treatment_value"), chi2.alias("statistic"),
                     chi2_1df_upper_tail(chi2).alias("p_value"))]
    for attr in BALANCE_ATTRIBUTES:
        mc, mt = F.col(f"control__{attr}__mean"), F.col(f"treatment__{attr}__mean")
        vc, vt = F.col(f"control__{attr}__var"), F.col(f"treatment__{attr}__var")
        denom = F.sqrt((vc + vt) / 2)
        rows.append(F.struct(F.lit(attr).alias("attribute"), mc.alias("control_value"),
                             mt.alias("treatment_value"),
                             safe_divide(mt - mc, denom).alias("statistic"),
                             F.lit(None).cast("double").alias("p_value")))
    return wide.select(F.inline(F.array(*rows)))


def experiment_outcomes(features: DataFrame,
                        metrics: Sequence[tuple[str, bool]] = OUTCOME_METRICS) -> DataFrame:
    """Per arm and metric: users with a value, mean and sample variance."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"),
                                 F.col(m).cast("double").alias("value")) for m, _ in metrics])
    long = arms(features).select("arm", F.inline(entries)).where(F.col("value").isNotNull())
    return long.groupBy("arm", "metric").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"),
    )


def _arms_side_by_side(outcomes: DataFrame) -> DataFrame:
    """One row per metric with control (c) and treatment (t) users, mean and variance."""
    metric_kind = F.create_map(*[x for m, prop in OUTCOME_METRICS for x in (F.lit(m), F.lit(prop))])
    wide = outcomes.groupBy("metric").agg(*[
        F.max(F.when(F.col("arm") == arm, F.col(c))).alias(f"{arm[0]}_{c}")
        for arm in ARMS for c in ("users", "mean", "variance")])
    return wide.withColumn("is_proportion", F.coalesce(metric_kind[F.col("metric")], F.lit(False)))


def experiment_effects(outcomes: DataFrame, min_effect: float = PRACTICAL_EFFECT) -> DataFrame:
    """Absolute and relative lift, Cohen's h or d, and whether the effect is practical."""
    w = _arms_side_by_side(outcomes)
    pc, pt = F.col("c_mean"), F.col("t_mean")
    nc, nt = F.col("c_users").cast("double"), F.col("t_users").cast("double")
    vc, vt = F.col("c_variance"), F.col("t_variance")
    lift = pt - pc
    h = F.lit(2.0) * F.asin(F.sqrt(pt)) - F.lit(2.0) * F.asin(F.sqrt(pc))
    pooled_sd = F.sqrt(F.when(nc + nt - 2 > 0, ((nc - 1) * vc + (nt - 1) * vt) / (nc + nt - 2)))
    d = F.when(pooled_sd > 0, lift / pooled_sd)
    effect = F.when(F.col("is_proportion"), h).otherwise(d)
    return w.select(
        "metric", pc.alias("control_mean"), pt.alias("treatment_mean"),
        lift.alias("absolute_lift"), safe_divide(lift, pc).alias("relative_lift"),
        effect.alias("effect_size"),
        F.coalesce(F.abs(effect) >= min_effect, F.lit(False)).alias("practical"))


def experiment_significance(outcomes: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Pooled two-proportion z or Welch statistic, two-sided p-value and 95% interval."""
    w = _arms_side_by_side(outcomes)
    pc, pt = F.col("c_mean"), F.col("t_mean")
    nc, nt = F.col("c_users").cast("double"), F.col("t_users").cast("double")
    vc, vt = F.col("c_variance"), F.col("t_variance")
    pooled = (pt * nt + pc * nc) / (nt + nc)
    se_pooled = F.sqrt(pooled * (1 - pooled) * (1 / nc + 1 / nt))
    se_prop = F.sqrt(pt * (1 - pt) / nt + pc * (1 - pc) / nc)
    se_mean = F.sqrt(vt / nt + vc / nc)
    test_se = F.when(F.col("is_proportion"), se_pooled).otherwise(se_mean)
    ci_se = F.when(F.col("is_proportion"), se_prop).otherwise(se_mean)
    lift = pt - pc
    stat = F.when(test_se > 0, lift / test_se)
    p = normal_two_sided_p(stat)
    half = F.when(ci_se > 0, F.lit(Z_95) * ci_se)
    return w.select(
        "metric", stat.alias("statistic"), p.alias("p_value"),
        (lift - half).alias("ci_low"), (lift + half).alias("ci_high"),
        F.coalesce(p < alpha, F.lit(False)).alias("significant"))


def experiment_readout(balance: DataFrame, effects: DataFrame, significance: DataFrame,
                       alpha: float = ALPHA) -> DataFrame:
    """Effects and significance per metric, with the balance check and a verdict."""
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    balanced = balance.agg(
        F.max(F.when(F.col("attribute") == "arm_size", F.col("p_value"))).alias("_arm_p"),
        F.max(F.when(F.col("attribute") != "arm_size", F.abs(F.col("statistic")))).alias("_max_diff"),
    ).select(F.lit(1).alias("_k"),
             (F.coalesce(F.col("_arm_p") >= alpha, F.lit(False))
              & F.coalesce(F.col("_max_diff") < BALANCE_MAX_STANDARDIZED_DIFF, F.lit(True)))
             .alias("balanced"))
    joined = effects.join(significance, "metric", "inner") \
        .withColumn("_k", F.lit(1)).join(F.broadcast(balanced), "_k", "left")
    return joined.select(
        "metric", "absolute_lift", "effect_size", "p_value", "significant", "practical",
        F.coalesce(F.col("balanced"), F.lit(False)).alias("balanced"),
        F.when(F.col("significant") & F.col("practical"), F.lit("meaningful"))
        .otherwise(F.lit("not meaningful")).alias("verdict"))
