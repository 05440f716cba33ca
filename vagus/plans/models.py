"""The study's models: orienting-attention moderation and HRV mixed models.

Moderation: does baseline heart rate (or RMSSD) moderate the association of
trauma factor one with orienting attention?  Standardized least squares
with classical and HC3 errors, per-row diagnostics and variance inflation.

Mixed models: RMSSD and heart rate over trials (random intercept per
participant, per task), over tasks by standardized trauma (crossed random
intercepts for participants and trials), and standardized RMSSD over event
label by session.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vagus.operators.models import (
    coefficient_rows,
    fit_stats_row,
    hc3_covariance,
    leverage,
    linear_predictor,
    mixed_model,
    mixed_rows,
    ols,
    variance_inflation,
)
from vagus.operators.stats import global_zscore, row_positions
from vagus.plans.analysis import tidy_of
from vagus.plans.hrv import second_pass, summary_of
from vagus.session import materialize

MODERATORS = {"hr": "meanhr", "rmssd": "rmssd"}
TASKS = ["AAP", "PUZZLE"]
MEASURES = ["rmssd", "meanhr"]
CHILD_ID = r"^[0-9]+S$"

OLS_SCHEMA = (
    "model string, term string, estimate double, se double, t double, p double, "
    "ci_low double, ci_high double, n long"
)
MIXED_SCHEMA = (
    "model string, term string, estimate double, se double, statistic double, p double, "
    "ci_low double, ci_high double"
)
ALIASED_SCHEMA = MIXED_SCHEMA + ", aliased boolean"
FIT_SCHEMA = (
    "model string, n_obs long, n_id long, n_trial long, var_fixed double, var_random double, "
    "var_residual double, icc double, r2_marginal double, r2_conditional double"
)


def _clean(v):
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, int):
        return v
    v = float(v)
    return None if math.isnan(v) or math.isinf(v) else v


def _frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    data = [tuple(_clean(r.get(c)) for c in names) for r in rows]
    return spark.createDataFrame(data, schema)


# -------------------------------------------------------------- moderation


def moderation_rows(baseline: DataFrame, moderator: str) -> tuple[DataFrame, dict[str, Column]]:
    """Standardized rows and terms of one moderation model."""
    z_ori = global_zscore(baseline, "Ori")
    z_x = global_zscore(baseline, moderator)
    z_fac = global_zscore(baseline, "FAC1_6")
    rows = baseline.select("id", z_ori.alias("y"), z_x.alias("x"), z_fac.alias("fac1")).dropna(subset=["y", "x", "fac1"])
    terms = {
        "intercept": F.lit(1.0),
        "x": F.col("x"),
        "fac1": F.col("fac1"),
        "x_by_fac1": F.col("x") * F.col("fac1"),
    }
    return rows, terms


def _baseline(spark: SparkSession, root: str) -> DataFrame:
    tidy = tidy_of(spark, root)
    return materialize(tidy.where((F.col("task") == "AAP") & (F.col("trial") == 1)))


def orienting_moderation(baseline: DataFrame, robust: bool = False) -> list[dict]:
    out = []
    for model, moderator in MODERATORS.items():
        rows, terms = moderation_rows(baseline, moderator)
        fit = ols(rows, F.col("y"), terms)
        cov = hc3_covariance(rows, F.col("y"), terms, fit) if robust else fit.sigma2 * fit.xtx_inv
        for r in coefficient_rows(fit, cov):
            out.append({"model": model, **r})
    return out


def moderation_diagnostics(baseline: DataFrame) -> DataFrame:
    """Fitted values, residuals, leverage, Cook's distance and Q-Q positions per row.

    Terms that others determine don't count as terms.  What can't be computed,
    as with a perfect fit or a leverage of 1, is null.
    """
    parts = []
    for model, moderator in MODERATORS.items():
        rows, terms = moderation_rows(baseline, moderator)
        fit = ols(rows, F.col("y"), terms)
        s = math.sqrt(fit.sigma2) if fit.sigma2 > 0 else None
        spare = F.when(F.col("leverage") < 1 - 1e-9, 1 - F.col("leverage"))
        d = rows.select(
            "id",
            linear_predictor(fit, terms).alias("fitted"),
            (F.col("y") - linear_predictor(fit, terms)).alias("residual"),
            leverage(fit, terms).alias("leverage"),
        )
        d = d.withColumn(
            "std_residual", F.try_divide(F.col("residual"), F.lit(s).cast("double") * F.sqrt(spare))
        )
        d = d.withColumn(
            "cooks_d",
            F.try_divide(F.col("std_residual") ** 2 * F.col("leverage"), F.lit(fit.p) * spare),
        )
        d = d.withColumn("model", F.lit(model))
        d = row_positions(d, ["model"], "std_residual", ["id", "fitted"], "_i")
        a = 3.0 / 8.0 if fit.n <= 10 else 0.5
        prob = (F.col("_i") - F.lit(a)) / F.lit(fit.n + 1 - 2 * a)
        erfinv = F.call_function(
            "java_method", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfInv"), 2 * prob - 1
        ).cast("double")
        d = d.withColumn("qq_theoretical", F.when(F.col("std_residual").isNotNull(), F.lit(math.sqrt(2.0)) * erfinv))
        parts.append(
            d.select("model", "id", "fitted", "residual", "leverage", "std_residual", "cooks_d", "qq_theoretical")
        )
    return parts[0].unionByName(parts[1])


def moderation_variance_inflation(spark: SparkSession, baseline: DataFrame) -> DataFrame:
    out = []
    for model, moderator in MODERATORS.items():
        rows, terms = moderation_rows(baseline, moderator)
        for term, vif in variance_inflation(rows, terms).items():
            out.append({"model": model, "term": term, "vif": vif})
    return _frame(spark, out, "model string, term string, vif double")


# ----------------------------------------------------------- mixed models


def _male(c: str = "sex") -> Column:
    return F.when(F.col(c) == "male", 1.0).otherwise(0.0)


def trial_model_fit(tidy: DataFrame, measure: str, task: str):
    """Random-intercept model of ``measure`` on trial, sex and age within one task."""
    rows = tidy.where(
        (F.col("task") == task)
        & F.col(measure).isNotNull()
        & F.col("trial").isNotNull()
        & F.col("sex").isNotNull()
        & F.col("age").isNotNull()
    )
    levels = [r[0] for r in rows.select("trial").distinct().orderBy("trial").collect()]
    terms: dict[str, Column] = {"intercept": F.lit(1.0)}
    for lv in levels[1:]:
        terms[f"trial_{lv}"] = F.when(F.col("trial") == lv, 1.0).otherwise(0.0)
    terms["sex_male"] = _male()
    terms["age"] = F.col("age")
    return mixed_model(rows, F.col(measure), terms, "id")


def crossed_model_fit(tidy: DataFrame, measure: str):
    """Crossed random intercepts (id, trial): measure on task by standardized trauma."""
    z = global_zscore(tidy, "trauma_sum")
    rows = tidy.withColumn("z_trauma", z).where(
        F.col(measure).isNotNull()
        & F.col("task").isNotNull()
        & F.col("trauma_sum").isNotNull()
        & F.col("sex").isNotNull()
        & F.col("age").isNotNull()
    )
    puzzle = F.when(F.col("task") == "PUZZLE", 1.0).otherwise(0.0)
    terms = {
        "intercept": F.lit(1.0),
        "task_PUZZLE": puzzle,
        "z_trauma": F.col("z_trauma"),
        "task_PUZZLE_by_z_trauma": puzzle * F.col("z_trauma"),
        "sex_male": _male(),
        "age": F.col("age"),
    }
    return mixed_model(rows, F.col(measure), terms, "id", crossed="trial")


def label_session_fit(summary_kept: DataFrame):
    """Random-intercept model of standardized RMSSD on label by session (child ids)."""
    rows = summary_kept.where(F.col("id").rlike(CHILD_ID))
    rows = rows.withColumn("y", global_zscore(rows, "rmssd")).where(
        F.col("y").isNotNull() & F.col("marker_name").isNotNull()
    )
    labels = [r[0] for r in rows.select("marker_name").distinct().orderBy("marker_name").collect()]
    puzzle = F.when(F.col("session") == "PUZZLE", 1.0).otherwise(0.0)
    terms: dict[str, Column] = {"intercept": F.lit(1.0)}
    for lb in labels[1:]:
        terms[f"marker_name:{lb}"] = F.when(F.col("marker_name") == lb, 1.0).otherwise(0.0)
    terms["session:PUZZLE"] = puzzle
    for lb in labels[1:]:
        terms[f"marker_name:{lb}&session:PUZZLE"] = F.when(F.col("marker_name") == lb, 1.0).otherwise(0.0) * puzzle
    return mixed_model(rows, F.col("y"), terms, "id")


def all_mixed_fits(spark: SparkSession, root: str) -> list[tuple[str, object, str | None, bool]]:
    """Every mixed model of the study: (name, fit, crossed factor, reports aliased)."""
    tidy = tidy_of(spark, root)
    fits = []
    for measure in MEASURES:
        for task in TASKS:
            fits.append((f"{measure}_trial_{task}", trial_model_fit(tidy, measure, task), None, False))
    for measure in MEASURES:
        fits.append((f"{measure}_task_trauma", crossed_model_fit(tidy, measure), "trial", False))
    kept = materialize(second_pass(summary_of(spark, root)))
    fits.append(("rmssd_label_session", label_session_fit(kept), None, True))
    return fits


def _variances(crossed: bool) -> dict[str, str]:
    names = {"id": "var_id"}
    if crossed:
        names["trial"] = "var_trial"
    names["_residual"] = "var_residual"
    return names


# ------------------------------------------------------------------ queries


def orienting_moderation_ols_query(spark: SparkSession, root: str) -> DataFrame:
    return _frame(spark, orienting_moderation(_baseline(spark, root), robust=False), OLS_SCHEMA)


def orienting_moderation_hc3_query(spark: SparkSession, root: str) -> DataFrame:
    return _frame(spark, orienting_moderation(_baseline(spark, root), robust=True), OLS_SCHEMA)


def moderation_diagnostics_query(spark: SparkSession, root: str) -> DataFrame:
    return moderation_diagnostics(_baseline(spark, root))


def moderation_variance_inflation_query(spark: SparkSession, root: str) -> DataFrame:
    return moderation_variance_inflation(spark, _baseline(spark, root))


def _trial_query(spark: SparkSession, root: str, measure: str) -> DataFrame:
    tidy = tidy_of(spark, root)
    rows = []
    for task in TASKS:
        rows += mixed_rows(f"{measure}_trial_{task}", trial_model_fit(tidy, measure, task), _variances(False))
    return _frame(spark, rows, MIXED_SCHEMA)


def rmssd_trial_mixed_query(spark: SparkSession, root: str) -> DataFrame:
    return _trial_query(spark, root, "rmssd")


def meanhr_trial_mixed_query(spark: SparkSession, root: str) -> DataFrame:
    return _trial_query(spark, root, "meanhr")


def _crossed_query(spark: SparkSession, root: str, measure: str) -> DataFrame:
    tidy = tidy_of(spark, root)
    rows = mixed_rows(f"{measure}_task_trauma", crossed_model_fit(tidy, measure), _variances(True))
    return _frame(spark, rows, MIXED_SCHEMA)


def rmssd_task_trauma_crossed_query(spark: SparkSession, root: str) -> DataFrame:
    return _crossed_query(spark, root, "rmssd")


def meanhr_task_trauma_crossed_query(spark: SparkSession, root: str) -> DataFrame:
    return _crossed_query(spark, root, "meanhr")


def rmssd_label_session_mixed_query(spark: SparkSession, root: str) -> DataFrame:
    kept = materialize(second_pass(summary_of(spark, root)))
    rows = mixed_rows("rmssd_label_session", label_session_fit(kept), _variances(False), with_aliased=True)
    return _frame(spark, rows, ALIASED_SCHEMA)


def mixed_model_fit_stats_query(spark: SparkSession, root: str) -> DataFrame:
    rows = [fit_stats_row(name, fit, "id", crossed) for name, fit, crossed, _ in all_mixed_fits(spark, root)]
    return _frame(spark, rows, FIT_SCHEMA)


def model_table_query(spark: SparkSession, root: str) -> DataFrame:
    """All mixed models side by side: one row per (section, term, statistic), one column per model."""
    fits = all_mixed_fits(spark, root)
    cells: dict[tuple[str, str, str], dict[str, float | None]] = {}
    order: list[tuple[str, str, str]] = []

    def put(key, model, value):
        if key not in cells:
            cells[key] = {}
            order.append(key)
        cells[key][model] = _clean(value)

    for name, fit, crossed, aliased in fits:
        for r in mixed_rows(name, fit, _variances(crossed is not None), with_aliased=aliased):
            if r["se"] is None and r["estimate"] is not None:
                put(("random", r["term"], "estimate"), name, r["estimate"])
                continue
            for stat in ("estimate", "ci_low", "ci_high", "statistic", "p"):
                put(("fixed", r["term"], stat), name, r[stat])
        for stat, value in fit_stats_row(name, fit, "id", crossed).items():
            if stat != "model":
                put(("fit", stat, "value"), name, None if value is None else float(value))
    models = [name for name, *_ in fits]
    schema = "section string, term string, statistic string, " + ", ".join(f"`{m}` double" for m in models)
    data = [(*key, *[cells[key].get(m) for m in models]) for key in order]
    data = [tuple(_clean(v) if i >= 3 else v for i, v in enumerate(row)) for row in data]
    return spark.createDataFrame(data, schema)
