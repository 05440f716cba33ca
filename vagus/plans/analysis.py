"""Participant covariates joined to HRV, and the descriptive analyses on them.

The participant table is keyed by a bare participant number; the study id
adds zero padding and the child role letter.  HRV per segment joins it as
long rows of (measure, task, trial), a tidy frame with RMSSD and heart rate
side by side, and a baseline frame (first picture-task trial) used for
correlations and moderation models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagus.functions import study_id
from vagus.functions.distributions import t_quantile
from vagus.operators.stats import average_ranks, correlation_pairs, kernel_density, mean_se
from vagus.plans.hrv import second_pass, summary_of
from vagus.session import materialize
from vagus.sources.tables import read_table

SCORES = ["minRT", "meanRT", "Alert", "Ori", "Exec", "Incong_acc", "FAC1_6", "FAC2_6", "FAC3_6"]
COVARIATES = ["id", "sex", "age", "trauma_sum", *SCORES]
MEASURES = ["rmssd", "meanhr"]

# Variables of the baseline correlations and densities, in report order.
BASELINE_VARIABLES = ["trauma_sum", "minRT", "meanRT", "Alert", "Ori", "Exec", "Incong_acc", "rmssd", "meanhr"]

BASELINE_TASK = "AAP"
BASELINE_TRIAL = 1


def participants_clean(participants: DataFrame, role: str = "S", width: int = 3) -> DataFrame:
    """Covariates keyed by study id, with sex as text and renamed scores."""
    p = participants.where(F.regexp_replace(F.col("KOD"), r"\s", "") != "").dropDuplicates()
    sex = F.when(F.col("sex_0_1") == 0, "female").when(F.col("sex_0_1").isNotNull(), "male")
    return p.select(
        study_id("KOD", width, role).alias("id"),
        sex.alias("sex"),
        F.col("eletkor").alias("age"),
        F.col("TotTrauma_all_GY").alias("trauma_sum"),
        *SCORES,
    )


def hrv_long(summary: DataFrame) -> DataFrame:
    """Per-segment HRV as (id, measure, task, trial, value) rows with a value."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    long = summary.select(
        "id", F.col("session").alias("task"), F.col("marker").cast("int").alias("trial"), F.explode(pairs).alias("_p")
    ).select("id", "_p.measure", "task", "trial", "_p.value")
    return long.where(F.col("value").isNotNull())


def analysis_long(covariates: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """Participants joined to their HRV cells as long rows.

    ``profile_rows`` holds one row per (id, session, marker) of the wide
    profile table; reading those rows directly gives the same cells as
    widening and lengthening again.
    """
    long = covariates.join(hrv_long(profile_rows), ["id"])
    return long.select(*COVARIATES, "measure", "task", "trial", "value")


def analysis_tidy(covariates: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """One row per participant row, task and trial with rmssd and meanhr, if there is either.

    Participant rows with equal values stay apart.
    """
    trials = profile_rows.where(F.coalesce(*MEASURES).isNotNull()).select(
        "id", F.col("session").alias("task"), F.col("marker").cast("int").alias("trial"), *MEASURES
    )
    return covariates.join(trials, ["id"]).select(*COVARIATES, "task", "trial", *MEASURES)


def analysis_baseline(tidy: DataFrame, task: str = BASELINE_TASK, trial: int = BASELINE_TRIAL) -> DataFrame:
    """Each participant's baseline trial with covariates and HRV."""
    return tidy.where((F.col("task") == task) & (F.col("trial") == trial))


def participant_task_means(tidy: DataFrame) -> DataFrame:
    """Mean RMSSD and heart rate per participant and task; a null value makes the mean null."""
    t = tidy.where(F.col("trauma_sum").isNotNull())

    def strict_mean(c: str) -> F.Column:
        return F.when(F.count(F.lit(1)) == F.count(c), F.avg(c))

    return t.groupBy("id", "task", "trauma_sum", "age", "sex").agg(
        strict_mean("rmssd").alias("avg_rmssd"), strict_mean("meanhr").alias("avg_hr")
    )


def task_trial_mean_se(long: DataFrame) -> DataFrame:
    """Mean and SE of each measure per task and trial."""
    return mean_se(long, ["measure", "task", "trial"], "value", "avg_metric", "se_metric")


def task_trend_lines(means: DataFrame, points: int = 80) -> DataFrame:
    """Least-squares line of each task mean on trauma total, with a 95% band.

    Group statistics are one aggregate per (metric, task); the t quantiles
    for their degrees of freedom are computed on the driver from that small
    result and passed back as a literal map.
    """
    pairs = F.array(
        F.struct(F.lit("avg_rmssd").alias("metric"), F.col("avg_rmssd").alias("y")),
        F.struct(F.lit("avg_hr").alias("metric"), F.col("avg_hr").alias("y")),
    )
    long = means.select("task", F.col("trauma_sum").alias("x"), F.explode(pairs).alias("_p")).select(
        "_p.metric", "task", "x", "_p.y"
    ).where(F.col("y").isNotNull())
    g = long.groupBy("metric", "task").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.avg("x").alias("mx"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    dfs = sorted({int(r["n"]) - 2 for r in g.select("n").distinct().collect() if r["n"] >= 3})
    tq = F.create_map(*[v for d in dfs for v in (F.lit(d), F.lit(t_quantile(0.975, d)))]) if dfs else None
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    grid = g.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    grid = grid.withColumn("x", x)
    rest = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))  # rounding can take it below 0
    s = F.sqrt(rest / (F.col("n") - 2))
    tval = tq[F.col("n") - 2] if tq is not None else F.lit(None).cast("double")
    fit = F.col("intercept") + F.col("slope") * F.col("x")
    half = tval * s * F.sqrt(1.0 / F.col("n") + (F.col("x") - F.col("mx")) ** 2 / F.col("sxx"))
    return grid.select(
        "metric",
        "task",
        F.col("k").cast("int").alias("k"),
        "x",
        F.when(ok, fit).alias("fit"),
        F.when(ok, fit - half).alias("lower"),
        F.when(ok, fit + half).alias("upper"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.col("n").cast("long").alias("n"),
    )


def baseline_density(baseline: DataFrame) -> DataFrame:
    """Kernel density curves of the baseline variables on 512-point grids."""
    return kernel_density(baseline, BASELINE_VARIABLES, 512)


def baseline_correlation_matrix(baseline: DataFrame) -> DataFrame:
    """Pearson correlations among the baseline variables."""
    return correlation_pairs(baseline, BASELINE_VARIABLES)


def _pair_rows(df: DataFrame, variables: list[str]) -> DataFrame:
    pairs = []
    for i, a in enumerate(variables):
        for b in variables[i + 1 :]:
            pairs.append(
                F.struct(
                    F.lit(a).alias("var1"),
                    F.lit(b).alias("var2"),
                    F.col(a).cast("double").alias("x"),
                    F.col(b).cast("double").alias("y"),
                )
            )
    rows = df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")
    return rows.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def correlation_tests(df: DataFrame, variables: list[str], rank: bool = True) -> DataFrame:
    """Per pair: r (of ranks, ties averaged), n, t, df, p, 95% interval and FDR p.

    Pairs without any complete row have n = 0 and nulls.  Ranks are taken per pair over the rows where both variables are present.
    p is the two-sided Student t probability from the regularized incomplete
    beta function of the JVM's Commons Math.
    """
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1 :]]
    tested = df.sparkSession.createDataFrame(pairs, "var1 string, var2 string")
    return correlation_rows(_pair_rows(df, variables), tested, rank)


def correlation_rows(rows: DataFrame, tested: DataFrame, rank: bool = True) -> DataFrame:
    """The tests of :func:`correlation_tests` for long rows with ``x`` and ``y``, both present.

    ``tested`` names the groups that get a row, found or not; its columns are the keys.
    """
    keys = tested.columns
    if rank:
        rows = average_ranks(rows, keys, "x", "rx")
        rows = average_ranks(rows, keys, "y", "ry")
    else:
        rows = rows.withColumns({"rx": F.col("x"), "ry": F.col("y")})
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("ry", "rx").alias("sxx"),
        F.regr_syy("ry", "rx").alias("syy"),
        F.regr_sxy("ry", "rx").alias("sxy"),
    )
    g = tested.join(g, keys, "left").fillna(0, ["n"])
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    g = g.withColumn("r", F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    testable = (F.col("n") >= 3) & F.col("r").isNotNull() & (F.abs(F.col("r")) < 1)
    g = g.withColumn("df", F.when(F.col("n") >= 2, F.col("n") - 2).cast("double"))
    g = g.withColumn("t", F.when(testable, F.col("r") * F.sqrt(F.col("df") / (1 - F.col("r") * F.col("r")))))
    g = g.withColumn("p", t_probability())
    z = F.lit(1.959964) / F.sqrt(F.col("n") - 3.0)
    interval = (F.col("n") >= 4) & F.col("r").isNotNull()
    g = g.withColumns(
        {
            "ci_low": F.when(interval, F.tanh(F.atanh(F.col("r")) - z)),
            "ci_high": F.when(interval, F.tanh(F.atanh(F.col("r")) + z)),
        }
    )
    return adjust_fdr(g, keys=keys).select(
        *keys, F.col("n").cast("long").alias("n"), "r", "t", "df", "p", "ci_low", "ci_high", "p_adj"
    )


def t_probability() -> Column:
    """Two-sided Student t probability of the column ``t`` with ``df`` degrees of freedom; null where ``t`` is."""
    beta = F.expr(
        "java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        "df / (df + t * t), df / 2.0D, 0.5D)"
    )
    return F.when(F.col("t").isNotNull(), beta.cast("double"))


def adjust_fdr(df: DataFrame, p: str = "p", out: str = "p_adj", keys: Sequence[str] = ("var1", "var2")) -> DataFrame:
    """Benjamini-Hochberg adjustment over the non-null ``p`` of a small table, whose rows ``keys`` tell apart.

    The table holds one row per test, so a window over all rows is fine.
    """
    upward = Window.orderBy(F.asc_nulls_last(p), *keys)
    down = Window.orderBy(F.desc_nulls_first(p), *[F.desc(k) for k in keys]).rowsBetween(Window.unboundedPreceding, 0)
    adj = df.withColumn("_raw", F.col(p) * F.count(p).over(Window.partitionBy()) / F.row_number().over(upward))
    capped = F.least(F.min("_raw").over(down), F.lit(1.0))
    return adj.withColumn(out, F.when(F.col(p).isNotNull(), capped)).drop("_raw")


def baseline_correlation_tests(baseline: DataFrame) -> DataFrame:
    """Rank correlation tests among the baseline variables."""
    return correlation_tests(baseline, BASELINE_VARIABLES, rank=True)


# ------------------------------------------------------------------ queries


def covariates_of(spark: SparkSession, root: str) -> DataFrame:
    return participants_clean(read_table(spark, root, "participants"))


def long_of(spark: SparkSession, root: str) -> DataFrame:
    return materialize(analysis_long(covariates_of(spark, root), second_pass(summary_of(spark, root))), "long")


def tidy_of(spark: SparkSession, root: str) -> DataFrame:
    return materialize(analysis_tidy(covariates_of(spark, root), second_pass(summary_of(spark, root))), "tidy")


def baseline_of(spark: SparkSession, root: str) -> DataFrame:
    return analysis_baseline(tidy_of(spark, root))


def participants_clean_query(spark: SparkSession, root: str) -> DataFrame:
    return covariates_of(spark, root)


def analysis_long_query(spark: SparkSession, root: str) -> DataFrame:
    return long_of(spark, root)


def analysis_tidy_query(spark: SparkSession, root: str) -> DataFrame:
    return tidy_of(spark, root)


def analysis_baseline_query(spark: SparkSession, root: str) -> DataFrame:
    return baseline_of(spark, root)


def participant_task_means_query(spark: SparkSession, root: str) -> DataFrame:
    return participant_task_means(tidy_of(spark, root))


def task_trial_mean_se_query(spark: SparkSession, root: str) -> DataFrame:
    return task_trial_mean_se(long_of(spark, root))


def task_trend_lines_query(spark: SparkSession, root: str) -> DataFrame:
    return task_trend_lines(participant_task_means(tidy_of(spark, root)))


def baseline_density_query(spark: SparkSession, root: str) -> DataFrame:
    return baseline_density(baseline_of(spark, root))


def baseline_correlation_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    return baseline_correlation_matrix(baseline_of(spark, root))


def baseline_correlation_tests_query(spark: SparkSession, root: str) -> DataFrame:
    return baseline_correlation_tests(baseline_of(spark, root))
