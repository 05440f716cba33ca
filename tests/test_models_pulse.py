"""Mixed-model algebra against dense matrices; a synthetic pulse gives back its intervals."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from vagus.operators.models import _Reml, cross_products, group_moments, mixed_model
from vagus.plans.pulse import condition_pulse, pulse_ibis, pulse_peaks


def _dense_criterion(x, y, z1, z2, lam1, lam2):
    n, p = x.shape
    v = np.eye(n) + lam1 * z1 @ z1.T + lam2 * z2 @ z2.T
    vi = np.linalg.inv(v)
    xtvx = x.T @ vi @ x
    b = np.linalg.solve(xtvx, x.T @ vi @ y)
    r = y - x @ b
    rss = float(r @ vi @ r)
    return np.linalg.slogdet(v)[1] + np.linalg.slogdet(xtvx)[1] + (n - p) * math.log(rss), b, rss


def test_crossed_model_matches_dense_reml(spark):
    # Measurements are made up for the test: 7 participants, up to 4 trials, uneven counts.
    rng = np.random.default_rng(11)
    rows = []
    for pid in range(7):
        u = rng.normal(0, 2)
        for trial in range(1, 5):
            if pid % 3 == 0 and trial == 4:
                continue
            age = 12.0 + pid
            rows.append((f"p{pid}", trial, age, 10 + 0.5 * age + u + 0.7 * trial + rng.normal(0, 1)))
    df = spark.createDataFrame(rows, "id string, trial int, age double, y double")
    terms = {"intercept": F.lit(1.0), "age": F.col("age")}
    fit = mixed_model(df, F.col("y"), terms, "id", crossed="trial")

    ids = sorted({r[0] for r in rows})
    trials = sorted({r[1] for r in rows})
    x = np.array([[1.0, r[2]] for r in rows])
    y = np.array([r[3] for r in rows])
    z1 = np.array([[1.0 if r[0] == i else 0.0 for i in ids] for r in rows])
    z2 = np.array([[1.0 if r[1] == t else 0.0 for t in trials] for r in rows])

    cols = [F.lit(1.0), F.col("age"), F.col("y")] + [F.when(F.col("trial") == t, 1.0).otherwise(0.0) for t in trials]
    ata, n = cross_products(df, cols)
    reml = _Reml(ata, group_moments(df, "id", cols), 2, len(trials), n)
    for lam1, lam2 in [(0.0, 0.0), (0.5, 0.2), (3.0, 0.01), (0.0, 1.5)]:
        dense, b, _ = _dense_criterion(x, y, z1, z2, lam1, lam2)
        assert math.isclose(reml.criterion(lam1, lam2), dense, rel_tol=1e-9, abs_tol=1e-9)

    lam1 = fit.var_groups["id"] / fit.sigma2
    lam2 = fit.var_groups["trial"] / fit.sigma2
    best, b, rss = _dense_criterion(x, y, z1, z2, lam1, lam2)
    assert np.allclose(fit.beta, b, atol=1e-8)
    assert math.isclose(fit.sigma2, rss / (n - 2), rel_tol=1e-8)
    for d1, d2 in [(1.05, 1.0), (0.95, 1.0), (1.0, 1.05), (1.0, 0.95)]:
        other, _, _ = _dense_criterion(x, y, z1, z2, lam1 * d1 + 1e-6, lam2 * d2 + 1e-6)
        assert other >= best - 1e-6


def test_synthetic_pulse_gives_back_its_intervals(spark):
    # A made-up 256 Hz pulse: one sharp peak every 800 ms on a slow drift.
    rate, period = 256, 0.8
    n = rate * 40
    t = np.arange(n) / rate
    phase = (t % period) / period
    pulse = np.exp(-((phase - 0.3) ** 2) / 0.002) + 0.5 * np.sin(2 * math.pi * 0.05 * t)
    sig = spark.createDataFrame(
        [("001S", "AAP", i, float(t[i]), float(pulse[i])) for i in range(n)],
        "id string, session string, idx long, time double, value double",
    )
    ibis = pulse_ibis(pulse_peaks(condition_pulse(sig))).orderBy("beat").collect()
    values = np.array([r.ibi for r in ibis])
    inner = values[2:-2]
    assert len(values) >= 45
    assert np.all(np.abs(inner - 800.0) <= 1000.0 / 128 + 1e-9)
    assert abs(inner.mean() - 800.0) < 1.0


def test_moderation_keeps_terms_and_rows_that_cannot_be_computed(spark):
    """Four participants whose second factor is their heart rate: one term repeats another."""
    from vagus.plans.models import moderation_diagnostics, orienting_moderation

    rows = [(str(i), y, x, x, x) for i, (y, x) in enumerate([(1.0, 1.0), (2.0, 3.0), (4.0, 2.0), (3.0, 5.0)])]
    frame = spark.createDataFrame(rows, "id string, Ori double, meanhr double, rmssd double, FAC1_6 double")
    for robust in (False, True):
        terms = orienting_moderation(frame, robust)
        assert len(terms) == 8
        assert [t["term"] for t in terms if "estimate" not in t] == ["fac1", "fac1"]
    got = moderation_diagnostics(frame).collect()
    assert len(got) == 8
    assert all(v is None or v == v for row in got for v in row)
    assert all(row.std_residual is not None for row in got)

    exact = spark.createDataFrame(rows[:3], frame.schema)
    undefined = moderation_diagnostics(exact).collect()
    assert len(undefined) == 6
    assert all(row.std_residual is None and row.cooks_d is None and row.qq_theoretical is None for row in undefined)


def test_moderation_models_match_numpy(spark, data_root):
    import os

    from vagus.plans.analysis import baseline_of
    from vagus.plans.models import orienting_moderation_ols_query, moderation_variance_inflation_query

    root = os.path.join(data_root, "sf0.1")
    base = baseline_of(spark, root).toPandas()
    got = {(r.model, r.term): r for r in orienting_moderation_ols_query(spark, root).collect()}
    vifs = {(r.model, r.term): r.vif for r in moderation_variance_inflation_query(spark, root).collect()}
    for model, moderator in [("hr", "meanhr"), ("rmssd", "rmssd")]:
        z = {}
        for c in ["Ori", moderator, "FAC1_6"]:
            v = base[c].astype(float)
            z[c] = (v - v.mean()) / v.std(ddof=1)
        frame = np.column_stack([z["Ori"], z[moderator], z["FAC1_6"]])
        frame = frame[~np.isnan(frame).any(axis=1)]
        y, x, f = frame[:, 0], frame[:, 1], frame[:, 2]
        design = np.column_stack([np.ones(len(y)), x, f, x * f])
        beta, *_ = np.linalg.lstsq(design, y, rcond=None)
        resid = y - design @ beta
        s2 = resid @ resid / (len(y) - 4)
        se = np.sqrt(np.diag(s2 * np.linalg.inv(design.T @ design)))
        for i, term in enumerate(["intercept", "x", "fac1", "x_by_fac1"]):
            assert math.isclose(got[(model, term)].estimate, beta[i], rel_tol=1e-7, abs_tol=1e-9)
            assert math.isclose(got[(model, term)].se, se[i], rel_tol=1e-7)
            assert got[(model, term)].n == len(y)
        preds = design[:, 1:]
        for j, term in enumerate(["x", "fac1", "x_by_fac1"]):
            others = np.column_stack([np.ones(len(y))] + [preds[:, k] for k in range(3) if k != j])
            coef, *_ = np.linalg.lstsq(others, preds[:, j], rcond=None)
            r = preds[:, j] - others @ coef
            r2 = 1 - (r @ r) / ((preds[:, j] - preds[:, j].mean()) @ (preds[:, j] - preds[:, j].mean()))
            assert math.isclose(vifs[(model, term)], 1 / (1 - r2), rel_tol=1e-7)


def test_wide_table_cells_equal_summary_rows(spark, data_root):
    import os

    from vagus.plans.hrv import hrv_wide, summary_of

    summary = summary_of(spark, os.path.join(data_root, "odd"))
    wide = hrv_wide(summary)
    cells = {}
    for row in wide.collect():
        for name, value in row.asDict().items():
            if name != "id" and value is not None:
                cells[(row["id"], name)] = value
    expected = {}
    for r in summary.collect():
        expected[(r.id, f"rmssd_{r.session}_{r.marker}")] = r.rmssd
        expected[(r.id, f"meanhr_{r.session}_{r.marker}")] = r.meanhr
    assert cells == {k: v for k, v in expected.items() if v is not None}
    metrics = [c.split("_")[0] for c in wide.columns[1:]]
    assert metrics == sorted(metrics, key=lambda m: m != "rmssd")


def test_trial_model_on_real_rows_matches_dense_reml(spark, data_root):
    import os

    from vagus.plans.analysis import tidy_of
    from vagus.plans.models import trial_model_fit

    tidy = tidy_of(spark, os.path.join(data_root, "sf0.1"))
    fit = trial_model_fit(tidy, "rmssd", "AAP")
    rows = tidy.where("task = 'AAP' AND rmssd IS NOT NULL AND trial IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL")
    pdf = rows.toPandas()
    levels = sorted(pdf["trial"].unique())
    cols = {"intercept": np.ones(len(pdf))}
    for lv in levels[1:]:
        cols[f"trial_{lv}"] = (pdf["trial"] == lv).astype(float).to_numpy()
    cols["sex_male"] = (pdf["sex"] == "male").astype(float).to_numpy()
    cols["age"] = pdf["age"].astype(float).to_numpy()
    x = np.column_stack([cols[t] for t in fit.terms])
    y = pdf["rmssd"].to_numpy(dtype=float)
    ids = sorted(pdf["id"].unique())
    z1 = np.column_stack([(pdf["id"] == i).astype(float).to_numpy() for i in ids])
    z2 = np.zeros((len(y), 0))
    lam = fit.var_groups["id"] / fit.sigma2
    best, b, rss = _dense_criterion(x, y, z1, z2, lam, 0.0)
    assert np.allclose(fit.beta, b, rtol=1e-7, atol=1e-7)
    assert math.isclose(fit.sigma2, rss / (len(y) - x.shape[1]), rel_tol=1e-7)
    for factor in (0.9, 1.1):
        assert _dense_criterion(x, y, z1, z2, lam * factor, 0.0)[0] >= best - 1e-7


def test_label_session_model_drops_only_aliased_terms(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from vagus.operators.stats import global_zscore
    from vagus.plans.hrv import second_pass, summary_of
    from vagus.plans.models import CHILD_ID, label_session_fit

    kept = second_pass(summary_of(spark, os.path.join(data_root, "sf0.1")))
    fit = label_session_fit(kept)
    rows = kept.where(F.col("id").rlike(CHILD_ID))
    pdf = rows.withColumn("y", global_zscore(rows, "rmssd")).where("y IS NOT NULL AND marker_name IS NOT NULL").toPandas()
    labels = sorted(pdf["marker_name"].unique())
    puzzle = (pdf["session"] == "PUZZLE").astype(float).to_numpy()
    cols = {"intercept": np.ones(len(pdf))}
    for lb in labels[1:]:
        cols[f"marker_name:{lb}"] = (pdf["marker_name"] == lb).astype(float).to_numpy()
    cols["session:PUZZLE"] = puzzle
    for lb in labels[1:]:
        cols[f"marker_name:{lb}&session:PUZZLE"] = (pdf["marker_name"] == lb).astype(float).to_numpy() * puzzle
    assert fit.dropped, "label by session is rank-deficient"
    x_kept = np.column_stack([cols[t] for t in fit.terms])
    assert np.linalg.matrix_rank(x_kept) == len(fit.terms)
    for term in fit.dropped:
        assert np.linalg.matrix_rank(np.column_stack([x_kept, cols[term]])) == len(fit.terms)
    y = pdf["y"].to_numpy(dtype=float)
    ids = sorted(pdf["id"].unique())
    z1 = np.column_stack([(pdf["id"] == i).astype(float).to_numpy() for i in ids])
    lam = fit.var_groups["id"] / fit.sigma2
    _, b, _ = _dense_criterion(x_kept, y, z1, np.zeros((len(y), 0)), lam, 0.0)
    assert np.allclose(fit.beta, b, rtol=1e-6, atol=1e-8)


def test_crossed_model_on_real_rows_matches_dense_reml(spark, data_root):
    import os

    from vagus.plans.analysis import tidy_of
    from vagus.plans.models import crossed_model_fit

    tidy = tidy_of(spark, os.path.join(data_root, "sf0.1"))
    fit = crossed_model_fit(tidy, "meanhr")
    pdf = tidy.toPandas()
    trauma = pdf["trauma_sum"].astype(float)
    pdf["z"] = (trauma - trauma.mean()) / trauma.std(ddof=1)
    pdf = pdf[pdf["meanhr"].notna() & pdf["task"].notna() & pdf["trauma_sum"].notna() & pdf["sex"].notna() & pdf["age"].notna()]
    puzzle = (pdf["task"] == "PUZZLE").astype(float).to_numpy()
    cols = {
        "intercept": np.ones(len(pdf)),
        "task_PUZZLE": puzzle,
        "z_trauma": pdf["z"].to_numpy(),
        "task_PUZZLE_by_z_trauma": puzzle * pdf["z"].to_numpy(),
        "sex_male": (pdf["sex"] == "male").astype(float).to_numpy(),
        "age": pdf["age"].astype(float).to_numpy(),
    }
    x = np.column_stack([cols[t] for t in fit.terms])
    y = pdf["meanhr"].to_numpy(dtype=float)
    z1 = np.column_stack([(pdf["id"] == i).astype(float).to_numpy() for i in sorted(pdf["id"].unique())])
    z2 = np.column_stack([(pdf["trial"] == t).astype(float).to_numpy() for t in sorted(pdf["trial"].unique())])
    lam1, lam2 = fit.var_groups["id"] / fit.sigma2, fit.var_groups["trial"] / fit.sigma2
    best, b, rss = _dense_criterion(x, y, z1, z2, lam1, lam2)
    assert np.allclose(fit.beta, b, rtol=1e-6, atol=1e-8)
    assert math.isclose(fit.sigma2, rss / (len(y) - x.shape[1]), rel_tol=1e-6)
    for d1, d2 in [(1.1, 1.0), (0.9, 1.0), (1.0, 1.1), (1.0, 0.9)]:
        assert _dense_criterion(x, y, z1, z2, lam1 * d1, lam2 * d2)[0] >= best - 1e-6
