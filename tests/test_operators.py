"""Operators on small literal inputs, with hand-computed expected values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vagus.operators.events import label_asof, label_exact, resolve_markers
from vagus.operators.models import mixed_model, ols, hc3_covariance, leverage
from vagus.operators.series import centered_moving_mean, fill_down, position_index, previous_values, running_sums
from vagus.operators.stats import drop_outliers, group_zscore, histogram, quantiles, value_ranks
from vagus.plans.analysis import adjust_fdr, participants_clean
from vagus.plans.beats import beat_series, keep_long_segments, segment_metrics
from vagus.plans.markers import clean_markers
from vagus.plans.scr import downsample, segment_positive_change, scr_reactivity


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


# ------------------------------------------------------------ block-wise ops


def _random_series(spark, n_keys=3, n=60, seed=7):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        for i in range(n + k * 7):
            v = None if rnd.random() < 0.15 else float(rnd.randint(-20, 20))
            rows.append((f"r{k}" if k else None, i * 3, v))
    return spark.createDataFrame(rows, "key string, pos long, v double")


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_blocked_operators_equal_plain_windows(spark, block):
    df = _random_series(spark).withColumn("_blk", F.floor(F.col("pos") / block))
    w = Window.partitionBy("key").orderBy("pos")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select(
        "key",
        "pos",
        (F.row_number().over(w) - 1).alias("idx"),
        F.sum(F.coalesce("v", F.lit(0.0))).over(run).alias("cs"),
        F.last("v", ignorenulls=True).over(run).alias("filled"),
        F.lag("v").over(w).alias("prev"),
    )
    got = position_index(df, ["key"], ["pos"], "_blk")
    got = running_sums(got, ["key"], ["pos"], "_blk", {"cs": F.col("v")})
    got = got.withColumn("filled", F.col("v"))
    got = fill_down(got, "filled", ["key"], ["pos"], "_blk")
    got = previous_values(got, {"v": "prev"}, ["key"], ["pos"], "_blk")
    a = {(r.key, r.pos): r for r in plain.collect()}
    b = {(r.key, r.pos): r for r in got.collect()}
    assert a.keys() == b.keys()
    for k, r in a.items():
        s = b[k]
        assert r.idx == s.idx and close(r.cs, s.cs) and r.filled == s.filled and r.prev == s.prev


def test_moving_mean_worked_case_and_blocks(spark):
    vals = [1, 2, 4, 8, 16, 32]
    df = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate(vals)], "id string, idx long, value double")
    expected = [2.333333, 3.75, 7.5, 15, 18.666667, 24]
    for block_rows in (3, 4, 1000):
        got = centered_moving_mean(df, "value", ["id"], "idx", 4, "trend", block_rows)
        trend = [r.trend for r in got.orderBy("idx").collect()]
        assert all(close(a, b) for a, b in zip(trend, expected)), (block_rows, trend)


def test_moving_mean_matches_plain_window_with_nulls(spark):
    rnd = random.Random(3)
    rows = [("a", i, None if rnd.random() < 0.2 else rnd.random()) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, idx long, value double")
    plain = df.withColumn("t", F.avg("value").over(Window.partitionBy("id").orderBy("idx").rowsBetween(-12, 13)))
    got = centered_moving_mean(df, "value", ["id"], "idx", 26, "trend", block_rows=17)
    a = {r.idx: r.t for r in plain.collect()}
    b = {r.idx: r.trend for r in got.collect()}
    assert all(close(a[i], b[i], 1e-9) for i in a)


def test_quantiles_and_ranks(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 4, 10]] + [("h", 5.0)], "g string, v double")
    q = {r.g: r for r in quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    assert close(q["g"].q1, 1.75) and close(q["g"].med, 3.0) and close(q["g"].q3, 5.5)
    assert close(q["h"].med, 5.0) and q["h"].n == 1
    rnd = np.random.default_rng(1)
    values = rnd.integers(0, 30, 500).astype(float)
    big = spark.createDataFrame([("x", float(v)) for v in values], "g string, v double")
    ranks = {r.v: (r.below, r.cnt) for r in value_ranks(big, ["g"], "v", n_blocks=8).collect()}
    for v, (below, cnt) in ranks.items():
        assert below == int((values < v).sum()) and cnt == int((values == v).sum())
    qq = quantiles(big, ["g"], "v", {"p": 0.37}).collect()[0]
    assert close(qq.p, float(np.quantile(values, 0.37)))


def test_histogram_bins_and_degenerate_group(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 2.0), ("b", 5.0), ("b", 5.0)], "m string, v double")
    rows = {(r.m, r.bin): r for r in histogram(df, ["m"], "v", 4).collect()}
    assert [rows[("a", b)].n for b in range(1, 5)] == [1, 0, 1, 1]
    assert rows[("b", 1)].n == 2 and rows[("b", 1)].lo == rows[("b", 1)].hi == 5.0
    assert sum(rows[("b", b)].n for b in range(1, 5)) == 2


# ------------------------------------------------------------ worked cases


def test_downsample_averages_present_values(spark):
    df = spark.createDataFrame([("a", "S", i, v) for i, v in enumerate([1.0, 3.0, None, 6.0, 9.0])],
                               "id string, session string, idx long, value double")
    got = [(r.time, r.value) for r in downsample(df, ["id", "session"], 4, 2).orderBy("idx").collect()]
    assert got == [(0.0, 2.0), (0.5, 6.0), (1.0, 9.0)]


def test_positive_change_keeps_zeros_in_the_denominator(spark):
    vals = [10, 11, 9, 8, 16, 7, 8, 9, 10, 5]
    df = spark.createDataFrame(
        [("a", "AAP", 1, "X", i, float(v), 0) for i, v in enumerate(vals)],
        "id string, session string, marker int, marker_name string, idx long, value double, _blk long",
    )
    row = segment_positive_change(df).collect()[0]
    assert close(row.pos_change, 12 / 9)


def test_time_domain_metrics(spark):
    df = spark.createDataFrame([("a", "S", 1, i, v, 0) for i, v in enumerate([800.0, 810.0, 790.0, 820.0])],
                               "id string, session string, marker int, idx long, ibi double, _blk long")
    r = segment_metrics(df).collect()[0]
    assert close(r.rmssd, 21.602469) and close(r.meanhr, 74.534161)
    assert close(r.sdnn, 12.909944) and close(r.recordingtime_s, 3.22)


def test_beat_times_round_half_even_and_stop_at_missing(spark):
    # Beat files are made up for the test.
    rows = [("IBIs_from_001S_AAP_BVP.txt", i + 1, v) for i, v in enumerate([500.0, 1000.0, 1000.0, 1000.0])]
    rows += [("x_IBIs_from_002S_AAP_BVP.txt", i + 1, v) for i, v in enumerate([1000.0, None, 1000.0])]
    rows += [rows[0]]  # a repeated line counts once
    df = spark.createDataFrame(rows, "file_name string, line_no long, ibi double")
    got = {(r.id, r.idx): r.time for r in beat_series(df, block_rows=2).collect()}
    assert [got[("001S", i)] for i in range(4)] == [0, 2, 2, 4]
    assert [got[("002S", i)] for i in range(3)] == [1, None, None]


def test_exact_and_asof_labelling(spark):
    beats = spark.createDataFrame([("a", "S", i, t, 0) for i, t in enumerate([1, 2, 4, 5])],
                                  "id string, session string, idx long, time long, _blk long")
    markers = spark.createDataFrame([("a", "S", 1, "A start", 1), ("a", "S", 3, "B start", 2)],
                                    "id string, session string, time int, marker_name string, marker int")
    marks = resolve_markers(markers)
    exact = label_exact(beats, marks, ["id", "session"], (F.col("time"), "time"), ["idx"], "_blk")
    asof = label_asof(beats, marks, ["id", "session"], "time", ["idx"])
    assert [r._mark.marker_name for r in exact.orderBy("idx").collect()] == ["A start"] * 4
    assert [r._mark.marker_name for r in asof.orderBy("idx").collect()] == ["A start", "A start", "B start", "B start"]


def test_clean_markers_clock_factor_and_ordinal_gaps(spark):
    # Marker rows and clock lengths are made up for the test.
    sheets = spark.createDataFrame(
        [
            ("puzzle", 1, "001S", "Puzzle", "0:00:10", "A start", None),
            ("puzzle", 2, "001S", "Puzzle", "0:00:20", None, None),
            ("puzzle", 3, "001S", "Puzzle", "0:00:30", "B start", None),
            ("puzzle", 4, "002S", "PUZZLE", "0:00:10", "  C start\t", None),
            ("aap", 5, None, None, None, None, None),
        ],
        "sheet string, row_idx long, id string, session string, time string, marker string, note string",
    )
    lengths = spark.createDataFrame([("001S", "10:00", "08:00"), ("002S", "?", "08:00")],
                                    "id string, biograph_length string, sound_file_length string")
    got = {(r.id, r.marker): r for r in clean_markers(sheets, lengths).collect()}
    assert got[("001S", 1)].time == 12 and got[("001S", 3)].marker_name == "B start"
    assert ("001S", 2) not in got
    assert got[("002S", 1)].time == 10 and got[("002S", 1)].marker_name == "C start"
    assert got[("001S", 1)].session == "PUZZLE"
    assert {r.id for r in clean_markers(sheets, lengths, excluded=["001S"]).collect()} == {"002S"}


def test_participant_ids(spark):
    # Participant codes below are made up for the test.
    df = spark.createDataFrame(
        [(" 7 ", 0.0, 12.0), ("1234", 1.0, 13.0), ("  ", 1.0, 14.0), ("1234", 1.0, 13.0)],
        "KOD string, sex_0_1 double, eletkor double",
    )
    for c in ["TotTrauma_all_GY", "minRT", "meanRT", "Alert", "Ori", "Exec", "Incong_acc", "FAC1_6", "FAC2_6", "FAC3_6"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    got = sorted((r.id, r.sex) for r in participants_clean(df).collect())
    assert got == [("007S", "female"), ("1234S", "male")]


def test_min_segment_size_counts_missing_rows(spark):
    rows = [("a", "S", 1, i, 800.0) for i in range(29)] + [("a", "S", 2, i, None if i == 0 else 800.0) for i in range(30)]
    df = spark.createDataFrame(rows, "id string, session string, marker int, idx long, ibi double")
    assert {r.marker for r in keep_long_segments(df, 30).select("marker").distinct().collect()} == {2}


def test_three_sigma_rule(spark):
    df = spark.createDataFrame([(float(v),) for v in [10] * 10 + [100]], "rmssd double")
    assert drop_outliers(df, "rmssd").count() == 10
    df2 = spark.createDataFrame([(float(v),) for v in [10] * 9 + [100]], "rmssd double")
    assert drop_outliers(df2, "rmssd").count() == 10


def test_group_zscore_cases(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0), ("b", 2.0), ("c", 5.0)], "g string, v double")
    got = {(r.g, r.v): r.z for r in group_zscore(df, "v", ["g"], "z").collect()}
    assert close(got[("a", 1.0)], -0.707107) and close(got[("a", 3.0)], 0.707107)
    assert got[("b", 2.0)] is None and got[("c", 5.0)] is None


def test_baseline_reactivity_and_rank(spark):
    ev = spark.createDataFrame(
        [("a", "AAP", "X", 5.0, 1), ("a", "AAP", "Baseline", 2.0, 3), ("a", "AAP", "Y", 7.0, 5)],
        "id string, session string, marker_name string, scr_increase double, first_marker int",
    )
    got = {r.marker_name: r for r in scr_reactivity(ev).collect()}
    assert got["X"].scr_reactivity is None and got["Baseline"].scr_reactivity == 0.0
    assert got["Y"].scr_reactivity == 5.0 and got["Y"].order_scr_increase == 1


def test_fdr_adjustment(spark):
    df = spark.createDataFrame([("a", "b", 0.01), ("a", "c", 0.04), ("a", "d", 0.03), ("a", "e", 0.2)],
                               "var1 string, var2 string, p double")
    got = {r.var2: r.p_adj for r in adjust_fdr(df).collect()}
    assert close(got["b"], 0.04) and close(got["c"], 0.053333) and close(got["d"], 0.053333) and close(got["e"], 0.2)


def test_ols_classical_and_hc3(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])], "x double, y double")
    terms = {"intercept": F.lit(1.0), "x": F.col("x")}
    fit = ols(df, F.col("y"), terms)
    assert close(fit.beta[0], 2.2) and close(fit.beta[1], 0.6)
    se = np.sqrt(np.diag(fit.sigma2 * fit.xtx_inv))
    assert close(se[0], 0.938083) and close(se[1], 0.282843)
    hc3 = np.sqrt(np.diag(hc3_covariance(df, F.col("y"), terms, fit)))
    assert close(hc3[0], 1.689237) and close(hc3[1], 0.429760)
    lev = [r.h for r in df.orderBy("x").select(leverage(fit, terms).alias("h")).collect()]
    assert all(close(a, b) for a, b in zip(lev, [0.6, 0.3, 0.2, 0.3, 0.6]))


def test_random_intercept_closed_form(spark):
    rows = [("g1", 1.0), ("g1", 3.0), ("g2", 4.0), ("g2", 6.0), ("g3", 7.0), ("g3", 9.0)]
    df = spark.createDataFrame(rows, "id string, y double")
    fit = mixed_model(df, F.col("y"), {"intercept": F.lit(1.0)}, "id")
    assert close(fit.beta[0], 5.0) and close(math.sqrt(fit.cov[0, 0]), 1.732051, 1e-4)
    assert close(fit.sigma2, 2.0, 1e-4) and close(fit.var_groups["id"], 8.0, 1e-4)


def test_negative_change_and_column_selection(spark):
    from vagus.operators.columns import select_columns

    vals = [10, 11, 9, 8, 16, 7, 8, 9, 10, 5]
    df = spark.createDataFrame(
        [("a", "AAP", 1, "X", i, float(v), 0) for i, v in enumerate(vals)],
        "id string, session string, marker int, marker_name string, idx long, value double, _blk long",
    )
    assert close(segment_positive_change(df, "negative").collect()[0].pos_change, -17 / 9)
    assert close(segment_positive_change(df, "both").collect()[0].pos_change, -5 / 9)
    wide = spark.createDataFrame([(1, 2, 3, 4, 5)], "KOD int, minRT int, meanRT int, Ori int, FAC1_6 int")
    assert select_columns(wide, "minRT:Ori", "FAC*").columns == ["minRT", "meanRT", "Ori", "FAC1_6"]
    assert select_columns(wide, 0, drop=True).columns == ["minRT", "meanRT", "Ori", "FAC1_6"]
    assert select_columns(wide, "KOD", rename={"KOD": "code"}).columns == ["code"]


def test_flat_signal_has_no_drift_left(spark):
    """A made-up constant signal with a value that binary fractions can't hold."""
    df = spark.range(3000).select(F.lit("a").alias("id"), F.col("id").alias("idx"), F.lit(0.1).alias("value"))
    got = centered_moving_mean(df, "value", ["id"], "idx", 256, "trend", block_rows=700)
    assert got.where("value - trend != 0 or trend is null").count() == 0


def test_gap_behind_a_sample_without_time_counts(spark):
    """A made-up recording with 60 s missing behind a junk line."""
    from vagus.plans.exports import recording_quality

    rows = [("1S", "AAP", "SCR", i, t, 1.0) for i, t in enumerate([0.0, 1 / 256, None, 60.0, 60.0])]
    sig = spark.createDataFrame(rows, "id string, session string, measurement string, idx long, time double, value double")
    row = recording_quality(sig).first()
    assert (row.n_time_gaps, row.n_repeated_times, row.n_missing_time) == (1, 1, 1)


def test_every_pair_gets_a_correlation_row(spark):
    from vagus.plans.analysis import correlation_tests

    df = spark.createDataFrame([(1.0, 2.0, None), (2.0, 1.0, None), (3.0, 5.0, None)], "a double, b double, c double")
    got = {(r.var1, r.var2): r.n for r in correlation_tests(df, ["a", "b", "c"]).collect()}
    assert got == {("a", "b"): 3, ("a", "c"): 0, ("b", "c"): 0}


def test_stage_shows_rewritten_input(spark, tmp_path):
    from vagus.session import materialize

    path = f"{tmp_path}/t"
    for size in (3, 5):
        spark.range(size).write.mode("overwrite").parquet(path)
        assert materialize(spark.read.parquet(path)).count() == size
