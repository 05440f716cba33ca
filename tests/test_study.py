"""Study-wide and event-level jobs on small made-up rows, with results worked out by hand or with NumPy."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vagus.operators.models import fit_stats_row, mixed_model
from vagus.plans import analysis, exports, models, pulse, scr
from vagus.sources.tables import SCHEMAS

LABELLED = "id string, session string, marker int, marker_name string, idx long, time double, value double, _blk long"


def labelled(spark, values, marker=1, start=0):
    rows = [("1S", "AAP", marker, "Baseline", start + i, (start + i) / 32, v, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LABELLED)


def test_rise_and_fall(spark):
    values = [10.0, 11.0, 9.0, 8.0, 16.0, 7.0, 8.0, 9.0, 10.0, 5.0]
    both = labelled(spark, values).union(labelled(spark, [3.0, None, 4.0], 2, 10))
    got = {(r.marker, r.direction): (r.n, r.mean_change, r.total_change, r.largest_change) for r in scr.scr_rise_and_fall(both).collect()}
    assert got[1, "positive"] == pytest.approx((9, 12 / 9, 12, 8))
    assert got[1, "negative"] == pytest.approx((9, -17 / 9, -17, -9))
    assert got[2, "positive"] == got[2, "negative"] == (0, None, None, None)


@pytest.mark.parametrize("block_rows", [50, 1 << 18])
def test_response_peaks(spark, block_rows):
    step = [5.0] * 64 + [5.0 + 0.5 * (i + 1) / 64 for i in range(64)] + [5.5] * 64
    slight = [1.0] * 64 + [1.04] * 64
    rows = labelled(spark, step).union(labelled(spark, slight, 2, len(step))).union(labelled(spark, [None] * 3, 3, 400))
    got = {r.marker: tuple(r)[4:] for r in scr.scr_response_peaks(rows, block_rows=block_rows).collect()}
    assert got == {1: (1, 0.5, 0.5), 2: (0, None, None), 3: (0, None, None)}


def test_drift_order(spark):
    wave = [math.sin(i / 20) + i / 3000 for i in range(3000)]
    rows = [("1S", "AAP", i, i / 256, v) for i, v in enumerate(wave)] + [("2S", "AAP", i, i / 256, 4.2) for i in range(700)]
    sig = spark.createDataFrame(rows, "id string, session string, idx long, time double, value double")
    got = {r.id: r for r in pulse.drift_order_check(sig).collect()}

    def less_trend(x, before, after):
        return np.array([x[i] - x[max(0, i - before) : i + after + 1].mean() for i in range(len(x))])

    early = less_trend(np.array(wave), 127, 128).reshape(-1, 2).mean(1)
    late = less_trend(np.array(wave).reshape(-1, 2).mean(1), 63, 64)
    assert got["1S"].n == 1500
    assert got["1S"].rms_difference == pytest.approx(np.sqrt(((late - early) ** 2).mean()))
    assert got["1S"].max_difference == pytest.approx(np.abs(late - early).max())
    runs = lambda x: int(((x > 0) & ~np.append(False, x[:-1] > 0)).sum())
    assert (got["1S"].peaks_protocol, got["1S"].peaks_script) == (runs(early), runs(late))
    assert tuple(got["2S"])[2:] == (350, 0.0, 0.0, 0, 0)


def test_agreement_of_equal_and_missing_segments(spark):
    schema = "id string, session string, marker int, n_beats long, rmssd double, meanhr double"
    raw = spark.createDataFrame([("1S", "AAP", 1, 40, 30.0, 80.0), ("1S", "AAP", 3, 50, 20.0, 70.0)], schema)
    tool = spark.createDataFrame([("1S", "AAP", 1, 40, 30.0, 80.0), ("2S", "AAP", 1, 35, None, 75.0)], schema)
    markers = spark.createDataFrame([("1S", "AAP", 1, "Baseline start")], "id string, session string, marker int, marker_name string")
    got = {(r.id, r.marker): r for r in pulse.hrv_agreement(raw, tool, markers).collect()}
    assert (got["1S", 1].marker_name, got["1S", 1].rmssd_diff, got["1S", 1].meanhr_diff) == ("Baseline", 0.0, 0.0)
    assert (got["1S", 3].n_beats_raw, got["1S", 3].n_beats_tool, got["1S", 3].rmssd_diff) == (50, None, None)
    assert (got["2S", 1].n_beats_tool, got["2S", 1].meanhr_tool, got["2S", 1].marker_name) == (35, 75.0, None)


def test_exports_are_read_once_and_pieces_are_joined(spark, tmp_path, monkeypatch):
    # Export lines are made up for the test: three pieces out of order, one in the tab format with decimal commas.
    pieces = {
        "csv/1S_AAP_SCR_1.txt": ["0,1.5", "0.5,2.5"],
        "tsv/1S_AAP_SCR_3.txt": ["0\t5,5", "0,25\t6,5\r"],
        "csv/1S_AAP_SCR_2.txt": ["0,3.5", "-- segment --", "0.75,4.5"],
        "csv/1S_AAP_BVP.txt": ["0,9"],
    }
    rows = [(path, 9 + i, line) for path, lines in pieces.items() for i, line in enumerate(lines)]
    rows += [(path, k, "header") for path in pieces for k in range(1, 9)] + rows[:1]
    path = str(tmp_path / "raw_exports.parquet")
    spark.createDataFrame(rows, SCHEMAS["raw_exports"]).write.parquet(path)
    plans = []
    stage = exports.materialize
    monkeypatch.setattr(exports, "materialize", lambda df, name: plans.append(df) or stage(df, name))
    got = exports.signals(spark, str(tmp_path), "SCR")
    assert [(r.idx, r.time, r.value) for r in got.orderBy("idx").collect()] == [
        (0, 0.0, 1.5), (1, 0.5, 2.5), (2, 0.5, 3.5), (3, None, None), (4, 1.25, 4.5), (5, 1.25, 5.5), (6, 1.5, 6.5),
    ]
    text = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in [*plans, got])
    assert len(re.findall(r"ReadSchema: struct<[^>]*\bline:string", text)) == 1


# Made-up samples per (session, ordinal, event): a repeated event, ties, an event without changes, and a late baseline.
EVENTS = {
    ("AAP", 1, "Baseline"): [1, 2, 2], ("AAP", 2, "Picture two"): [0, 3], ("AAP", 3, "Picture three"): [9, 11],
    ("AAP", 4, "Picture one"): [0, 4], ("AAP", 5, "Picture five"): [1], ("AAP", 7, "Picture two"): [0, 1],
    ("PUZZLE", 1, "Puzzle 1"): [0, 6], ("PUZZLE", 2, "Baseline"): [2, None, 3, 5], ("PUZZLE", 3, "Puzzle 2"): [5, 1],
}


def test_skin_conductance_of_events(spark):
    rows = [
        ("1S", session, marker, name, 10 * marker + i, 0.0, None if v is None else float(v), 0)
        for (session, marker, name), values in EVENTS.items()
        for i, v in enumerate(values)
    ]
    events = scr.scr_events(spark.createDataFrame(rows, LABELLED))
    reactivity = scr.scr_reactivity(events)
    got = {(r.session, r.marker_name): (r.scr_increase, r.scr_reactivity, r.order_scr_increase) for r in reactivity.collect()}
    assert got == {
        ("AAP", "Picture one"): (4.0, 3.5, 1), ("AAP", "Picture two"): (2.0, 1.5, 2), ("AAP", "Picture three"): (2.0, 1.5, 3),
        ("AAP", "Baseline"): (0.5, 0.0, 4), ("AAP", "Picture five"): (None, None, 5),
        ("PUZZLE", "Puzzle 1"): (6.0, None, 1), ("PUZZLE", "Baseline"): (2.0, 0.0, 2), ("PUZZLE", "Puzzle 2"): (0.0, -2.0, 3),
    }
    scores = [v for v, *_ in got.values() if v is not None]
    for r in reactivity.collect():
        want = None if r.scr_increase is None else (r.scr_increase - np.mean(scores)) / np.std(scores, ddof=1)
        assert r.scr_increase_std == pytest.approx(want)
    largest = scr.scr_largest(reactivity)
    assert {tuple(r)[1:] for r in largest.collect()} == {("AAP", "Picture one"), ("PUZZLE", "Puzzle 1")}
    assert {tuple(r)[1:] for r in scr.scr_largest_counts(largest).collect()} == {("AAP", "Picture one", 1), ("PUZZLE", "Puzzle 1", 1)}
    categories = {r.aggregated_marker: tuple(r)[3:] for r in scr.scr_by_category(events).collect()}
    third, half = math.sqrt(1 / 3), math.sqrt(1 / 2)
    want = {
        "aap_baseline": (0.5, 0.0, -2 * third), "aap_dyadic": (2.0, 1.5, third), "aap_single": (2.0, 1.5, third),
        "puzzle_baseline": (2.0, 0.0, -half), "puzzle_task": (3.0, 1.0, half),
    }
    assert categories.keys() == want.keys() and all(categories[k] == pytest.approx(v) for k, v in want.items())


def test_rows_of_one_participant_stay_apart(spark):
    """The codes 7 and 007 are the same person with equal values, but two rows."""
    people = [(code, 0.0, 12.0, *[1.0] * 10) for code in ("7", "007", "007")]
    covariates = analysis.participants_clean(spark.createDataFrame(people, SCHEMAS["participants"]))
    segments = [("007S", "AAP", 1, 30.0, None), ("007S", "AAP", 2, None, None), ("1S", "AAP", 1, 1.0, 1.0)]
    tidy = analysis.analysis_tidy(covariates, spark.createDataFrame(segments, "id string, session string, marker int, rmssd double, meanhr double"))
    assert [(r.id, r.task, r.trial, r.rmssd, r.meanhr) for r in tidy.collect()] == [("007S", "AAP", 1, 30.0, None)] * 2


def test_trend_lines(spark):
    """A perfect line, and a scattered one with the band worked out by NumPy."""
    rng = np.random.default_rng(5)
    x = np.arange(10.0)
    y = 3 * x + rng.normal(size=10)
    rows = [("t", float(a), float(0.1 + 0.7 * a), float(b)) for a, b in zip(x, y)]
    lines = analysis.task_trend_lines(spark.createDataFrame(rows, "task string, trauma_sum double, avg_rmssd double, avg_hr double"), 4)
    got = {(r.metric, r.k): r for r in lines.collect()}
    slope, intercept = np.polyfit(x, y, 1)
    spread = math.sqrt(((y - slope * x - intercept) ** 2).sum() / 8)
    for k, at in enumerate((0.0, 3.0, 6.0, 9.0)):
        perfect, r = got["avg_rmssd", k], got["avg_hr", k]
        assert (perfect.lower, perfect.fit, perfect.upper) == pytest.approx((0.1 + 0.7 * at,) * 3, abs=1e-6)
        half = 2.306004135 * spread * math.sqrt(0.1 + (at - 4.5) ** 2 / 82.5)
        assert (r.x, r.fit, r.upper - r.fit, r.fit - r.lower) == pytest.approx((at, intercept + slope * at, half, half))


def test_fit_statistics_and_model_table(spark, data_root):
    """Three pairs whose variances are known in closed form; and a table that repeats the models' own rows."""
    rows = [("g1", 1.0), ("g1", 3.0), ("g2", 4.0), ("g2", 6.0), ("g3", 7.0), ("g3", 9.0)]
    fit = mixed_model(spark.createDataFrame(rows, "id string, y double"), F.col("y"), {"intercept": F.lit(1.0)}, "id")
    stats = fit_stats_row("m", fit, "id", None)
    assert (stats["n_obs"], stats["n_id"], stats["n_trial"]) == (6, 3, None)
    values = [stats[c] for c in ("var_fixed", "var_random", "var_residual", "icc", "r2_marginal", "r2_conditional")]
    assert values == pytest.approx([0, 8, 2, 0.8, 0, 0.8], abs=1e-3)
    folder = os.path.join(data_root, "sf0.01")
    table = {(r.section, r.term, r.statistic): r for r in models.model_table_query(spark, folder).collect()}
    own = models.rmssd_task_trauma_crossed_query(spark, folder).collect()
    assert len(own) > 4
    for r in own:
        section = "random" if r.se is None and r.estimate is not None else "fixed"
        assert table[section, r.term, "estimate"]["rmssd_task_trauma"] == pytest.approx(r.estimate, rel=1e-5)
