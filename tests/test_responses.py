"""Event responses on small made-up rows, against NumPy and values worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vagus.functions.distributions import t_two_sided
from vagus.plans import responses

EVENTS = "id string, session string, marker_name string, scr_increase double"
SUMMARY = "id string, session string, marker int, rmssd double, meanhr double, marker_name string"
CHANGES = "measure string, id string, session string, marker_name string, change double"
MARKERS = "id string, session string, time int, marker_name string, marker int"


def test_changes_from_baseline(spark):
    events = spark.createDataFrame(
        [("1S", "AAP", "Baseline", 1.0), ("1S", "AAP", "A", 4.0), ("1S", "AAP", "B", None), ("1S", "PUZZLE", "A", 9.0)], EVENTS
    )
    summary = spark.createDataFrame(
        [
            ("1S", "AAP", 1, 20.0, 70.0, "Baseline"), ("1S", "AAP", 3, 30.0, None, "A"), ("1S", "AAP", 5, 40.0, None, "A"),
            ("1S", "AAP", 7, 99.0, 99.0, None), ("2S", "AAP", 1, None, 60.0, "Baseline"), ("2S", "AAP", 3, 10.0, 66.0, "A"),
        ],
        SUMMARY,
    )
    got = {tuple(r) for r in responses.changes_from_baseline(events, summary).collect()}
    assert got == {
        ("scr_increase", "1S", "AAP", "A", 3.0), ("rmssd", "1S", "AAP", "A", 15.0), ("meanhr", "2S", "AAP", "A", 6.0),
    }


def test_event_effects(spark):
    """B comes before A in the first participant's markers; C never varies; D has one participant."""
    values = {"A": [1.0, 2.0, 4.0], "B": [-1.0, 1.0, 0.5], "C": [2.0, 2.0, 2.0], "D": [5.0]}
    rows = [("rmssd", f"{i}S", "AAP", name, v) for name, vs in values.items() for i, v in enumerate(vs)]
    rows.append(("meanhr", "0S", "AAP", "E", 1.0))
    marks = [("0S", "AAP", 0, "B start", 1), ("0S", "AAP", 5, "A start", 3), ("1S", "AAP", 0, "A start", 1)]
    marks += [("1S", "AAP", 9, f"{name} start", k) for k, name in ((5, "D"), (7, "C"), (9, "E"))]
    found = responses.event_effects(spark.createDataFrame(rows, CHANGES), spark.createDataFrame(marks, MARKERS)).collect()
    got = {r.marker_name: r for r in found}
    assert {k: r.event_order for k, r in got.items()} == {"B": 1, "A": 2, "D": 3, "C": 4, "E": 5}
    p = {}
    for name in "AB":
        v = np.array(values[name])
        effect = v.mean() / v.std(ddof=1)
        p[name] = t_two_sided(effect * math.sqrt(3), 2)
        assert tuple(got[name])[4:9] == pytest.approx((3, v.mean(), effect, effect * math.sqrt(3), p[name]))
    low, high = sorted(p, key=p.get)
    assert got[high].p_adj == pytest.approx(p[high]) and got[low].p_adj == pytest.approx(min(2 * p[low], p[high]))
    assert tuple(got["C"])[4:] == (3, 2.0, None, None, None, None) and tuple(got["D"])[4:] == (1, 5.0, None, None, None, None)


def test_trauma_and_responses(spark):
    """Ties, a repeated case, a missing value, and a scale changed by a rising function."""
    trauma, change = [1.0, 3.0, 3.0, 7.0, 9.0, None], [0.5, 0.1, 0.9, 0.7, 2.0, 4.0]
    rows = [("rmssd", f"{i}S", "AAP", name, v + d) for i, v in enumerate(change) for name, d in (("A", 1), ("B", -1))]
    changes = spark.createDataFrame(rows, CHANGES)

    def tests(scale):
        cases = [(f"{i}S", *[None if x is None else scale(x)] * 2, 1.0, None) for i, x in enumerate(trauma)]
        cases.append(cases[0])
        people = spark.createDataFrame(cases, "id string, trauma_sum double, FAC1_6 double, FAC2_6 double, FAC3_6 double")
        return {(r.trauma, r.measure, r.session): r for r in responses.trauma_response_tests(changes, people).collect()}

    got = tests(lambda x: x)
    assert len(got) == 24
    x, y = [1.5, 1.5, 3.5, 3.5, 5, 6], [2.5, 2.5, 1, 5, 4, 6]  # ranks of both, the first case twice
    row = got["trauma_sum", "rmssd", "AAP"]
    assert (row.n, row.df) == (6, 4.0) and row.r == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert row.p == pytest.approx(t_two_sided(row.t, 4)) and row.p_adj == pytest.approx(row.p)
    assert (got["FAC2_6", "rmssd", "AAP"].n, got["FAC2_6", "rmssd", "AAP"].r) == (7, None)
    assert (got["FAC3_6", "rmssd", "AAP"].n, got["trauma_sum", "meanhr", "PUZZLE"].n) == (0, 0)
    assert tests(math.exp) == got


def test_time_course_ignores_the_level(spark):
    """Two participants with the same course on different levels; one has the event twice, with overlapping windows."""
    markers = [("1S", "AAP", 10, "A start", 1), ("2S", "AAP", 10, "A start", 1), ("2S", "AAP", 12, "A start", 3)]
    markers += [("2S", "AAP", 11, "A end", 2), ("2S", "AAP", None, "A start", 5)]
    levels = [("scr", who, "AAP", t, base + t) for who, base in (("1S", 0.0), ("2S", 50.0)) for t in range(7, 40)]
    levels = spark.createDataFrame(levels, "measure string, id string, session string, at long, level double")
    got = {r.second: r for r in responses.event_time_course(levels, spark.createDataFrame(markers, MARKERS)).collect()}
    assert sorted(got) == list(range(-5, 21))
    assert (got[-5].n, got[-5].mean_change, got[-5].se) == (1, -2.0, None)
    # Before the first start only seconds 7 to 9 exist (mean -2), before the later one all five (mean -3).
    assert (got[4].n, got[4].mean_change) == (2, pytest.approx((6 + 6.5) / 2)) and got[4].se == pytest.approx(0.25)


def test_child_leads_by_two_seconds(spark):
    """The mother repeats her child's intervals two seconds later; swapped roles turn the lag."""
    rng = np.random.default_rng(0)
    ibi = rng.uniform(600, 1100, 60)
    schema = "id string, session string, marker int, marker_name string, idx long, ibi double, time long"

    def synchrony(child, mother):
        rows = [(f"07{child}", "AAP", 3, "A", t, float(v), 100 + t) for t, v in enumerate(ibi)]
        rows += [(f"07{mother}", "AAP", 1, "A", t, float(v), 32 + t) for t, v in enumerate(ibi)]
        rows += [(f"07{mother}", "AAP", 5, "A", t, 900.0, 500 + t) for t in range(20)] + [("x7S", "AAP", 1, "A", 0, 900.0, 0)]
        marks = [(f"07{child}", "AAP", 100, "A start", 3), (f"07{mother}", "AAP", 30, "A start", 1), (f"07{mother}", "AAP", 500, "A start", 5)]
        found = responses.mother_child_synchrony(spark.createDataFrame(rows, schema), spark.createDataFrame(marks, MARKERS))
        return {r.lag: (r.family, r.n, r.r) for r in found.collect()}

    got, turned = synchrony("S", "M"), synchrony("M", "S")
    assert sorted(got) == list(range(-5, 6)) and got[2] == ("07", 60, pytest.approx(1.0)) and got[0][1] == 58
    assert all(abs(r) < 0.6 for lag, (_, _, r) in got.items() if lag != 2)
    assert all(turned[-lag][1:] == pytest.approx(got[lag][1:]) for lag in got)
