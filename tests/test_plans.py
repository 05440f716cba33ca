"""Physical plans: built-in expressions only, and no whole-table windows over rows."""

from __future__ import annotations

import os
import re

import pytest

from vagus.plans import beats, exports, hrv, pulse, scr

ROW_LEVEL = {
    "unify_recordings": exports.unify_recordings_query,
    "segment_beats": beats.segment_beats_query,
    "segment_beats_asof": beats.segment_beats_asof_query,
    "scr_by_event": scr.scr_by_event_query,
    "hrv_time_domain": hrv.hrv_time_domain_query,
    "pulse_peaks": pulse.pulse_peaks_query,
}

# A window whose input is gathered into a single partition.
SINGLE_TASK_WINDOW = re.compile(r"Window \[[^\n]*\n(?:[^\n]*\n){0,3}[^\n]*Exchange SinglePartition")


@pytest.fixture()
def full_plans(spark, monkeypatch):
    """Stages are persisted instead of written, so plans show every step."""
    from vagus.plans import analysis, markers

    def persisted(df, name="stage"):
        return df.persist()

    for module in (analysis, beats, exports, hrv, markers, pulse, scr):
        monkeypatch.setattr(module, "materialize", persisted)
    yield spark
    spark.catalog.clearCache()


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("name", sorted(ROW_LEVEL))
def test_no_python_and_no_single_task_windows(full_plans, data_root, name):
    plan = _plan(ROW_LEVEL[name](full_plans, os.path.join(data_root, "sf0.001")))
    assert "Window" in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert not SINGLE_TASK_WINDOW.search(plan), name


def test_python_only_in_kernels_on_blocks_and_windows(full_plans, data_root):
    plan = _plan(pulse.hrv_frequency_domain_query(full_plans, os.path.join(data_root, "sf0.001")))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
