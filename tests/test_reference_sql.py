"""Each job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from vagus.plans import analysis, beats, exports, hrv, markers, pulse, responses, scr
from vagus.plans.reference_sql import oracle_queries
from vagus.streaming import incremental

JOBS = {
    "unify_recordings": exports.unify_recordings_query,
    "export_bad_lines": exports.export_bad_lines_query,
    "export_file_inventory": exports.export_file_inventory_query,
    "recording_quality": exports.recording_quality_query,
    "export_stream_ingest": incremental.export_stream_ingest_query,
    "marker_table_upsert": incremental.marker_table_upsert_query,
    "scr_event_upsert": incremental.scr_event_upsert_query,
    "hrv_summary_incremental": incremental.hrv_summary_incremental_query,
    "clean_markers": markers.clean_markers_query,
    "puzzle_clock_factors": markers.puzzle_clock_factors_query,
    "segment_beats": beats.segment_beats_query,
    "segment_beats_asof": beats.segment_beats_asof_query,
    "unmatched_markers": beats.unmatched_markers_query,
    "event_hrv_from_beats": beats.event_hrv_from_beats_query,
    "beat_file_inventory": beats.beat_file_inventory_query,
    "filtered_segments": hrv.filtered_segments_query,
    "corrected_segment_sizes": hrv.corrected_segment_sizes_query,
    "hrv_time_domain": hrv.hrv_time_domain_query,
    "hrv_summary": hrv.hrv_summary_query,
    "hrv_segment_counts": hrv.hrv_segment_counts_query,
    "hrv_event_mean_se": hrv.hrv_event_mean_se_query,
    "hrv_results_long": hrv.hrv_results_long_query,
    "import_hrv_results": hrv.import_hrv_results_query,
    "hrv_metric_correlations": hrv.hrv_metric_correlations_query,
    "participants_clean": analysis.participants_clean_query,
    "analysis_long": analysis.analysis_long_query,
    "analysis_tidy": analysis.analysis_tidy_query,
    "analysis_baseline": analysis.analysis_baseline_query,
    "participant_task_means": analysis.participant_task_means_query,
    "task_trial_mean_se": analysis.task_trial_mean_se_query,
    "baseline_correlation_matrix": analysis.baseline_correlation_matrix_query,
    "baseline_density": analysis.baseline_density_query,
    "hrv_metric_histograms": hrv.hrv_metric_histograms_query,
    "log_hf_histogram": hrv.log_hf_histogram_query,
    "hrv_metric_box_stats": hrv.hrv_metric_box_stats_query,
    "ibi_artifact_flags": pulse.ibi_artifact_flags_query,
    "scr_downsampled": scr.scr_downsampled_query,
    "scr_labelled_samples": scr.scr_labelled_samples_query,
    "scr_by_event": scr.scr_by_event_query,
    "scr_reactivity": scr.scr_reactivity_query,
    "scr_largest": scr.scr_largest_query,
    "scr_largest_counts": scr.scr_largest_counts_query,
    "scr_event_mean_se": scr.scr_event_mean_se_query,
    "scr_by_category": scr.scr_by_category_query,
    "scr_category_mean_se": scr.scr_category_mean_se_query,
    "pulse_drift_trend": pulse.pulse_drift_trend_query,
    "condition_pulse": pulse.condition_pulse_query,
    "event_time_course": responses.event_time_course_query,
    "mother_child_synchrony": responses.mother_child_synchrony_query,
}

TABLES = ["raw_exports", "marker_sheets", "clock_lengths", "beat_intervals", "corrected_beats", "hrv_results", "participants"]
FOLDERS = os.environ.get("REFERENCE_FOLDERS", "sf0.001,odd").split(",")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def _duck_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    pos = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in pos) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no data folder {folder}")
    df = JOBS[name](spark, root)
    columns = df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted(_duck_rows(root, oracle_queries()[name], columns), key=_key)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), f"{name}: {g} != {w}"
