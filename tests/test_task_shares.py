"""Tasks get a bounded share of the rows, however long the recordings."""

from __future__ import annotations

from vagus.operators import series
from vagus.plans.exports import distinct_data_lines
from vagus.plans.pulse import pulse_drift_trend, same_positions


def test_export_lines_are_dealt_by_their_number(spark, monkeypatch):
    """Every line comes twice; copies are dropped without a table of all lines in memory."""
    monkeypatch.setattr(series, "DEFAULT_BLOCK_ROWS", 100)
    lines = spark.range(1, 509).selectExpr("'csv/001S_AAP_SCR.txt' file_path", "id line_no", "concat(id, ',', id) line")
    got = distinct_data_lines(lines.union(lines), block_rows=100)
    assert got.rdd.getNumPartitions() == 1 + 2 * 1000 // 100
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
    rows = sorted((r.line_no, r._blk, r._row, r.time) for r in got.collect())
    first = {blk: min(n for n, b, _, _ in rows if b == blk) for _, blk, _, _ in rows}
    assert rows == [(n, n // 100, n - first[n // 100] + 1, float(n)) for n in range(9, 509)]


def test_moving_mean_is_dealt_by_the_number_of_samples(spark, monkeypatch):
    monkeypatch.setattr(series, "DEFAULT_BLOCK_ROWS", 100)
    sig = spark.range(1000).selectExpr("string(id div 5000) id", "string(id div 5000) session", "id idx", "id / 256 time", "1.5D value")
    got = pulse_drift_trend(sig)
    assert got.rdd.getNumPartitions() == 1 + 2 * 1000 // 100
    assert got.where("corrected = 0").count() == 1000


def test_signals_are_compared_in_tasks_by_the_number_of_samples(spark, monkeypatch):
    monkeypatch.setattr(series, "DEFAULT_BLOCK_ROWS", 100)
    sig = spark.range(1000).selectExpr("'001S' id", "'AAP' session", "id idx", "double(id) value")
    got = same_positions(sig, sig.selectExpr("id", "session", "idx", "value + 1 value"))
    assert got.rdd.getNumPartitions() == 1 + 2 * 1000 // 100
    assert got.where("late - early = 1").count() == 1000
