"""Heart-rate variability per event segment.

Two routes lead to the HRV summary.  The first computes RMSSD and mean heart
rate from artefact-corrected interval segments (one file per segment); the
second imports the metric files an external HRV tool wrote for each segment.
Both attach the event label, drop segments whose RMSSD is a three-sigma
outlier, and feed the wide per-participant tables and the distribution
summaries behind the study's plots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagus.functions import clean_metric_name, parse_number, regex_group, remove_first
from vagus.operators.series import DEFAULT_BLOCK_ROWS, block_of, position_index
from vagus.operators.stats import correlation_pairs, drop_outliers, histogram, mean_se, quantiles
from vagus.plans.beats import keep_long_segments, segment_metrics
from vagus.plans.markers import clean_markers
from vagus.session import materialize
from vagus.sources.tables import read_table

SEGMENT = ["id", "session", "marker"]

# IBI_artifactCorrected_ibi_{id}_{session}_{marker}.txt.csv
CORRECTED_FILE_PATTERN = r"^IBI_artifactCorrected_ibi_(.+)_([^_]+)_([0-9]+)\.txt\.csv$"

# {id}_{session}_{marker}_hrvResults.txt
RESULT_FILE_PATTERN = r"^(.+)_([^_]+)_([0-9]+)_hrvResults\.txt$"

# Metrics of the external tool after name cleaning, in output order.
RESULT_METRICS = [
    "rmssd",
    "meanhr",
    "sdnn",
    "hf_abs",
    "lf_abs",
    "hf_percent",
    "lf_percent",
    "recordingtime_s",
    "pnn50_percent",
]

# Metrics compared pairwise and histogrammed, in report order.
REPORT_METRICS = ["rmssd", "hf_abs", "lf_abs", "hf_percent", "meanhr", "sdnn", "recordingtime_s"]

# Metrics summarized by box statistics.
BOX_METRICS = ["rmssd", "hf_abs", "hf_percent"]


def segment_keys_by_file(df: DataFrame, pattern: str) -> DataFrame:
    """Attach (id, session, marker) parsed once per distinct ``file_name``."""
    files = df.select("file_name").distinct()
    files = files.select(
        "file_name",
        regex_group("file_name", pattern, 1).alias("id"),
        regex_group("file_name", pattern, 2).alias("session"),
        regex_group("file_name", pattern, 3).try_cast("int").alias("marker"),
    ).where(F.col("id").isNotNull() & F.col("session").isNotNull() & F.col("marker").isNotNull())
    return df.join(files, ["file_name"])


def corrected_lines(corrected_beats: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Distinct corrected-interval lines with segment keys and ``_blk``."""
    b = segment_keys_by_file(corrected_beats, CORRECTED_FILE_PATTERN)
    b = b.withColumn("_blk", block_of("line_no", block_rows)).repartition(*SEGMENT, "_blk")
    return b.dropDuplicates([*SEGMENT, "_blk", "file_name", "line_no"])


def filtered_segments(corrected_beats: DataFrame, n: int = 30, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Corrected segments with at least ``n`` lines: id, session, marker, idx, ibi, _blk."""
    lines = keep_long_segments(corrected_lines(corrected_beats, block_rows), n)
    indexed = position_index(lines, SEGMENT, ["line_no", "file_name"], "_blk")
    return materialize(indexed.select(*SEGMENT, "idx", "ibi", "_blk"), "corrected")


def corrected_segment_sizes(corrected_beats: DataFrame, n: int = 30) -> DataFrame:
    """Beat count, missing count and the keep decision of every corrected segment."""
    lines = corrected_beats.dropDuplicates(["file_name", "line_no"])
    per = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_beats"),
        F.sum(F.when(F.col("ibi").isNull(), 1).otherwise(0)).cast("long").alias("n_null"),
    )
    per = segment_keys_by_file(per, CORRECTED_FILE_PATTERN)
    return per.select(*SEGMENT, "n_beats", "n_null", (F.col("n_beats") >= n).alias("kept"))


def marker_names(markers: DataFrame) -> DataFrame:
    """Event label per (id, session, marker) without `` start``."""
    return markers.select(*SEGMENT, remove_first(F.col("marker_name"), " start").alias("marker_name"))


def hrv_time_domain(segments: DataFrame) -> DataFrame:
    """n_beats, rmssd, meanhr, sdnn and recordingtime_s per segment."""
    return segment_metrics(segments, SEGMENT)


def hrv_summary(segments: DataFrame, markers: DataFrame) -> DataFrame:
    """RMSSD and heart rate per segment with labels, without RMSSD outliers."""
    m = segment_metrics(segments, SEGMENT).select(*SEGMENT, "rmssd", "meanhr")
    m = materialize(m.join(marker_names(markers), SEGMENT, "left"))
    return drop_outliers(m, "rmssd", 3.0, "both").select(*SEGMENT, "rmssd", "meanhr", "marker_name")


def second_pass(summary: DataFrame) -> DataFrame:
    """The upper-only outlier pass over the summary (z of RMSSD below 3)."""
    return drop_outliers(summary, "rmssd", 3.0, "upper")


def wide_levels(summary: DataFrame) -> list[tuple[str, int]]:
    """The (session, marker) combinations present, sorted; they name columns."""
    rows = summary.select("session", "marker").distinct().orderBy("session", "marker").collect()
    return [(r["session"], r["marker"]) for r in rows if r["session"] is not None and r["marker"] is not None]


def to_wide(
    df: DataFrame,
    ids: Sequence[str],
    metrics: Sequence[str],
    levels: Sequence[tuple[str, int]],
) -> DataFrame:
    """One row per id with a column ``{metric}_{session}_{marker}`` per level.

    Columns are grouped by metric, then ordered by level.  Cells without a
    value are null.
    """
    aggs = [
        F.max(F.when((F.col("session") == s) & (F.col("marker") == mk), F.col(metric))).alias(f"{metric}_{s}_{mk}")
        for metric in metrics
        for s, mk in levels
    ]
    return df.groupBy(*ids).agg(*aggs)


def hrv_wide(summary: DataFrame) -> DataFrame:
    """One row per participant with rmssd and meanhr of every session and marker."""
    return to_wide(summary, ["id"], ["rmssd", "meanhr"], wide_levels(summary))


def hrv_profiles(summary: DataFrame) -> DataFrame:
    """The wide table after the second, upper-only outlier pass."""
    kept = second_pass(summary)
    return to_wide(kept, ["id"], ["rmssd", "meanhr"], wide_levels(kept))


def hrv_segment_counts(summary: DataFrame) -> DataFrame:
    """Segments per session and label after the second pass."""
    return second_pass(summary).groupBy("session", "marker_name").agg(F.count(F.lit(1)).alias("n"))


def hrv_event_mean_se(summary: DataFrame) -> DataFrame:
    """Mean and SE of rmssd and meanhr per session and label after the second pass."""
    kept = second_pass(summary)
    long = kept.select(
        "session",
        "marker_name",
        F.explode(
            F.array(
                F.struct(F.lit("rmssd").alias("metric"), F.col("rmssd").alias("v")),
                F.struct(F.lit("meanhr").alias("metric"), F.col("meanhr").alias("v")),
            )
        ).alias("_p"),
    ).select("_p.metric", "session", "marker_name", "_p.v")
    out = mean_se(long, ["metric", "session", "marker_name"], "v")
    return out.where(F.col("marker_name").isNotNull() & F.col("mean").isNotNull() & F.col("se").isNotNull())


# ------------------------------------------------------- external results


def hrv_results_long(hrv_results: DataFrame) -> DataFrame:
    """Metric files as long rows: id, session, marker, line_no, variable, value."""
    fields = F.split(F.col("line"), "\t")
    rows = hrv_results.select(
        "file_name",
        "line_no",
        clean_metric_name(F.get(fields, 0)).alias("variable"),
        parse_number(F.get(fields, 1)).alias("value"),
    )
    rows = segment_keys_by_file(rows, RESULT_FILE_PATTERN)
    return rows.select(*SEGMENT, "line_no", "variable", "value")


def import_hrv_results(long: DataFrame, markers: DataFrame, metrics: Sequence[str] = RESULT_METRICS) -> DataFrame:
    """One row per segment and one column per metric, labelled, without RMSSD outliers."""
    wide = long.groupBy(*SEGMENT).agg(
        *[F.max(F.when(F.col("variable") == m, F.col("value"))).alias(m) for m in metrics]
    )
    wide = materialize(wide.join(marker_names(markers), SEGMENT, "left"))
    kept = drop_outliers(wide, "rmssd", 3.0, "both")
    return kept.select(*SEGMENT, "marker_name", *metrics)


def _metric_long(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])
    return df.select(F.explode(pairs).alias("_p")).select("_p.metric", "_p.v")


def hrv_metric_histograms(imported: DataFrame, bins: int = 30) -> DataFrame:
    """Thirty-bin histograms of each metric after an upper-only RMSSD pass."""
    long = _metric_long(second_pass(imported), REPORT_METRICS)
    return histogram(long, ["metric"], "v", bins)


def log_hf_histogram(imported: DataFrame, bins: int = 60) -> DataFrame:
    """Histogram of ln(hf_abs) over rows with positive HF power."""
    v = imported.where(F.col("hf_abs") > 0).select(F.log(F.col("hf_abs")).alias("v"))
    return histogram(v, [], "v", bins)


def box_stats(long: DataFrame, key: str = "metric", col: str = "v") -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per group."""
    q = quantiles(long, [key], col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = long.where(F.col(col).isNotNull()).join(q, [key])
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(col)
    w = j.groupBy(key).agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
        F.sum(F.when((v < lo_fence) | (v > hi_fence), 1).otherwise(0)).cast("long").alias("n_outliers"),
    )
    return q.join(w, [key]).select(
        key, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers"
    )


def hrv_metric_box_stats(imported: DataFrame) -> DataFrame:
    """Box-plot numbers of RMSSD, HF power and HF share."""
    return box_stats(_metric_long(imported, BOX_METRICS))


def hrv_metric_correlations(imported: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of external metrics."""
    return correlation_pairs(imported, REPORT_METRICS)


# ------------------------------------------------------------------ queries


def _markers(spark: SparkSession, root: str) -> DataFrame:
    return clean_markers(read_table(spark, root, "marker_sheets"), read_table(spark, root, "clock_lengths"))


def _segments(spark: SparkSession, root: str) -> DataFrame:
    return filtered_segments(read_table(spark, root, "corrected_beats"))


def summary_of(spark: SparkSession, root: str) -> DataFrame:
    """The HRV summary built from the data folder ``root``."""
    return hrv_summary(_segments(spark, root), _markers(spark, root))


def imported_of(spark: SparkSession, root: str) -> DataFrame:
    """The imported external HRV results of the data folder ``root``."""
    return import_hrv_results(hrv_results_long(read_table(spark, root, "hrv_results")), _markers(spark, root))


def filtered_segments_query(spark: SparkSession, root: str) -> DataFrame:
    return _segments(spark, root).drop("_blk")


def corrected_segment_sizes_query(spark: SparkSession, root: str) -> DataFrame:
    return corrected_segment_sizes(read_table(spark, root, "corrected_beats"))


def hrv_time_domain_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_time_domain(_segments(spark, root))


def hrv_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return summary_of(spark, root)


def hrv_wide_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_wide(summary_of(spark, root))


def hrv_profiles_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_profiles(summary_of(spark, root))


def hrv_segment_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_segment_counts(summary_of(spark, root))


def hrv_event_mean_se_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_event_mean_se(summary_of(spark, root))


def hrv_results_long_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_results_long(read_table(spark, root, "hrv_results"))


def import_hrv_results_query(spark: SparkSession, root: str) -> DataFrame:
    return imported_of(spark, root)


def hrv_metric_histograms_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_metric_histograms(imported_of(spark, root))


def log_hf_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    return log_hf_histogram(imported_of(spark, root))


def hrv_metric_box_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_metric_box_stats(imported_of(spark, root))


def hrv_metric_correlations_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_metric_correlations(imported_of(spark, root))
