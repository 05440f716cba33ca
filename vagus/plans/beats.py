"""Beat series from a peak-detection tool, cut into event segments.

Each beat-interval file holds one recording's inter-beat intervals (ms), one
per line.  Beat time is the running sum of intervals, so it marks the end of
each interval.  Segments are the beats from one ``start`` marker to the
next marker; they are found either by exact-second matches carried forward
(the study's original rule) or as-of (no marker is lost to a missing
second).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagus.functions import regex_group, remove_first
from vagus.operators.events import MARK, label_asof, label_exact, resolve_markers
from vagus.operators.series import DEFAULT_BLOCK_ROWS, block_of, previous_values, running_sums
from vagus.operators.stats import drop_outliers
from vagus.plans.markers import clean_markers
from vagus.session import materialize
from vagus.sources.tables import read_table

# File names contain IBIs_from_{id}_{session}_BVP.txt, sometimes after a prefix.
BEAT_FILE_PATTERN = r"IBIs_from_(.+)_([^_]+)_BVP\.txt"

REC = ["id", "session"]
SEGMENT = ["id", "session", "marker"]


def beat_file_keys(beat_intervals: DataFrame) -> DataFrame:
    """Add id and session parsed from the beat file name (null if no match)."""
    return beat_intervals.withColumns(
        {
            "id": regex_group("file_name", BEAT_FILE_PATTERN, 1),
            "session": regex_group("file_name", BEAT_FILE_PATTERN, 2),
        }
    )


def beat_series(beat_intervals: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per distinct beat line: id, session, idx, ibi, time, _blk.

    ``idx`` is the zero-based position by line number within (id, session).
    ``time`` is the running interval sum in seconds rounded half to even; it
    is null from the first missing interval on.  ``_blk`` is the block of the
    line number, reused by later series operators.
    """
    b = beat_file_keys(beat_intervals).where(F.col("id").isNotNull() & F.col("session").isNotNull())
    b = b.withColumn("_blk", block_of("line_no", block_rows))
    b = b.repartition(*REC, "_blk").dropDuplicates([*REC, "_blk", "file_name", "line_no"])
    b = running_sums(
        b,
        REC,
        ["line_no", "file_name"],
        "_blk",
        {"_isum": F.col("ibi"), "_nulls": F.when(F.col("ibi").isNull(), 1).otherwise(0)},
        count_as="_n",
    )
    out = b.select(
        *REC,
        (F.col("_n") - 1).cast("long").alias("idx"),
        "ibi",
        F.when(F.col("_nulls") == 0, F.bround(F.col("_isum") / 1000.0, 0)).cast("long").alias("time"),
        "_blk",
    )
    return materialize(out, "beats")


def _start_segments(labelled: DataFrame) -> DataFrame:
    """Keep beats whose carried label contains ``start``; strip `` start``."""
    kept = labelled.where(F.col(MARK).isNotNull() & F.col(f"{MARK}.marker_name").contains("start"))
    out = kept.select(
        *REC,
        F.col(f"{MARK}.marker").alias("marker"),
        remove_first(F.col(f"{MARK}.marker_name"), " start").alias("marker_name"),
        "idx",
        "ibi",
        "time",
        "_blk",
    )
    return materialize(out, "segments")


def segment_beats(beats: DataFrame, markers: DataFrame) -> DataFrame:
    """Beats labelled by markers on the same whole second, carried forward."""
    marks = resolve_markers(markers)
    labelled = label_exact(beats, marks, REC, (F.col("time"), "time"), ["idx"], "_blk")
    return _start_segments(labelled)


def segment_beats_asof(beats: DataFrame, markers: DataFrame) -> DataFrame:
    """Beats labelled by the latest marker at or before their time."""
    marks = resolve_markers(markers)
    timed = beats.where(F.col("time").isNotNull())
    labelled = label_asof(timed, marks, REC, "time", ["idx"])
    return _start_segments(labelled)


def unmatched_markers(beats: DataFrame, markers: DataFrame) -> DataFrame:
    """Markers of recordings with beats that no beat time hits exactly."""
    recs = beats.select(*REC).distinct()
    hits = beats.where(F.col("time").isNotNull()).select(*REC, F.col("time").alias("_bt")).distinct()
    m = markers.join(recs, REC, "left_semi")
    m = m.join(hits, (m["id"] == hits["id"]) & (m["session"] == hits["session"]) & (m["time"] == hits["_bt"]), "left_anti")
    return m.select("id", "session", "marker", "marker_name", "time")


def segment_metrics(beats: DataFrame, keys: list[str] = SEGMENT, block: str = "_blk") -> DataFrame:
    """Time-domain HRV per segment from beats in idx order.

    n_beats counts rows; rmssd is the root mean square of successive
    differences whose two intervals are present; meanhr is 60000 over the
    mean present interval; sdnn the sample SD of present intervals;
    recordingtime_s their sum in seconds.
    """
    p = previous_values(beats, {"ibi": "_prev"}, keys, ["idx"], block)
    d = F.col("ibi") - F.col("_prev")
    return p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_beats"),
        F.sqrt(F.avg(d * d)).alias("rmssd"),
        F.try_divide(F.lit(60000.0), F.avg("ibi")).alias("meanhr"),
        F.stddev_samp("ibi").alias("sdnn"),
        (F.sum("ibi") / 1000.0).alias("recordingtime_s"),
    )


def keep_long_segments(beats: DataFrame, n: int = 30, keys: list[str] = SEGMENT) -> DataFrame:
    """Keep segments with at least ``n`` rows, rows with missing values counted."""
    sizes = beats.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= n)
    return beats.join(sizes.select(*keys), keys, "left_semi")


def event_hrv_from_beats(beats: DataFrame, markers: DataFrame, n: int = 30) -> DataFrame:
    """RMSSD and heart rate per event straight from the peak tool's intervals."""
    seg = segment_beats_asof(beats, markers)
    keys = [*SEGMENT, "marker_name"]
    metrics = materialize(segment_metrics(keep_long_segments(seg, n, keys), keys))
    kept = drop_outliers(metrics, "rmssd", 3.0, "both")
    return kept.select("id", "session", "marker", "marker_name", "rmssd", "meanhr")


def beat_file_inventory(beat_intervals: DataFrame) -> DataFrame:
    """Per beat file: keys, beat count, missing and artefact-sized intervals, duration."""
    b = beat_file_keys(beat_intervals).dropDuplicates(["file_name", "line_no"])
    # Intervals are whole milliseconds, so the counts that percentile keeps for a file stay few.
    per = b.join(b.groupBy("file_name").agg(F.percentile("ibi", 0.5).alias("median")), ["file_name"])
    extreme = (F.col("ibi") < F.col("median") / 2) | (F.col("ibi") > F.col("median") * 2)
    return per.groupBy("file_name").agg(
        F.first("id").alias("id"),
        F.first("session").alias("session"),
        F.count(F.lit(1)).alias("n_beats"),
        F.sum(F.when(F.col("ibi").isNull(), 1).otherwise(0)).cast("long").alias("n_null"),
        F.sum(F.when(F.col("ibi").isNotNull() & extreme, 1).otherwise(0)).cast("long").alias("n_extreme"),
        (F.sum("ibi") / 1000.0).alias("duration_s"),
        F.max("line_no").alias("last_line"),
    )


# ------------------------------------------------------------------ queries


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    beats = beat_series(read_table(spark, root, "beat_intervals"))
    markers = clean_markers(read_table(spark, root, "marker_sheets"), read_table(spark, root, "clock_lengths"))
    return beats, markers


def _public(seg: DataFrame) -> DataFrame:
    return seg.select("id", "session", "marker", "marker_name", "idx", "ibi", "time")


def segment_beats_query(spark: SparkSession, root: str) -> DataFrame:
    return _public(segment_beats(*_inputs(spark, root)))


def segment_beats_asof_query(spark: SparkSession, root: str) -> DataFrame:
    return _public(segment_beats_asof(*_inputs(spark, root)))


def unmatched_markers_query(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_markers(*_inputs(spark, root))


def event_hrv_from_beats_query(spark: SparkSession, root: str) -> DataFrame:
    return event_hrv_from_beats(*_inputs(spark, root))


def beat_file_inventory_query(spark: SparkSession, root: str) -> DataFrame:
    return beat_file_inventory(read_table(spark, root, "beat_intervals"))
