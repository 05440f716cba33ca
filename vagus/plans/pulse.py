"""Pulse (BVP) signal to heart-rate variability.

The steps follow the study protocol: remove drift with a one-second centred
moving mean, downsample, detect pulse peaks with a global threshold, turn
peaks into inter-beat intervals, cut them into event segments, flag
artefacts with the Berntson criterion, replace them by natural cubic spline
interpolation, and compute time- and frequency-domain HRV per segment.

All of it is built-in Spark but for two kernels: the linear equations of the
splines, which are solved in blocks of beats, and the Fourier transform of each
30-second window.  So a segment may be as long as it likes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vagus.functions.spectra import band_powers
from vagus.operators.series import (
    DEFAULT_BLOCK_ROWS,
    attach,
    block_of,
    centered_moving_mean,
    fill_down,
    position_index,
    previous_values,
    running_sums,
    tasks_for,
)
from vagus.operators.splines import BLOCK_KNOTS, spline_pieces, spline_value
from vagus.plans.beats import (
    SEGMENT,
    beat_series,
    keep_long_segments,
    segment_beats,
    segment_beats_asof,
    segment_metrics,
)
from vagus.plans.exports import signals
from vagus.plans.hrv import filtered_segments, hrv_time_domain, marker_names
from vagus.plans.markers import clean_markers
from vagus.plans.scr import downsample
from vagus.session import materialize
from vagus.sources.tables import read_table

REC = ["id", "session"]

# Berntson artefact criterion: the mean of the maximum expected difference
# (3.32 quartile deviations) and the minimal artefact difference
# ((median interval - 2.9 quartile deviations) / 3).
MED_FACTOR = 3.32
MAD_FACTOR = 2.9

# Spectra: 4 Hz resampling, windows of 30 s that overlap by half.
RESAMPLE_HZ = 4
WINDOW = 120
STEP = 60


def pulse_drift_trend(sig: DataFrame, k: int = 256) -> DataFrame:
    """Raw value, centred moving-mean trend and drift-corrected value per sample."""
    t = centered_moving_mean(sig, "value", REC, "idx", k, "trend")
    return t.select(*REC, "idx", "time", "value", "trend", (F.col("value") - F.col("trend")).alias("corrected"))


def condition_pulse(sig: DataFrame, k: int = 256, from_hz: int = 256, to_hz: int = 128) -> DataFrame:
    """Drift-free pulse: value minus its moving mean, then downsampled."""
    t = pulse_drift_trend(sig, k).select(*REC, "idx", F.col("corrected").alias("value"))
    return downsample(t, REC, from_hz, to_hz)


def pulse_peaks(cond: DataFrame, threshold: float = 0.0, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The highest sample of each run of consecutive samples above ``threshold``.

    ``idx`` must be dense within each recording, as the conditioned signal's
    is.  Consecutive above-threshold samples share ``idx - (their position
    among above-threshold samples)``, which numbers the runs without a
    window over the whole recording.
    """
    above = cond.where(F.col("value") > threshold).withColumn("_blk", block_of("idx", block_rows))
    pos = position_index(materialize(above, "pulse-above"), REC, ["idx"], "_blk", out="_k")
    runs = pos.withColumn("_run", F.col("idx") - F.col("_k"))
    best = runs.groupBy(*REC, "_run").agg(
        F.max_by(F.struct("idx", "time", "value"), F.struct(F.col("value"), -F.col("idx"))).alias("_p")
    )
    return best.select(*REC, "_p.idx", "_p.time", "_p.value")


def pulse_ibis(peaks: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Intervals between successive peaks: id, session, beat, ibi (ms), time (s)."""
    p = materialize(peaks.withColumn("_blk", block_of("idx", block_rows)), "peaks")
    p = position_index(p, REC, ["idx"], "_blk", out="_k")
    p = previous_values(p, {"time": "_prev"}, REC, ["idx"], "_blk")
    p = p.where(F.col("_k") >= 1)
    return p.select(
        *REC,
        F.col("_k").cast("int").alias("beat"),
        (1000.0 * (F.col("time") - F.col("_prev"))).alias("ibi"),
        "time",
    )


def ibi_artifact_flags(seg: DataFrame) -> DataFrame:
    """Berntson criterion per segment and the beats whose change exceeds it."""
    p = previous_values(seg, {"ibi": "_prev"}, SEGMENT, ["idx"], "_blk")
    p = materialize(p.withColumn("diff", F.abs(F.col("ibi") - F.col("_prev"))), "diffs")
    # Intervals repeat, so the counts that percentile keeps for a segment stay few.
    crit = p.groupBy(*SEGMENT).agg(
        (F.percentile("diff", 0.75) - F.percentile("diff", 0.25)).alias("_iqr"), F.percentile("ibi", 0.5).alias("_med")
    )
    largest = F.lit(MED_FACTOR) * F.col("_iqr") / 2
    smallest = (F.col("_med") - F.lit(MAD_FACTOR) * F.col("_iqr") / 2) / 3
    out = attach(p, crit.select(*SEGMENT, ((largest + smallest) / 2).alias("criterion")), SEGMENT)
    return out.select(
        *SEGMENT,
        "idx",
        "ibi",
        "diff",
        "criterion",
        F.coalesce(F.col("diff") > F.col("criterion"), F.lit(False)).alias("flagged"),
        "_blk",
    )


def ibi_artifact_correction(flags: DataFrame, block_knots: int = BLOCK_KNOTS) -> DataFrame:
    """Replace flagged or missing intervals by natural cubic spline over beat position.

    The spline goes through the good beats of a segment.  Bad beats before the
    first or after the last good one take its interval.
    """
    bad = F.col("flagged") | F.col("ibi").isNull() | F.isnan("ibi")
    beats = materialize(flags.select(*SEGMENT, "idx", "ibi", bad.alias("corrected"), "_blk"), "flagged")
    good = beats.where(~F.col("corrected"))
    pieces = spline_pieces(good, SEGMENT, "idx", "ibi", "_blk", block_knots).withColumn("_at", F.col("piece.x0").cast("long"))
    first = good.groupBy(*SEGMENT).agg(F.min_by("ibi", "idx").alias("_first"))
    joined = attach(beats.withColumn("_at", F.col("idx")), pieces, [*SEGMENT, "_at"])
    filled = attach(fill_down(joined, "piece", SEGMENT, ["idx"], "_blk"), first, SEGMENT)
    value = F.when(~F.col("corrected"), F.col("ibi")).when(F.col("piece").isNull(), F.col("_first"))
    return filled.select(*SEGMENT, "idx", value.otherwise(spline_value("piece", F.col("idx"))).alias("ibi"), "corrected")


def resampled_intervals(segments: DataFrame, hz: int = RESAMPLE_HZ, block_knots: int = BLOCK_KNOTS) -> DataFrame:
    """Intervals at even times by natural cubic spline: ``sample`` (from 0) and ``value`` per segment.

    An interval lies at the time of its beat, the running sum of intervals.
    Samples reach from the first beat to the last.
    """
    present = segments.where(F.col("ibi").isNotNull() & ~F.isnan("ibi"))
    timed = running_sums(present, SEGMENT, ["idx"], "_blk", {"_ms": F.col("ibi")})
    timed = materialize(timed.select(*SEGMENT, (F.col("_ms") / 1000).alias("_t"), "ibi", "_blk"), "beat-times")
    start = timed.groupBy(*SEGMENT).agg(F.min("_t").alias("_start"))
    pieces = attach(spline_pieces(timed, SEGMENT, "_t", "ibi", "_blk", block_knots), start, SEGMENT)
    low, high = ((F.col(f"piece.{x}") - F.col("_start")) * hz for x in ("x0", "x1"))
    last = F.coalesce(F.ceil(high) - 1, F.floor(low))
    samples = pieces.where(F.ceil(low) <= last).withColumn("sample", F.explode(F.sequence(F.ceil(low), last)))
    return samples.select(*SEGMENT, "sample", spline_value("piece", F.col("_start") + F.col("sample") / hz).alias("value"))


def hrv_frequency_domain(segments: DataFrame, block_knots: int = BLOCK_KNOTS) -> DataFrame:
    """Low- and high-frequency power per segment: the mean over its windows of resampled intervals."""

    @pandas_udf("lf double, hf double, total double")
    def powers(windows: pd.Series) -> pd.DataFrame:
        return band_powers(windows, RESAMPLE_HZ)

    number = F.floor(F.col("sample") / STEP)
    reach = F.array(*[number - k for k in range(WINDOW // STEP)])
    dealt = resampled_intervals(segments, block_knots=block_knots).withColumn("window", F.explode(reach)).where("window >= 0")
    windows = dealt.groupBy(*SEGMENT, "window").agg(F.array_sort(F.collect_list(F.struct("sample", "value"))).alias("_w"))
    found = windows.where(F.size("_w") == WINDOW).select(*SEGMENT, powers(F.col("_w.value")).alias("_p"))
    means = found.groupBy(*SEGMENT).agg(*[F.avg(f"_p.{c}").alias(c) for c in ("lf", "hf", "total")])
    share = F.when(F.col("total") > 1e-12, 100 * F.col("hf") / F.col("total"))
    return attach(segments.select(*SEGMENT).distinct(), means, SEGMENT).select(
        *SEGMENT, F.col("lf").alias("lf_abs"), F.col("hf").alias("hf_abs"), share.alias("hf_percent")
    )


def hrv_from_raw_pulse(sig: DataFrame, markers: DataFrame, n: int = 30, threshold: float = 0.0) -> DataFrame:
    """Raw pulse exports to per-event HRV in one plan.

    Conditioning, peaks and intervals; beats are cut into segments by the
    latest marker at or before their whole-second time; artefacts are
    flagged and corrected; segments with fewer than ``n`` beats are dropped;
    time- and frequency-domain metrics are joined with the event label.
    """
    ibis = pulse_ibis(pulse_peaks(condition_pulse(sig), threshold))
    beats = ibis.select(
        *REC,
        (F.col("beat") - 1).cast("long").alias("idx"),
        "ibi",
        F.bround(F.col("time"), 0).cast("long").alias("time"),
    ).withColumn("_blk", block_of("idx"))
    seg = segment_beats_asof(beats, markers)
    names = seg.select(*SEGMENT, "marker_name").distinct()
    fixed = materialize(ibi_artifact_correction(ibi_artifact_flags(seg)), "fixed").withColumn("_blk", block_of("idx"))
    kept = keep_long_segments(fixed, n)
    time_domain = segment_metrics(kept, SEGMENT)
    freq = hrv_frequency_domain(kept)
    return (
        time_domain.join(freq, SEGMENT, "left")
        .join(names, SEGMENT, "left")
        .select(
            *SEGMENT, "marker_name", "n_beats", "rmssd", "meanhr", "sdnn", "recordingtime_s", "lf_abs", "hf_abs", "hf_percent"
        )
    )


def same_positions(early: DataFrame, late: DataFrame) -> DataFrame:
    """Values of two signals side by side (``early`` and ``late``), joined in tasks of bounded size."""
    tasks = tasks_for(early.count())
    sides = [
        signal.select(*REC, "idx", F.col("value").alias(name)).repartition(tasks, *REC, "idx")
        for name, signal in (("early", early), ("late", late))
    ]
    return sides[0].join(sides[1], [*REC, "idx"])


def drift_order_check(sig: DataFrame, from_hz: int = 256, to_hz: int = 128) -> DataFrame:
    """Does it matter whether drift is removed before or after downsampling?

    Per recording: root mean square and largest difference between the two
    drift-free signals over the ``n`` positions where both have a value, and the
    number of pulse peaks in each.
    """
    sig = materialize(sig, "pulse-raw")
    early = materialize(condition_pulse(sig, from_hz, from_hz, to_hz), "drift-first")
    late = centered_moving_mean(downsample(sig, REC, from_hz, to_hz), "value", REC, "idx", to_hz, "trend")
    late = late.select(*REC, "idx", "time", (F.col("value") - F.col("trend")).alias("value"))
    late = materialize(late, "downsampling-first")
    gap = F.col("late") - F.col("early")
    out = same_positions(early, late).groupBy(*REC).agg(
        F.count(gap).alias("n"), F.sqrt(F.avg(gap * gap)).alias("rms_difference"), F.max(F.abs(gap)).alias("max_difference")
    )
    for name, signal in (("peaks_protocol", early), ("peaks_script", late)):
        out = out.join(pulse_peaks(signal).groupBy(*REC).agg(F.count(F.lit(1)).alias(name)), REC, "left")
    return out.fillna(0, ["peaks_protocol", "peaks_script"])


def raw_pulse_metrics(sig: DataFrame, markers: DataFrame, n: int = 30) -> DataFrame:
    """n_beats, rmssd and meanhr per event segment, from raw pulse.

    Beats belong to the latest marker at or before their own, unrounded time.
    Artefacts are replaced; segments with fewer than ``n`` beats are left out.
    """
    beats = pulse_ibis(pulse_peaks(condition_pulse(sig)))
    beats = beats.select(*REC, (F.col("beat") - 1).cast("long").alias("idx"), "ibi", "time").withColumn("_blk", block_of("idx"))
    fixed = ibi_artifact_correction(ibi_artifact_flags(segment_beats_asof(materialize(beats, "ibis"), markers)))
    fixed = materialize(fixed, "fixed").withColumn("_blk", block_of("idx"))
    return segment_metrics(keep_long_segments(fixed, n), SEGMENT).select(*SEGMENT, "n_beats", "rmssd", "meanhr")


def hrv_agreement(raw: DataFrame, tool: DataFrame, markers: DataFrame) -> DataFrame:
    """Two sets of segment metrics side by side, with their differences (raw minus tool).

    A segment that only one side has gets nulls for the other.
    """
    sides = [
        df.select(*SEGMENT, *[F.col(c).alias(f"{c}_{side}") for c in ("n_beats", "rmssd", "meanhr")])
        for side, df in (("raw", raw), ("tool", tool))
    ]
    both = sides[0].join(sides[1], SEGMENT, "full").join(marker_names(markers), SEGMENT, "left")
    columns = [*SEGMENT, "marker_name", "n_beats_raw", "n_beats_tool"]
    for c in ("rmssd", "meanhr"):
        columns += [f"{c}_raw", f"{c}_tool", (F.col(f"{c}_raw") - F.col(f"{c}_tool")).alias(f"{c}_diff")]
    return both.select(*columns)


# ------------------------------------------------------------------ queries


def _bvp(spark: SparkSession, root: str) -> DataFrame:
    return signals(spark, root, "BVP")


def _markers(spark: SparkSession, root: str) -> DataFrame:
    return clean_markers(read_table(spark, root, "marker_sheets"), read_table(spark, root, "clock_lengths"))


def _beat_segments(spark: SparkSession, root: str) -> DataFrame:
    return segment_beats(beat_series(read_table(spark, root, "beat_intervals")), _markers(spark, root))


def pulse_drift_trend_query(spark: SparkSession, root: str) -> DataFrame:
    return pulse_drift_trend(_bvp(spark, root))


def condition_pulse_query(spark: SparkSession, root: str) -> DataFrame:
    return condition_pulse(_bvp(spark, root))


def pulse_peaks_query(spark: SparkSession, root: str) -> DataFrame:
    return pulse_peaks(condition_pulse(_bvp(spark, root)))


def pulse_ibis_query(spark: SparkSession, root: str) -> DataFrame:
    return pulse_ibis(pulse_peaks(condition_pulse(_bvp(spark, root))))


def ibi_artifact_flags_query(spark: SparkSession, root: str) -> DataFrame:
    return ibi_artifact_flags(_beat_segments(spark, root)).drop("_blk")


def ibi_artifact_correction_query(spark: SparkSession, root: str) -> DataFrame:
    return ibi_artifact_correction(ibi_artifact_flags(_beat_segments(spark, root)))


def hrv_frequency_domain_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_frequency_domain(filtered_segments(read_table(spark, root, "corrected_beats")))


def hrv_from_raw_pulse_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_from_raw_pulse(_bvp(spark, root), _markers(spark, root))


def hrv_from_raw_pulse_check_query(spark: SparkSession, root: str) -> DataFrame:
    markers = _markers(spark, root)
    tool = hrv_time_domain(filtered_segments(read_table(spark, root, "corrected_beats")))
    return hrv_agreement(raw_pulse_metrics(_bvp(spark, root), markers), tool, markers)


def drift_order_check_query(spark: SparkSession, root: str) -> DataFrame:
    return drift_order_check(_bvp(spark, root))
