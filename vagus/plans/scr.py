"""Skin-conductance reactivity per event and per event category.

The 256 Hz skin-conductance recordings are averaged down to 32 Hz, labelled
with the event segment each sample falls in, and reduced to the mean
positive change per segment (falls count as zero).  Segments that share a
label are averaged into one event score, which is then compared with the
session's baseline, standardized within participant and ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagus.functions import remove_first, role_of
from vagus.operators.events import MARK, label_exact, resolve_markers
from vagus.operators.series import DEFAULT_BLOCK_ROWS, block_of, previous_values, with_halo
from vagus.operators.stats import group_zscore, mean_se
from vagus.plans.exports import signals
from vagus.plans.markers import clean_markers
from vagus.session import materialize
from vagus.sources.tables import read_table

REC = ["id", "session"]
SEGMENT = ["id", "session", "marker"]
BASELINE = "Baseline"

# Event categories: the first matching rule names the category; events that
# match no rule are left out.  Dyadic pictures are three, five and six;
# single pictures two, four, seven and eight.
DYADIC_PICTURES = ["Picture three", "Picture five", "Picture six"]
SINGLE_PICTURES = ["Picture two", "Picture four", "Picture seven", "Picture eight"]


def default_category_rules() -> list[tuple[Column, str]]:
    name, session = F.col("marker_name"), F.col("session")
    return [
        (name.isin(DYADIC_PICTURES), "aap_dyadic"),
        (name.isin(SINGLE_PICTURES), "aap_single"),
        ((session == "AAP") & (name == BASELINE), "aap_baseline"),
        (name.contains("Puzzle"), "puzzle_task"),
        ((session == "PUZZLE") & (name == BASELINE), "puzzle_baseline"),
    ]


def downsample(df: DataFrame, keys: Sequence[str], from_hz: int, to_hz: int) -> DataFrame:
    """Average consecutive samples from ``from_hz`` to ``to_hz``.

    The sample at position idx falls in bucket ``idx * to_hz div from_hz``;
    each bucket's value is the mean of its non-null values and its time is
    ``bucket / to_hz``.  Recorded times are ignored.
    """
    keys = list(keys)
    if to_hz > from_hz:
        raise ValueError("downsampling cannot raise the rate")
    if to_hz == from_hz:
        return df.select(*keys, "idx", (F.col("idx") / F.lit(float(to_hz))).alias("time"), "value")
    bucket = F.floor(F.col("idx") * F.lit(to_hz) / F.lit(from_hz)).cast("long")
    g = df.groupBy(*keys, bucket.alias("idx")).agg(F.avg("value").alias("value"))
    return g.select(*keys, "idx", (F.col("idx") / F.lit(float(to_hz))).alias("time"), "value")


def scr_downsampled(sig: DataFrame, from_hz: int = 256, to_hz: int = 32) -> DataFrame:
    """Skin-conductance recordings at ``to_hz``: id, session, idx, time, value."""
    return downsample(sig, REC, from_hz, to_hz)


def scr_labelled_samples(
    down: DataFrame, markers: DataFrame, to_hz: int = 32, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """32 Hz samples labelled with their event segment (exact-second matches).

    Rows before the first matching marker and rows of ``end`` segments are
    dropped; `` start`` is removed from labels.
    """
    marks = resolve_markers(markers).withColumn("tick", F.col("time").cast("long") * F.lit(to_hz))
    staged = materialize(down.withColumn("_blk", block_of("idx", block_rows)), "scr32")
    labelled = label_exact(staged, marks, REC, (F.col("idx"), "tick"), ["idx"], "_blk")
    kept = labelled.where(F.col(MARK).isNotNull() & ~F.col(f"{MARK}.marker_name").contains(" end"))
    return kept.select(
        *REC,
        "idx",
        "time",
        "value",
        F.col(f"{MARK}.marker").alias("marker"),
        remove_first(F.col(f"{MARK}.marker_name"), " start").alias("marker_name"),
        "_blk",
    )


def segment_positive_change(labelled: DataFrame, direction: str = "positive") -> DataFrame:
    """Mean change per segment (id, session, marker_name, marker) in one direction.

    Successive differences in idx order; with ``direction='positive'`` falls
    count as zero, with ``'negative'`` rises count as zero, and any other
    direction keeps every difference.  Zeros stay in the mean's denominator.
    The result column is ``pos_change``.
    """
    p = previous_values(labelled, {"value": "_prev"}, SEGMENT, ["idx"], "_blk")
    d = F.col("value") - F.col("_prev")
    if direction == "positive":
        d = F.when(d < 0, F.lit(0.0)).otherwise(d)
    elif direction == "negative":
        d = F.when(d > 0, F.lit(0.0)).otherwise(d)
    return p.groupBy("id", "session", "marker_name", "marker").agg(F.avg(d).alias("pos_change"))


def scr_rise_and_fall(labelled: DataFrame) -> DataFrame:
    """How much the signal rises and falls in each segment: mean, total and largest change.

    One row per segment and direction.  Successive differences against the
    direction count as zero; those with a missing side do not count at all, and
    a segment without any has n = 0 and nulls.
    """
    p = previous_values(materialize(labelled, "scr-labelled"), {"value": "_prev"}, SEGMENT, ["idx"], "_blk")
    change = F.col("value") - F.col("_prev")
    rise = F.when(change < 0, F.lit(0.0)).otherwise(change)
    fall = F.when(change > 0, F.lit(0.0)).otherwise(change)
    g = p.groupBy(*SEGMENT, "marker_name").agg(
        F.count(change).alias("n"),
        *[
            F.struct(F.lit(name).alias("direction"), F.avg(c).alias("mean_change"), F.sum(c).alias("total_change"), most(c).alias("largest_change")).alias(name)
            for name, c, most in (("positive", rise, F.max), ("negative", fall, F.min))
        ],
    )
    g = g.withColumn("_d", F.explode(F.array("positive", "negative")))
    return g.select(*SEGMENT, "marker_name", "_d.direction", "n", "_d.mean_change", "_d.total_change", "_d.largest_change")


def scr_response_peaks(
    labelled: DataFrame, hz: int = 32, least: float = 0.05, reach_s: int = 3, rise_s: int = 1, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Skin-conductance responses per segment: how many, and how large.

    A peak exceeds all values of the ``reach_s`` seconds before it and is not
    below any of those after it.  Its onset is the lowest value before it in that
    reach, the latest one on ties.  It is a response if the onset lies at least
    ``rise_s`` seconds back and the rise from there is ``least`` microsiemens or
    more.  Nothing beyond the segment counts.  Segments without responses have
    n_responses = 0 and null amplitudes.
    """
    reach = reach_s * hz
    rows = labelled.select(*SEGMENT, "marker_name", "idx", F.round("value", 7).alias("value"))
    rows = with_halo(rows, "idx", reach, reach, block_rows)
    series = Window.partitionBy(*SEGMENT, "_blk").orderBy("idx")
    before, after = series.rowsBetween(-reach, -1), series.rowsBetween(1, reach)
    point = F.when(F.col("value").isNotNull(), F.struct((-F.col("value")).alias("depth"), "idx"))
    rows = rows.withColumns(
        {"_top": F.max("value").over(before), "_onset": F.max(point).over(before), "_next": F.max("value").over(after)}
    )
    rise = F.round(F.col("value") + F.col("_onset.depth"), 7)
    response = (
        (F.col("value") > F.col("_top"))
        & (F.col("_next").isNull() | (F.col("value") >= F.col("_next")))
        & (F.col("idx") - F.col("_onset.idx") >= rise_s * hz)
        & (rise >= least)
    )
    found = rows.where(F.col("_own")).withColumn("_rise", F.when(response, rise))
    return found.groupBy(*SEGMENT, "marker_name").agg(
        F.count("_rise").alias("n_responses"), F.avg("_rise").alias("mean_amplitude"), F.max("_rise").alias("max_amplitude")
    )


def scr_events(labelled: DataFrame) -> DataFrame:
    """Event scores with ``first_marker``, the label's lowest ordinal in the session."""
    seg = segment_positive_change(materialize(labelled, "scr-labelled"))
    events = seg.groupBy("id", "session", "marker_name").agg(
        F.avg("pos_change").alias("scr_increase"), F.min("marker").alias("first_marker")
    )
    return materialize(events, "scr-events")


def scr_reactivity(events: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Baseline difference, within-participant z-score and rank of each event.

    Event tables hold one row per label of a session, so windows over
    (id, session) stay small whatever the size of the recordings.
    """
    order = Window.partitionBy(*REC).orderBy("first_marker").rowsBetween(Window.unboundedPreceding, 0)
    base = F.when((F.col("marker_name") == baseline) & F.col("scr_increase").isNotNull(), F.col("scr_increase"))
    ev = events.withColumn("_base", F.last(base, ignorenulls=True).over(order))
    ev = ev.withColumn("scr_reactivity", F.col("scr_increase") - F.col("_base"))
    ev = group_zscore(ev, "scr_increase", ["id"], "scr_increase_std")
    rank_w = Window.partitionBy(*REC).orderBy(F.desc_nulls_last("scr_increase"), "first_marker")
    ev = ev.withColumn("order_scr_increase", F.row_number().over(rank_w).cast("int"))
    return ev.select(
        *REC, "marker_name", "scr_increase", "scr_reactivity", "scr_increase_std", "order_scr_increase", "first_marker"
    )


def scr_largest(reactivity: DataFrame) -> DataFrame:
    """The strongest event of each (id, session)."""
    top = reactivity.where(F.col("order_scr_increase") == 1)
    return top.select(*REC, F.col("marker_name").alias("largest_scr_increase"))


def scr_largest_counts(largest: DataFrame) -> DataFrame:
    """How often each event was the strongest, by role and session."""
    return (
        largest.withColumn("role", role_of("id"))
        .groupBy("role", "session", "largest_scr_increase")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def scr_event_mean_se(events: DataFrame) -> DataFrame:
    """Mean and SE of the event score per session, role and label."""
    ev = events.withColumn("role", role_of("id"))
    return mean_se(ev, ["session", "role", "marker_name"], "scr_increase", "mean_increase", "se")


def scr_by_category(events: DataFrame, rules: list[tuple[Column, str]] | None = None) -> DataFrame:
    """Event scores averaged into categories, with baseline difference and z-score.

    Within (id, session) categories are taken alphabetically; each is compared
    with the latest category containing ``baseline`` at or before it.  The
    z-score is within (id, session).
    """
    rules = rules or default_category_rules()
    cat = F.lit(None).cast("string")
    for cond, name in reversed(rules):
        cat = F.when(cond, F.lit(name)).otherwise(cat)
    ev = events.withColumn("aggregated_marker", cat).where(F.col("aggregated_marker").isNotNull())
    g = ev.groupBy(*REC, "aggregated_marker").agg(F.avg("scr_increase").alias("scr_increase"))
    order = Window.partitionBy(*REC).orderBy("aggregated_marker").rowsBetween(Window.unboundedPreceding, 0)
    base = F.when(F.col("aggregated_marker").contains("baseline"), F.col("scr_increase"))
    g = g.withColumn("scr_reactivity", F.col("scr_increase") - F.last(base, ignorenulls=True).over(order))
    g = group_zscore(g, "scr_increase", REC, "scr_increase_std")
    return g.select(*REC, "aggregated_marker", "scr_increase", "scr_reactivity", "scr_increase_std")


def scr_category_mean_se(categories: DataFrame) -> DataFrame:
    """Mean and SE of the standardized category score per session and category."""
    return mean_se(categories, ["session", "aggregated_marker"], "scr_increase_std", "mean_increase", "se")


# ------------------------------------------------------------------ queries


def _down(spark: SparkSession, root: str) -> DataFrame:
    return scr_downsampled(signals(spark, root, "SCR"))


def _markers(spark: SparkSession, root: str) -> DataFrame:
    return clean_markers(read_table(spark, root, "marker_sheets"), read_table(spark, root, "clock_lengths"))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return scr_labelled_samples(_down(spark, root), _markers(spark, root))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return scr_events(_labelled(spark, root))


def scr_downsampled_query(spark: SparkSession, root: str) -> DataFrame:
    return _down(spark, root)


def scr_labelled_samples_query(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).drop("_blk")


def scr_rise_and_fall_query(spark: SparkSession, root: str) -> DataFrame:
    return scr_rise_and_fall(_labelled(spark, root))


def scr_response_peaks_query(spark: SparkSession, root: str) -> DataFrame:
    return scr_response_peaks(_labelled(spark, root))


def scr_by_event_query(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root).drop("first_marker")


def scr_reactivity_query(spark: SparkSession, root: str) -> DataFrame:
    return scr_reactivity(_events(spark, root)).drop("first_marker")


def scr_largest_query(spark: SparkSession, root: str) -> DataFrame:
    return scr_largest(scr_reactivity(_events(spark, root)))


def scr_largest_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return scr_largest_counts(scr_largest(scr_reactivity(_events(spark, root))))


def scr_event_mean_se_query(spark: SparkSession, root: str) -> DataFrame:
    return scr_event_mean_se(_events(spark, root))


def scr_by_category_query(spark: SparkSession, root: str) -> DataFrame:
    return scr_by_category(_events(spark, root))


def scr_category_mean_se_query(spark: SparkSession, root: str) -> DataFrame:
    return scr_category_mean_se(scr_by_category(_events(spark, root)))
