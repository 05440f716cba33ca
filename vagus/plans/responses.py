"""What events do to skin conductance and heart rate, over participants, seconds and families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagus.functions import remove_first
from vagus.operators.stats import mean_se
from vagus.plans.analysis import adjust_fdr, correlation_rows, covariates_of, t_probability
from vagus.plans.beats import beat_series, segment_beats_asof
from vagus.plans.exports import signals
from vagus.plans.hrv import filtered_segments, hrv_summary
from vagus.plans.markers import clean_markers
from vagus.plans.scr import BASELINE, scr_downsampled, scr_events, scr_labelled_samples
from vagus.plans.study import FAMILY_ID
from vagus.session import materialize
from vagus.sources.tables import read_table

REC = ["id", "session"]
TRAUMA_VARIABLES = ["trauma_sum", "FAC1_6", "FAC2_6", "FAC3_6"]
RESPONSE_MEASURES = ["scr_increase", "rmssd", "meanhr"]
SESSIONS = ["AAP", "PUZZLE"]


def changes_from_baseline(events: DataFrame, summary: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """How far each event lies from the baseline of its session: measure, id, session, marker_name, change.

    ``events`` are skin-conductance scores, ``summary`` heart rates and RMSSD per
    segment; segments of one event are averaged.  Only changes that exist are
    returned, and none for the baseline itself.
    """
    hearts = summary.where(F.col("marker_name").isNotNull())
    parts = [events.select(F.lit("scr_increase").alias("measure"), *REC, "marker_name", F.col("scr_increase").alias("value"))]
    parts += [hearts.select(F.lit(m).alias("measure"), *REC, "marker_name", F.col(m).alias("value")) for m in ("rmssd", "meanhr")]
    values = parts[0].unionByName(parts[1]).unionByName(parts[2])
    values = values.groupBy("measure", *REC, "marker_name").agg(F.avg("value").alias("value"))
    at_rest = F.max(F.when(F.col("marker_name") == baseline, F.col("value"))).over(Window.partitionBy("measure", *REC))
    changes = values.withColumn("change", F.col("value") - at_rest).drop("value")
    return changes.where((F.col("marker_name") != baseline) & F.col("change").isNotNull())


def event_effects(changes: DataFrame, markers: DataFrame) -> DataFrame:
    """Does an event change a measure?  One t test per measure, session and event.

    ``event_order`` numbers the events of a session as they first appear in the
    markers, by participant and ordinal.  Tests without variance, or of a single
    participant, have nulls.
    """
    event = ["measure", "session", "marker_name"]
    g = changes.groupBy(*event).agg(
        F.count("change").alias("n"), F.avg("change").alias("mean_change"), F.stddev_samp("change").alias("_sd")
    )
    g = g.withColumn("effect_size", F.when(F.col("_sd") > 0, F.col("mean_change") / F.col("_sd")))
    g = g.withColumns({"t": F.col("effect_size") * F.sqrt("n"), "df": (F.col("n") - 1).cast("double")})
    tests = adjust_fdr(g.withColumn("p", t_probability()), keys=event)
    labels = markers.select("session", remove_first(F.col("marker_name"), " start").alias("marker_name"), F.struct("id", "marker").alias("_at"))
    first = labels.groupBy("session", "marker_name").agg(F.min("_at").alias("_first"))
    order = F.dense_rank().over(Window.partitionBy("session").orderBy(F.asc_nulls_last("_first"), "marker_name"))
    return tests.join(first, ["session", "marker_name"], "left").select(
        *event, order.alias("event_order"), "n", "mean_change", "effect_size", "t", "p", "p_adj"
    )


def trauma_response_tests(changes: DataFrame, participants: DataFrame) -> DataFrame:
    """Do participants with more trauma respond differently?

    Rank correlations of each trauma variable with a participant's mean change
    from baseline, per measure and session.  ``participants`` are the cleaned
    covariates; each of their rows counts.  Every combination has a row.
    """
    responses = changes.groupBy("measure", *REC).agg(F.avg("change").alias("y"))
    trauma = F.array(*[F.struct(F.lit(v).alias("trauma"), F.col(v).cast("double").alias("x")) for v in TRAUMA_VARIABLES])
    cases = participants.select("id", F.inline(trauma)).join(responses, ["id"]).dropna(subset=["x", "y"])
    tested = [(v, m, s) for v in TRAUMA_VARIABLES for m in RESPONSE_MEASURES for s in SESSIONS]
    grid = changes.sparkSession.createDataFrame(tested, "trauma string, measure string, session string")
    return correlation_rows(materialize(cases, "trauma-responses"), grid)


def second_levels(samples: DataFrame, beats: DataFrame) -> DataFrame:
    """Skin conductance and heart rate per second of a recording: measure, id, session, at, level."""
    scr = samples.groupBy(*REC, F.floor("time").alias("at")).agg(F.avg("value").alias("level"))
    hr = beats.groupBy(*REC, F.col("time").alias("at")).agg(F.try_divide(F.lit(60000.0), F.avg("ibi")).alias("level"))
    both = scr.select(F.lit("scr").alias("measure"), "*").unionByName(hr.select(F.lit("hr").alias("measure"), "*"))
    return both.dropna(subset=["at", "level"])


def event_time_course(levels: DataFrame, markers: DataFrame, before: int = 5, after: int = 20) -> DataFrame:
    """The mean course of each measure around the start of an event, second by second.

    A level counts as its difference from the event's mean over the ``before``
    seconds ahead of it.  A participant's events of one label are averaged first.
    Windows of neighbouring events may overlap.
    """
    starts = markers.where(F.col("time").isNotNull() & F.col("marker_name").contains(" start"))
    seconds = starts.select(
        *REC, "marker", remove_first(F.col("marker_name"), " start").alias("marker_name"), "time",
        F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("second"),
    )
    near = seconds.withColumn("at", (F.col("time") + F.col("second")).cast("long")).join(levels, [*REC, "at"])
    event = Window.partitionBy("measure", *REC, "marker")
    at_rest = F.avg(F.when(F.col("second") < 0, F.col("level"))).over(event)
    changes = near.withColumn("change", F.col("level") - at_rest).where(F.col("change").isNotNull())
    point = ["measure", "session", "marker_name", "second"]
    people = changes.groupBy(*point, "id").agg(F.avg("change").alias("change"))
    return mean_se(people, point, "change", "mean_change", "se")


def mother_child_synchrony(segments: DataFrame, markers: DataFrame, most: int = 5) -> DataFrame:
    """Do the heart rates of a mother and her child move together during an event, and who leads?

    Correlates both rates per second of the event, with the mother's taken up to
    ``most`` seconds later (positive lags: the child leads) or earlier.  Of a
    person's repeated events in a session the first counts.
    """
    family, role = (F.regexp_extract("id", FAMILY_ID, k) for k in (1, 2))
    begins = markers.select(*REC, "marker", F.col("time").alias("_begin"))
    rates = segments.where(F.col("id").rlike(FAMILY_ID)).groupBy(*REC, "marker", "marker_name", "time").agg(
        F.try_divide(F.lit(60000.0), F.avg("ibi")).alias("rate")
    )
    first = segments.groupBy(*REC, "marker_name").agg(F.min("marker").alias("marker"))
    rates = rates.join(first, [*REC, "marker_name", "marker"], "left_semi").join(begins, [*REC, "marker"])
    rates = rates.where(F.col("rate").isNotNull()).select(
        family.alias("family"), role.alias("role"), "session", "marker_name", (F.col("time") - F.col("_begin")).alias("second"), "rate"
    )
    rates = materialize(rates, "second-rates")
    event = ["family", "session", "marker_name"]
    child = rates.where("role = 'S'").select(
        *event, F.col("rate").alias("child"), "second", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("lag")
    )
    child = child.withColumn("second", F.col("second") + F.col("lag"))
    mother = rates.where("role = 'M'").select(*event, "second", F.col("rate").alias("mother"))
    g = child.join(mother, [*event, "second"]).groupBy(*event, "lag").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("child", "mother").alias("sxx"),
        F.regr_syy("child", "mother").alias("syy"),
        F.regr_sxy("child", "mother").alias("sxy"),
    )
    varied = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return g.select(*event, "lag", "n", F.when(varied, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"))


# ------------------------------------------------------------------ queries


def _markers(spark: SparkSession, root: str) -> DataFrame:
    return clean_markers(read_table(spark, root, "marker_sheets"), read_table(spark, root, "clock_lengths"))


def _changes(spark: SparkSession, root: str, markers: DataFrame) -> DataFrame:
    events = scr_events(scr_labelled_samples(scr_downsampled(signals(spark, root, "SCR")), markers))
    summary = hrv_summary(filtered_segments(read_table(spark, root, "corrected_beats")), markers)
    return materialize(changes_from_baseline(events, summary), "changes")


def event_effects_query(spark: SparkSession, root: str) -> DataFrame:
    markers = _markers(spark, root)
    return event_effects(_changes(spark, root, markers), markers)


def trauma_response_tests_query(spark: SparkSession, root: str) -> DataFrame:
    return trauma_response_tests(_changes(spark, root, _markers(spark, root)), covariates_of(spark, root))


def event_time_course_query(spark: SparkSession, root: str) -> DataFrame:
    levels = second_levels(scr_downsampled(signals(spark, root, "SCR")), beat_series(read_table(spark, root, "beat_intervals")))
    return event_time_course(levels, _markers(spark, root))


def mother_child_synchrony_query(spark: SparkSession, root: str) -> DataFrame:
    markers = _markers(spark, root)
    return mother_child_synchrony(segment_beats_asof(beat_series(read_table(spark, root, "beat_intervals")), markers), markers)
