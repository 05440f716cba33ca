"""Device exports: from raw text lines to one typed signal table.

Each export file starts with an eight-line preamble and then holds
``time,value`` lines (``csv/``) or ``time<TAB>value`` lines with decimal
commas (``tsv/``).  A recording is (id, session, measurement) from the file's
base name; long recordings arrive in numbered pieces whose clocks restart
at 0, so piece k is shifted by the last recorded times of the pieces before
it.  Sample positions are rebuilt from line order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vagus.functions import base_name, parse_number, regex_group
from vagus.operators.series import DEFAULT_BLOCK_ROWS, block_of, previous_values, running_sums, tasks_for
from vagus.session import materialize
from vagus.sources.tables import read_table

# {id}_{session}_{measurement}.txt, or ..._{piece}.txt with a positive piece.
EXPORT_NAME_PATTERN = r"^([^_]+)_([^_]+)_([^_]+)(?:_([1-9][0-9]*))?\.txt$"
PREAMBLE_LINES = 8
TAB_FOLDER = "tsv"

RECORDING = ["id", "session", "measurement"]


# Characters removed from the end of every line: space, tab, CR, LF, FF, VT.
TRAILING_WHITESPACE = " \t\r\n\f\x0b"


def export_keys() -> dict[str, Column]:
    """Folder, id, session, measurement and piece from ``file_path``.

    All but the folder are null for names that do not match the export pattern.
    """
    base = base_name("file_path")
    return {
        "folder": regex_group("file_path", r"^([^/]*)/", 1),
        "id": regex_group(base, EXPORT_NAME_PATTERN, 1),
        "session": regex_group(base, EXPORT_NAME_PATTERN, 2),
        "measurement": regex_group(base, EXPORT_NAME_PATTERN, 3),
        "piece": regex_group(base, EXPORT_NAME_PATTERN, 4).try_cast("int"),
    }


def export_lines(raw_exports: DataFrame) -> DataFrame:
    """Parse the fields of every export line (no rows are removed).

    Adds ``text`` (the line without trailing white space), ``is_data`` and
    the parsed ``time`` and ``value``: around the first comma in ``csv/``
    files, around the first tab with decimal commas in ``tsv/`` files.
    """
    tab = F.col("file_path").startswith(TAB_FOLDER + "/")
    text = F.rtrim(F.col("line"), F.lit(TRAILING_WHITESPACE))
    parts = F.when(tab, F.split(F.col("text"), "\t", 2)).otherwise(F.split(F.col("text"), ",", 2))
    return (
        raw_exports.withColumn("text", text)
        .withColumns({"_tab": tab, "_t": F.get(parts, 0), "_v": F.get(parts, 1)})
        .withColumns(
            {
                "is_data": F.col("line_no") > PREAMBLE_LINES,
                "time": F.when(F.col("_tab"), parse_number("_t", True)).otherwise(parse_number("_t")),
                "value": F.when(F.col("_tab"), parse_number("_v", True)).otherwise(parse_number("_v")),
            }
        )
        .drop("_tab", "_t", "_v")
    )


def distinct_data_lines(raw_exports: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Distinct data lines with their position ``_row`` in a (file, block of line number).

    Copies of a line follow one another in line order, so the sort that numbers the
    lines also finds them.
    """
    data = raw_exports.where(F.col("line_no") > PREAMBLE_LINES)
    lines = export_lines(data)
    lines = lines.select("file_path", "line_no", "time", "value", block_of("line_no", block_rows).alias("_blk"))
    lines = lines.repartition(tasks_for(data.count()), "file_path", "_blk")
    within = Window.partitionBy("file_path", "_blk").orderBy("line_no")
    lines = lines.withColumns({"_row": F.dense_rank().over(within), "_before": F.lag("line_no").over(within)})
    return lines.where(F.col("_before").isNull() | (F.col("_before") != F.col("line_no"))).drop("_before")


def block_offsets(lines: DataFrame) -> DataFrame:
    """Per (file, block): recording keys, first position and time shift.

    Files of a recording are ordered by piece (whole files first), then path.
    A block's first position is the number of data lines before it in the
    recording; its time shift is the sum of the last recorded times of the
    earlier pieces.
    """
    blocks = lines.groupBy("file_path", "_blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("time", F.when(F.col("time").isNotNull(), F.col("line_no"))).alias("_last_t"),
        F.max(F.when(F.col("time").isNotNull(), F.col("line_no"))).alias("_last_line"),
    )
    per_file = blocks.groupBy("file_path").agg(
        F.sum("_n").alias("_fn"), F.max_by("_last_t", F.col("_last_line")).alias("_flast")
    )
    # File names are parsed on the per-file summary: one row per file.
    keyed = per_file.withColumns(export_keys())
    per_file = keyed.where(F.col("id").isNotNull()).withColumn("_piece", F.coalesce(F.col("piece"), F.lit(0)))
    earlier = Window.partitionBy(*RECORDING).orderBy("_piece", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    prev_pieces = Window.partitionBy(*RECORDING).orderBy("_piece").rangeBetween(Window.unboundedPreceding, -1)
    per_file = per_file.select(
        "file_path",
        *RECORDING,
        F.coalesce(F.sum("_fn").over(earlier), F.lit(0)).alias("_file_off"),
        F.coalesce(F.sum("_flast").over(prev_pieces), F.lit(0.0)).alias("_shift"),
    )
    within = Window.partitionBy("file_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "_blk", F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_blk_off"))
    out = blocks.join(per_file, ["file_path"])
    return out.select(
        "file_path", "_blk", *RECORDING, (F.col("_file_off") + F.col("_blk_off")).alias("_first"), "_shift"
    )


def unify_recordings(raw_exports: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One typed signal table: id, session, measurement, idx, time, value.

    Every distinct data line of a recording gives one row, unparsable fields
    as nulls.  Pieces are concatenated in piece order with their times shifted;
    ``idx`` is the zero-based position by piece, then line number.  The exports
    are read once: their parsed lines are staged, and what places a block in its
    recording is a table with one row per block.
    """
    lines = materialize(distinct_data_lines(raw_exports, block_rows), "export-lines")
    places = materialize(block_offsets(lines), "export-blocks")
    return lines.join(places, ["file_path", "_blk"]).select(
        *RECORDING,
        (F.col("_first") + F.col("_row") - 1).cast("long").alias("idx"),
        (F.col("time") + F.col("_shift")).alias("time"),
        "value",
    )


def export_bad_lines(raw_exports: DataFrame) -> DataFrame:
    """Data lines of recognised recordings without a numeric time and value."""
    lines = export_lines(raw_exports.where(F.col("line_no") > PREAMBLE_LINES))
    bad = lines.where(F.col("time").isNull() | F.col("value").isNull())
    bad = bad.dropDuplicates(["file_path", "line_no"]).where(base_name("file_path").rlike(EXPORT_NAME_PATTERN))
    reason = (
        F.when(F.col("time").isNull() & F.col("value").isNull(), "unparsable")
        .when(F.col("time").isNull(), "no_time")
        .otherwise("no_value")
    )
    return bad.select("file_path", "line_no", F.col("text").alias("line"), reason.alias("reason"))


def export_file_inventory(raw_exports: DataFrame) -> DataFrame:
    """Per export file: keys, piece, line counts, bad lines and last time."""
    lines = export_lines(raw_exports).dropDuplicates(["file_path", "line_no"])
    data = F.col("is_data")
    bad = data & (F.col("time").isNull() | F.col("value").isNull())
    per = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(data, 1).otherwise(0)).cast("long").alias("n_data"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("long").alias("n_bad"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.max_by("time", F.when(data & F.col("time").isNotNull(), F.col("line_no"))).alias("last_time"),
    )
    return per.withColumns(export_keys()).select(
        "file_path", "folder", "id", "session", "measurement", "piece",
        "n_lines", "n_data", "n_bad", "first_line", "last_line", "last_time",
    )


def lines_of(raw_exports: DataFrame, measurement: str) -> DataFrame:
    """Export lines of one measurement."""
    return raw_exports.where(F.col("file_path").rlike(rf"_{measurement}(_[1-9][0-9]*)?\.txt$"))


def signals(spark: SparkSession, root: str, measurement: str) -> DataFrame:
    """Recordings of one measurement; lines of other exports are left out before any work on them."""
    raw = lines_of(read_table(spark, root, "raw_exports"), measurement)
    return unify_recordings(raw).where(F.col("measurement") == measurement).drop("measurement")


# ------------------------------------------------------------------ queries


def unify_recordings_query(spark: SparkSession, root: str) -> DataFrame:
    return unify_recordings(read_table(spark, root, "raw_exports"))


def export_bad_lines_query(spark: SparkSession, root: str) -> DataFrame:
    return export_bad_lines(read_table(spark, root, "raw_exports"))


def export_file_inventory_query(spark: SparkSession, root: str) -> DataFrame:
    return export_file_inventory(read_table(spark, root, "raw_exports"))


def recording_quality(sig: DataFrame, rate_hz: float = 256.0, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per recording: samples, missing fields, irregular sample times and flat lines.

    A step is the time difference between successive samples with times,
    whatever lies between them.
    ``n_repeated_times`` counts steps that do not advance (seams of stitched
    pieces repeat a time), ``n_time_gaps`` steps longer than 1.5 sample
    periods.  ``longest_flat_run`` is the longest run of consecutive samples
    with the same non-null value, a sign of a detached or saturated sensor.
    """
    s = sig.withColumn("_blk", block_of("idx", block_rows))
    s = previous_values(s, {"value": "_pv"}, RECORDING, ["idx"], "_blk")
    timed = sig.where(F.col("time").isNotNull()).withColumn("_blk", block_of("idx", block_rows))
    timed = previous_values(timed, {"time": "_pt"}, RECORDING, ["idx"], "_blk")
    step = F.col("time") - F.col("_pt")
    steps = timed.groupBy(*RECORDING).agg(
        F.sum(F.when(step <= 0, 1).otherwise(0)).cast("long").alias("n_repeated_times"),
        F.sum(F.when(step > 1.5 / rate_hz, 1).otherwise(0)).cast("long").alias("n_time_gaps"),
    )
    new_run = F.col("value").isNull() | F.col("_pv").isNull() | (F.col("value") != F.col("_pv"))
    s = running_sums(s, RECORDING, ["idx"], "_blk", {"_run": F.when(new_run, 1).otherwise(0)})
    runs = s.where(F.col("value").isNotNull()).groupBy(*RECORDING, "_run").agg(F.count(F.lit(1)).alias("_len"))
    longest = runs.groupBy(*RECORDING).agg(F.max("_len").alias("longest_flat_run"))
    per = s.groupBy(*RECORDING).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum(F.when(F.col("time").isNull(), 1).otherwise(0)).cast("long").alias("n_missing_time"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("n_missing_value"),
        F.max("time").alias("last_time"),
    )
    return per.join(longest, RECORDING, "left").join(steps, RECORDING, "left").select(
        *RECORDING,
        "n_samples",
        "n_missing_time",
        "n_missing_value",
        F.coalesce("n_repeated_times", F.lit(0)).alias("n_repeated_times"),
        F.coalesce("n_time_gaps", F.lit(0)).alias("n_time_gaps"),
        F.coalesce(F.col("longest_flat_run"), F.lit(0)).cast("long").alias("longest_flat_run"),
        "last_time",
    )


def recording_quality_query(spark: SparkSession, root: str) -> DataFrame:
    return recording_quality(unify_recordings(read_table(spark, root, "raw_exports")))
