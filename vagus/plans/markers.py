"""The clean marker table, from the two marker sheets and the clock lengths.

Markers are hand-coded instants (``h:mm:ss``) in each participant's session.
The puzzle sheet was coded against a sound file whose clock runs at a
different speed from the recording device, so its times are rescaled by the
ratio of device length to sound-file length before rounding to whole
seconds.  Markers are numbered within (id, session) before unnamed rows are
dropped, so ordinals keep the gaps of the sheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagus.functions import parse_hms, parse_mmss, strip_ws
from vagus.operators.series import block_of, position_index
from vagus.session import materialize
from vagus.sources.tables import read_table

AAP_SHEET = "aap"
PUZZLE_SHEET = "puzzle"

# Sort key for markers without a parsable time: after every real time.
_LAST = 1.0e18


def clock_factor_rows(clock_lengths: DataFrame) -> DataFrame:
    """Usable clock-length rows: both lengths parse and the sound length is positive.

    One row per distinct (id, biograph_s, sound_s), with
    ``factor = biograph_s / sound_s``.
    """
    c = clock_lengths.select(
        "id",
        parse_mmss("biograph_length").alias("biograph_s"),
        parse_mmss("sound_file_length").alias("sound_s"),
    )
    c = c.where(F.col("id").isNotNull() & F.col("biograph_s").isNotNull() & (F.col("sound_s") > 0))
    c = c.dropDuplicates(["id", "biograph_s", "sound_s"])
    return c.withColumn("factor", F.col("biograph_s") / F.col("sound_s"))


def clock_factor_per_id(clock_lengths: DataFrame) -> DataFrame:
    """One factor per id.  Ids with differing usable rows take the smallest."""
    return clock_factor_rows(clock_lengths).groupBy("id").agg(F.min("factor").alias("factor"))


def clean_markers(
    marker_sheets: DataFrame,
    clock_lengths: DataFrame,
    excluded: Sequence[str] = (),
    correct_sheets: Sequence[str] = (PUZZLE_SHEET,),
    time_sorted_sheets: Sequence[str] = (AAP_SHEET,),
    sheet_order: Sequence[str] = (AAP_SHEET, PUZZLE_SHEET),
) -> DataFrame:
    """The clean marker table: id, session, time, marker_name, marker.

    * Rows without an id are dropped; sessions are upper-cased.
    * ``time`` is seconds since recording start, rescaled for
      ``correct_sheets`` by the id's clock factor (1 when unknown) and
      rounded half to even.
    * ``marker`` numbers rows from 1 within (id, session), counting unnamed
      rows: ``time_sorted_sheets`` by parsed time (missing last) then row
      order, other sheets by row order.
    * Unnamed rows and ``excluded`` ids are then dropped; labels are trimmed.
    """
    m = marker_sheets.where(F.col("id").isNotNull()).select(
        "sheet", "row_idx", "id", F.upper("session").alias("session"), parse_hms("time").alias("_t"), "marker"
    )
    factors = clock_factor_per_id(clock_lengths)
    m = m.join(factors, ["id"], "left")
    corrected = F.col("sheet").isin(list(correct_sheets))
    factor = F.when(corrected, F.coalesce(F.col("factor"), F.lit(1.0))).otherwise(F.lit(1.0))
    m = m.withColumn("time", F.bround(F.col("_t") * factor, 0).try_cast("int"))
    sheet_rank = F.lit(len(sheet_order))
    for i, name in reversed(list(enumerate(sheet_order))):
        sheet_rank = F.when(F.col("sheet") == name, F.lit(i)).otherwise(sheet_rank)
    by_time = F.col("sheet").isin(list(time_sorted_sheets))
    m = m.withColumns(
        {
            "_sr": sheet_rank,
            "_tk": F.when(by_time, F.coalesce(F.col("_t"), F.lit(_LAST))).otherwise(F.lit(0.0)),
        }
    )
    m = m.withColumn(
        "_sb", F.when(by_time, block_of(F.col("_tk"), 1 << 20)).otherwise(block_of(F.col("row_idx"), 1 << 16))
    )
    m = position_index(m, ["id", "session"], ["_sr", "_tk", "row_idx"], ["_sr", "_sb"], out="_pos")
    m = m.where(F.col("marker").isNotNull())
    if excluded:
        m = m.where(~F.col("id").isin(list(excluded)))
    out = m.select(
        "id",
        "session",
        "time",
        strip_ws("marker").alias("marker_name"),
        (F.col("_pos") + 1).cast("int").alias("marker"),
    )
    return materialize(out, "markers")


def puzzle_clock_factors(clock_lengths: DataFrame) -> DataFrame:
    """Clock-correction factor per participant: id, biograph_s, sound_s, factor."""
    return clock_factor_rows(clock_lengths).select("id", "biograph_s", "sound_s", "factor")


# ------------------------------------------------------------------ queries


def clean_markers_query(spark: SparkSession, root: str) -> DataFrame:
    return clean_markers(read_table(spark, root, "marker_sheets"), read_table(spark, root, "clock_lengths"))


def puzzle_clock_factors_query(spark: SparkSession, root: str) -> DataFrame:
    return puzzle_clock_factors(read_table(spark, root, "clock_lengths"))
