"""Aligning ordered series with event markers.

A marker is a named instant (whole seconds) in a session with an ordinal.
Rows of a series take the label of the segment they fall in: the latest
marker at or before them.  Two ways are offered:

* exact: a marker labels the row whose time equals its second, and labels
  are then carried forward in row order.  A marker whose second no row hits
  is lost, as in the study's original scripts.
* as-of: each row takes the latest marker whose time is not after its own.
  Nothing is lost.  It is computed by merging markers and rows into one
  time-ordered series and carrying labels forward, not by a range join, so a
  recording with many markers never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vagus.operators.series import block_of, fill_down

MARK = "_mark"


def resolve_markers(
    markers: DataFrame,
    keys: Sequence[str] = ("id", "session"),
    time: str = "time",
    ordinal: str = "marker",
    label: str = "marker_name",
) -> DataFrame:
    """One marker per (keys, second): the highest ordinal wins.

    Returns ``keys``, ``time`` and a struct column ``_mark`` holding the
    ordinal and label.  Markers without a time are left out.
    """
    keys = list(keys)
    return (
        markers.where(F.col(time).isNotNull())
        .groupBy(*keys, time)
        .agg(F.max(F.struct(F.col(ordinal).alias("marker"), F.col(label).alias("marker_name"))).alias(MARK))
    )


def label_exact(
    df: DataFrame,
    markers: DataFrame,
    keys: Sequence[str],
    match: tuple[Column, str],
    order: Sequence[str],
    block: Sequence[str] | str,
) -> DataFrame:
    """Carry forward the markers that fall exactly on a row.

    ``match`` pairs an expression on ``df`` with the column of ``markers``
    (after :func:`resolve_markers`) it must equal, for example
    ``(F.col("idx"), "tick")``.  Adds the struct column ``_mark``; rows before
    the first match get null.
    """
    keys = list(keys)
    expr, mcol = match
    left = df.withColumn("_match", expr)
    right = markers.select(*keys, F.col(mcol).cast(left.schema["_match"].dataType).alias("_match"), MARK)
    joined = left.join(right, [*keys, "_match"], "left").drop("_match")
    return fill_down(joined, MARK, keys, order, block)


def label_asof(
    df: DataFrame,
    markers: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    time_block_rows: int = 1 << 16,
) -> DataFrame:
    """Give each row the latest marker whose time is not after the row's time.

    ``markers`` comes from :func:`resolve_markers`.  Rows with a null time get
    null.  ``order`` breaks ties among rows of the same time.  Adds ``_mark``.
    """
    keys = list(keys)
    order = list(order)
    cols = df.columns
    rows = df.withColumn("_kind", F.lit(1))
    marks = markers.select(
        *keys,
        F.col(time).cast(df.schema[time].dataType).alias(time),
        MARK,
        F.lit(0).alias("_kind"),
    )
    merged = rows.unionByName(marks, allowMissingColumns=True)
    merged = merged.withColumn("_tblk", F.coalesce(block_of(F.col(time), time_block_rows), F.lit(-1).cast("long")))
    filled = fill_down(merged, MARK, keys, [time, "_kind", *order], "_tblk")
    out = filled.where(F.col("_kind") == 1)
    out = out.withColumn(MARK, F.when(F.col(time).isNotNull(), F.col(MARK)))
    return out.select(*cols, MARK)
