"""Natural cubic splines through series of any length.

A knot hardly matters a few dozen knots away: its influence at least halves with
each knot.  So a series is cut into blocks of knots, and each block is solved
with a margin of its neighbours on both sides, beyond which nothing shows in
double precision.  No task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vagus.functions.spectra import SPLINE_ROUNDS, spline_bends
from vagus.operators.series import position_index, with_halo

BLOCK_KNOTS = 1024


def spline_pieces(
    knots: DataFrame, keys: Sequence[str], x: str, y: str, block: str, block_knots: int = BLOCK_KNOTS
) -> DataFrame:
    """The natural cubic spline through each series of ``knots``, as the pieces between neighbours.

    ``x`` orders a series, and ``block`` does not fall along it.  Returns ``keys``
    and ``piece`` for every knot: its place ``x0``, value ``y0`` and second
    derivative ``bend0``, and ``x1``, ``y1``, ``bend1`` of the next one, which are
    null for the last.
    """

    @pandas_udf("array<double>")
    def bends(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return spline_bends(xs, ys)

    keys = list(keys)
    points = knots.select(*keys, block, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    placed = with_halo(position_index(points, keys, ["_x"], block, out="_k").drop(block), "_k", SPLINE_ROUNDS, SPLINE_ROUNDS, block_knots)
    blocks = placed.groupBy(*keys, "_blk").agg(F.array_sort(F.collect_list(F.struct("_k", "_x", "_y", "_own"))).alias("_p"))
    solved = blocks.withColumn("_bend", bends(F.col("_p._x"), F.col("_p._y")))
    each = solved.select(*keys, "_p", "_bend", F.posexplode("_p").alias("_i", "_knot")).where("_knot._own")
    following = F.get("_p", F.col("_i") + 1)
    return each.select(
        *keys,
        F.struct(
            F.col("_knot._x").alias("x0"),
            F.col("_knot._y").alias("y0"),
            F.get("_bend", F.col("_i")).alias("bend0"),
            following["_x"].alias("x1"),
            following["_y"].alias("y1"),
            F.get("_bend", F.col("_i") + 1).alias("bend1"),
        ).alias("piece"),
    )


def spline_value(piece: str, at: Column) -> Column:
    """The value of a ``piece`` at a place between its two knots; beyond the last knot, the value there."""
    x0, y0, bend0, x1, y1, bend1 = (F.col(f"{piece}.{c}") for c in ("x0", "y0", "bend0", "x1", "y1", "bend1"))
    width = x1 - x0
    left, right = (x1 - at) / width, (at - x0) / width
    curve = ((left * left * left - left) * bend0 + (right * right * right - right) * bend1) * width * width / 6
    return F.when(x1.isNull(), y0).otherwise(left * y0 + right * y1 + curve)
