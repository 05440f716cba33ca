"""Ordered-series operators that never hold a whole series in one task.

A recording is an ordered series: its rows carry keys (participant, session,
channel) and an order.  A Spark window partitioned by the keys alone puts a
whole recording into one task, and a single recording can hold a large share
of all rows.  The operators here therefore work block by block.  A *block*
is one or more columns that are a non-decreasing function of the order
(for example ``line_no div 262144``).  Each operator

1. computes a small summary per (keys, block) with an aggregate,
2. carries the summaries across the blocks of a series with a window over
   the summary table (one row per block, so it stays small), and
3. joins the carried value back and finishes inside each (keys, block)
   partition.

The results equal those of the plain window over the whole series.  Callers
add the block columns once and reuse them, so consecutive operators share
one hash partitioning on (keys, block).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block.  Large enough that the per-block summary tables stay a
# small fraction of the data, small enough that one block sorts in memory.
DEFAULT_BLOCK_ROWS = 1 << 18

_BEFORE = Window.unboundedPreceding
_AFTER = Window.unboundedFollowing


def block_of(order: Column | str, rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """Block number of an integer order column: ``order div rows``."""
    c = F.col(order) if isinstance(order, str) else order
    return F.floor(c / F.lit(rows)).cast("long")


def tasks_for(rows: int) -> int:
    """How many tasks to deal ``rows`` rows to by block, so that a task's share doesn't grow with the input.

    At least two, as Spark drops the keys when it deals rows to a single task.
    """
    return max(2, 1 + 2 * rows // DEFAULT_BLOCK_ROWS)


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def attach(df: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join per-block summaries back to rows, matching null keys too.

    Null keys form their own group in aggregates and windows, so the join
    back must treat two nulls as equal.
    """
    on = list(on)
    renamed = summary.select(
        *[F.col(c).alias(f"_on_{c}") for c in on], *[F.col(c) for c in summary.columns if c not in on]
    )
    cond = [df[c].eqNullSafe(renamed[f"_on_{c}"]) for c in on]
    return df.join(renamed, cond, "left").drop(*[f"_on_{c}" for c in on])


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Sequence[str] | str,
    sums: Mapping[str, Column],
    count_as: str | None = None,
) -> DataFrame:
    """Inclusive running sums of expressions along each series.

    ``sums`` maps output names to numeric expressions; nulls count as zero.
    ``count_as`` adds a running row count (1 for the first row), which makes
    this the distributed form of ``row_number``.  The order must be unique
    within the keys for the result to be deterministic.
    """
    keys, order, block = list(keys), _names(order), _names(block)
    parts = {f"_s_{name}": F.coalesce(expr.cast("double"), F.lit(0.0)) for name, expr in sums.items()}
    if count_as is not None:
        parts[f"_s_{count_as}"] = F.lit(1).cast("long")
    staged = df.withColumns(parts)
    totals = staged.groupBy(*keys, *block).agg(*[F.sum(c).alias(c) for c in parts])
    carried_w = Window.partitionBy(*keys).orderBy(*block).rowsBetween(_BEFORE, -1)
    offsets = totals.select(
        *keys,
        *block,
        *[F.coalesce(F.sum(c).over(carried_w), F.lit(0).cast(totals.schema[c].dataType)).alias(f"_o{c}") for c in parts],
    )
    inner_w = Window.partitionBy(*keys, *block).orderBy(*order).rowsBetween(_BEFORE, 0)
    joined = attach(staged, offsets, [*keys, *block])
    out = joined.withColumns({c[3:]: F.sum(c).over(inner_w) + F.col(f"_o{c}") for c in parts})
    return out.drop(*parts, *[f"_o{c}" for c in parts])


def position_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Sequence[str] | str,
    out: str = "idx",
) -> DataFrame:
    """Zero-based position of each row within its series."""
    tmp = f"_{out}_n"
    res = running_sums(df, keys, order, block, {}, count_as=tmp)
    return res.withColumn(out, (F.col(tmp) - 1).cast("long")).drop(tmp)


def fill_down(
    df: DataFrame,
    cols: Sequence[str] | str,
    keys: Sequence[str],
    order: Sequence[str],
    block: Sequence[str] | str,
) -> DataFrame:
    """Carry the last non-null value of each column forward along the series.

    Each column is filled on its own; pack columns that belong together into
    one struct column first.
    """
    cols, keys, order, block = _names(cols), list(keys), _names(order), _names(block)
    ordering = _order_struct(order)
    summary = df.groupBy(*keys, *block).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(f"_b_{c}") for c in cols]
    )
    carried_w = Window.partitionBy(*keys).orderBy(*block).rowsBetween(_BEFORE, -1)
    carried = summary.select(
        *keys, *block, *[F.last(f"_b_{c}", ignorenulls=True).over(carried_w).alias(f"_c_{c}") for c in cols]
    )
    inner_w = Window.partitionBy(*keys, *block).orderBy(*order).rowsBetween(_BEFORE, 0)
    joined = attach(df, carried, [*keys, *block])
    out = joined.withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(inner_w), F.col(f"_c_{c}")) for c in cols}
    )
    return out.drop(*[f"_c_{c}" for c in cols])


def previous_values(
    df: DataFrame,
    cols: Mapping[str, str],
    keys: Sequence[str],
    order: Sequence[str],
    block: Sequence[str] | str,
) -> DataFrame:
    """The value of each column on the previous row of the series (``lag``).

    ``cols`` maps source columns to output names.  The first row of a series
    gets null.
    """
    keys, order, block = list(keys), _names(order), _names(block)
    ordering = _order_struct(order)
    summary = df.groupBy(*keys, *block).agg(
        *[F.max_by(F.col(src), ordering).alias(f"_b_{src}") for src in cols]
    )
    prev_w = Window.partitionBy(*keys).orderBy(*block)
    carried = summary.select(
        *keys, *block, *[F.lag(f"_b_{src}").over(prev_w).alias(f"_p_{src}") for src in cols]
    )
    inner_w = Window.partitionBy(*keys, *block).orderBy(*order)
    joined = attach(df, carried, [*keys, *block]).withColumn("_first", F.row_number().over(inner_w) == 1)
    out = joined.withColumns(
        {dst: F.when(F.col("_first"), F.col(f"_p_{src}")).otherwise(F.lag(src).over(inner_w)) for src, dst in cols.items()}
    )
    return out.drop("_first", *[f"_p_{src}" for src in cols])


def with_halo(df: DataFrame, idx: str, before: int, after: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows dealt to blocks of ``block_rows`` positions, each with the rows around it.

    A row is copied to every block with a position that it precedes by up to
    ``before`` rows or follows by up to ``after``, so frames of that reach are
    whole for the block's own rows.  ``idx`` must have no gaps.  Adds ``_blk``
    and ``_own``, which is false for copies.
    """
    first = F.greatest(F.floor((F.col(idx) - F.lit(after)) / F.lit(block_rows)), F.lit(0))
    last = F.floor((F.col(idx) + F.lit(before)) / F.lit(block_rows))
    return df.withColumn("_blk", F.explode(F.sequence(first, last))).withColumn(
        "_own", F.col("_blk") == F.floor(F.col(idx) / F.lit(block_rows))
    )


def centered_moving_mean(
    df: DataFrame,
    col: str,
    keys: Sequence[str],
    idx: str,
    k: int,
    out: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Mean of the non-null values in a centred window of ``k`` rows.

    The window at position ``i`` covers ``i - (k - k//2 - 1)`` to
    ``i + k//2``: with even ``k`` it reaches one row further ahead than
    behind.  It shrinks at the ends of the series.  ``idx`` must be the dense
    zero-based position (0 .. n-1) within the keys.

    Cost is linear in the rows whatever ``k``: each block is extended by a
    halo of neighbouring rows, running sums and counts are taken inside the
    extended block, and the window sum is the difference of two running sums
    found with ``lead`` and ``lag``.
    """
    if k < 1:
        raise ValueError("window must hold at least one row")
    before, after = k - k // 2 - 1, k // 2
    keys = list(keys)
    staged = with_halo(df, idx, before + 1, after, block_rows)
    # Sums of differences from one value of the series: exactly 0 where it is flat.
    level = df.groupBy(*keys).agg(F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(idx))).alias("_level"))
    staged = attach(staged, level, keys).repartition(tasks_for(df.count()), *keys, "_blk")
    v = F.col(col) - F.col("_level")
    w_run = Window.partitionBy(*keys, "_blk").orderBy(idx).rowsBetween(_BEFORE, 0)
    w_all = Window.partitionBy(*keys, "_blk")
    w_ord = Window.partitionBy(*keys, "_blk").orderBy(idx)
    staged = staged.withColumns(
        {
            "_cs": F.sum(F.coalesce(v, F.lit(0.0))).over(w_run),
            "_cc": F.count(v).over(w_run),
            "_ts": F.sum(F.coalesce(v, F.lit(0.0))).over(w_all),
            "_tc": F.count(v).over(w_all),
        }
    )
    hi_s = F.coalesce(F.lead("_cs", after).over(w_ord), F.col("_ts")) if after else F.col("_cs")
    hi_c = F.coalesce(F.lead("_cc", after).over(w_ord), F.col("_tc")) if after else F.col("_cc")
    lo_s = F.coalesce(F.lag("_cs", before + 1).over(w_ord), F.lit(0.0))
    lo_c = F.coalesce(F.lag("_cc", before + 1).over(w_ord), F.lit(0))
    # Rows whose window starts before the extended block: the block is the
    # first of the series, so nothing precedes and the lower sum is zero.
    res = staged.withColumns({"_ws": hi_s - lo_s, "_wc": hi_c - lo_c})
    res = res.where(F.col("_own")).withColumn(
        out, F.when(F.col("_wc") > 0, F.col("_level") + F.col("_ws") / F.col("_wc"))
    )
    return res.drop("_level", "_blk", "_own", "_cs", "_cc", "_ts", "_tc", "_ws", "_wc")
