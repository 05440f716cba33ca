"""Statistical summaries as Spark aggregates.

All passes over rows run in Spark.  Group statistics are computed with an
aggregate and joined back instead of a window over the group, so a hot group
is handled by partial aggregation and adaptive skew-join splitting rather
than by one task.  Whole-table statistics become scalar subqueries, which
Spark evaluates once and inlines as constants.

Quantiles and ranks are exact.  They are read from a table of the distinct
values of each group with their counts and the number of smaller values; the
running counts are taken block by block, with blocks cut at approximate
quantiles of the group, so no group is sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vagus.operators.series import position_index, running_sums

# ---------------------------------------------------------------- z-scores


def global_zscore(df: DataFrame, col: str) -> Column:
    """z-score of ``col`` over the whole table's non-null values (sample sd).

    Mean and deviation are scalar subqueries.  Null when the value is null,
    fewer than two values exist or the deviation is 0.
    """
    stats = df.select(F.struct(F.avg(col).alias("m"), F.stddev_samp(col).alias("s")).alias("st")).scalar()
    mean, sd = stats.getField("m"), stats.getField("s")
    return F.when(sd > 0, (F.col(col) - mean) / sd)


def drop_outliers(df: DataFrame, col: str, z: float = 3.0, side: str = "both") -> DataFrame:
    """Keep rows whose global z-score of ``col`` is within ``z``.

    ``side='both'`` keeps ``|z| < z``; ``side='upper'`` keeps ``z < z``.
    Rows with a null z-score are dropped.
    """
    score = global_zscore(df, col)
    keep = F.abs(score) < z if side == "both" else score < z
    return df.where(keep)


def group_zscore(df: DataFrame, col: str, keys: Sequence[str], out: str) -> DataFrame:
    """Add the z-score of ``col`` within ``keys`` (sample sd, nulls ignored).

    Null for null values, groups with fewer than two values and zero
    deviation.
    """
    keys = list(keys)
    st = df.groupBy(*keys).agg(F.avg(col).alias("_zm"), F.stddev_samp(col).alias("_zs"))
    res = df.join(st, keys, "left")
    res = res.withColumn(out, F.when(F.col("_zs") > 0, (F.col(col) - F.col("_zm")) / F.col("_zs")))
    return res.drop("_zm", "_zs")


# ------------------------------------------------------------- mean and SE


def mean_se(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    mean_as: str = "mean",
    se_as: str = "se",
    skip_nulls: bool = False,
) -> DataFrame:
    """Row count, mean and standard error (sample sd / sqrt(n)) per group.

    ``n`` counts all rows of the group.  Without ``skip_nulls`` a null value
    makes the mean and SE null, as R's ``mean`` does; SE is null for one-row
    groups.
    """
    v = F.col(col)
    nulls = F.sum(F.when(v.isNull(), 1).otherwise(0))
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("_m"),
        F.stddev_samp(v).alias("_s"),
        nulls.alias("_nn"),
        F.count(v).alias("_nv"),
    )
    ok = F.lit(True) if skip_nulls else F.col("_nn") == 0
    size = F.col("_nv") if skip_nulls else F.col("n")
    return agg.select(
        *keys,
        "n",
        F.when(ok, F.col("_m")).alias(mean_as),
        F.when(ok & (size > 1), F.col("_s") / F.sqrt(size.cast("double"))).alias(se_as),
    )


# ------------------------------------------------- exact ranks and quantiles


def value_ranks(df: DataFrame, keys: Sequence[str], col: str, n_blocks: int = 128) -> DataFrame:
    """Distinct non-null values per group with ``cnt``, ``below`` and ``n``.

    ``below`` is the number of the group's values strictly smaller than the
    value and ``n`` the group's count of non-null values.  With no keys the
    whole table is one group.
    """
    keys = list(keys)
    gkeys = keys or ["_all"]
    v = df.where(F.col(col).isNotNull()).select(*[F.col(k) for k in keys], F.col(col).alias("_v"))
    if not keys:
        v = v.withColumn("_all", F.lit(0))
    counts = v.groupBy(*gkeys, "_v").agg(F.count(F.lit(1)).alias("cnt"))
    probs = [i / n_blocks for i in range(1, n_blocks)]
    cuts = v.groupBy(*gkeys).agg(
        F.percentile_approx("_v", probs, 10000).alias("_cuts"), F.count(F.lit(1)).alias("n")
    )
    staged = counts.join(cuts, gkeys, "left")
    staged = staged.withColumn("_vblk", F.size(F.filter("_cuts", lambda b: b < F.col("_v")))).drop("_cuts")
    ranked = running_sums(staged, gkeys, ["_v"], "_vblk", {"_cum": F.col("cnt")})
    return ranked.select(
        *keys, F.col("_v").alias(col), "cnt", (F.col("_cum") - F.col("cnt")).cast("long").alias("below"), "n"
    )


def average_ranks(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Add the rank of ``col`` within ``keys``, ties averaged (1-based)."""
    keys = list(keys)
    r = value_ranks(df, keys, col).select(*keys, col, (F.col("below") + (F.col("cnt") + 1) / 2.0).alias(out))
    return df.join(r, [*keys, col], "left")


def _covers(k: Column) -> Column:
    return (F.col("below") <= k) & (k < F.col("below") + F.col("cnt"))


def quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, linearly interpolated at position (n-1)p.

    ``probs`` maps output names to probabilities.  Returns one row per group
    with ``n`` and one column per probability.
    """
    keys = list(keys)
    r = value_ranks(df, keys, col)
    aggs = []
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(p)
        k0 = F.floor(pos)
        k1 = F.least(k0 + 1, F.col("n") - 1)
        aggs += [
            F.max(F.when(_covers(k0), F.col(col))).alias(f"_{name}_0"),
            F.max(F.when(_covers(k1), F.col(col))).alias(f"_{name}_1"),
            F.max(pos - k0).alias(f"_{name}_f"),
        ]
    g = r.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)
    return g.select(
        *keys,
        "n",
        *[
            (F.col(f"_{name}_0") + F.col(f"_{name}_f") * (F.col(f"_{name}_1") - F.col(f"_{name}_0"))).alias(name)
            for name in probs
        ],
    )


# --------------------------------------------------------------- histograms


def histogram(df: DataFrame, keys: Sequence[str], col: str, bins: int) -> DataFrame:
    """Equal-width histogram per group from the minimum to the maximum.

    Bin ``b`` (1-based) covers ``[lo, hi)``; the last bin also holds the
    maximum.  A group whose values are all equal puts them in bin 1 with
    ``lo = hi`` = that value and leaves the other bins empty.  Every bin gets
    a row.
    """
    keys = list(keys)
    v = df.where(F.col(col).isNotNull())
    if not keys:
        return histogram(v.withColumn("_all", F.lit(0)), ["_all"], col, bins).drop("_all")
    st = v.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    binned = v.join(st, keys, "left").withColumn(
        "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col(col) - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
        ),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = st.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    degenerate = F.col("_hi") == F.col("_lo")
    grid = grid.select(
        *keys,
        "bin",
        F.when(degenerate, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(degenerate, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("hi"),
    )
    res = grid.join(counts, [*keys, "bin"], "left")
    return res.select(*keys, "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


# ------------------------------------------------------------- correlations


def pair_moments(df: DataFrame, variables: Sequence[str], x_suffix: str = "") -> list[tuple[str, str, Column, Column, Column, Column]]:
    """Aggregate expressions for every unordered pair, in listed order."""
    out = []
    vs = list(variables)
    for i, a in enumerate(vs):
        for b in vs[i + 1 :]:
            ya, xb = F.col(a + x_suffix), F.col(b + x_suffix)
            out.append((a, b, F.regr_count(ya, xb), F.regr_sxx(ya, xb), F.regr_syy(ya, xb), F.regr_sxy(ya, xb)))
    return out


def correlation_pairs(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pearson r for each unordered pair over rows where both are present.

    One aggregate pass computes count and centred sums for every pair.
    ``r`` is null when n < 2 or a variance is 0.  Returns var1, var2, n, r.
    """
    pairs = pair_moments(df, variables)
    aggs = []
    for i, (_, _, n, sxx, syy, sxy) in enumerate(pairs):
        aggs += [n.alias(f"n{i}"), sxx.alias(f"sxx{i}"), syy.alias(f"syy{i}"), sxy.alias(f"sxy{i}")]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("var1"),
                F.lit(b).alias("var2"),
                F.col(f"n{i}").cast("long").alias("n"),
                F.col(f"sxx{i}").alias("sxx"),
                F.col(f"syy{i}").alias("syy"),
                F.col(f"sxy{i}").alias("sxy"),
            )
            for i, (a, b, *_) in enumerate(pairs)
        ]
    )
    long = one.select(F.inline(rows))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return long.select(
        "var1", "var2", "n", F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r")
    )


# ------------------------------------------------------------------ density


def kernel_density(df: DataFrame, variables: Sequence[str], points: int = 512) -> DataFrame:
    """Gaussian kernel density of each variable on an evenly spaced grid.

    Bandwidth ``0.9 * min(sd, iqr / 1.34) * n^(-1/5)`` (sd alone when the
    IQR is 0); the grid runs from ``min - 3 bw`` to ``max + 3 bw``.  Each value
    adds its kernel at every grid point and the sums are partially
    aggregated before the shuffle, so the work is linear in the rows.
    Variables with fewer than two
    values or zero deviation give no rows.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("v")) for v in variables])
        ).alias("_p")
    ).select("_p.variable", "_p.v").where(F.col("v").isNotNull())
    q = quantiles(long, ["variable"], "v", {"q1": 0.25, "q3": 0.75})
    st = long.groupBy("variable").agg(
        F.stddev_samp("v").alias("sd"), F.min("v").alias("vmin"), F.max("v").alias("vmax")
    )
    st = st.join(q, ["variable"]).where((F.col("n") >= 2) & (F.col("sd") > 0))
    iqr = F.col("q3") - F.col("q1")
    spread = F.when(iqr > 0, F.least(F.col("sd"), iqr / 1.34)).otherwise(F.col("sd"))
    st = st.withColumn("bw", 0.9 * spread * F.pow(F.col("n").cast("double"), -0.2))
    st = st.withColumn("lo", F.col("vmin") - 3 * F.col("bw")).withColumn("hi", F.col("vmax") + 3 * F.col("bw"))
    st = st.select("variable", "n", "bw", "lo", "hi")
    # One row per variable: a broadcast whose size is the variable list.
    contrib = long.join(F.broadcast(st), ["variable"]).withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    contrib = contrib.withColumn("x", F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    z = (F.col("x") - F.col("v")) / F.col("bw")
    kern = F.exp(-z * z / 2) / (F.col("bw") * F.lit(math.sqrt(2 * math.pi)))
    dens = contrib.groupBy("variable", "k").agg(F.sum(kern).alias("_s"), F.first("x").alias("x"), F.first("n").alias("n"))
    return dens.select("variable", F.col("k").cast("int").alias("k"), "x", (F.col("_s") / F.col("n")).alias("density"))


def row_positions(
    df: DataFrame, keys: Sequence[str], col: str, tiebreak: Sequence[str], out: str, n_blocks: int = 128
) -> DataFrame:
    """1-based position of each row within ``keys`` ordered by ``col``, then ``tiebreak``.

    Blocks are cut at approximate quantiles of ``col`` so that no group is
    ordered in a single task; rows with a null ``col`` come first.
    """
    keys = list(keys)
    probs = [i / n_blocks for i in range(1, n_blocks)]
    cuts = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(col, probs, 10000).alias("_cuts")
    )
    staged = df.join(cuts, keys, "left").withColumn(
        "_vblk",
        F.when(F.col(col).isNull(), F.lit(-1)).otherwise(F.size(F.filter("_cuts", lambda b: b < F.col(col)))),
    )
    res = position_index(staged.drop("_cuts"), keys, [col, *tiebreak], "_vblk", out="_pos")
    return res.withColumn(out, F.col("_pos") + 1).drop("_vblk", "_pos")
