"""Comparing rows that share a key, in blocks of bounded size."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` read back from the shared checkpoint folder, so that a lost executor costs a re-read.

    The folder is the one in ``spark.checkpoint.dir``.  Only a local session may
    go without the setting; it then gets a temporary folder.  Shuffle files that
    led to the checkpoint are removed, as nothing reads them again.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="vagus-"))
    clean = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(clean, "false")
    spark.conf.set(clean, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(clean, before)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts go to Python functions some megabytes at a time, however long they are.

    This is a setting of the session; one that the session already has is left as it is.
    """
    most = "spark.sql.execution.arrow.maxBytesPerBatch"
    if docs.sparkSession.conf.get(most, None) is None:
        docs.sparkSession.conf.set(most, "8MB")
    return docs


def split_join(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined to ``groups``, an aggregate with one row for each value of the long columns ``keys``.

    An aggregate already lies partitioned by its keys, and Spark then joins it in
    place, with all rows of a frequent key in one task.  Keys with inverted bits
    make it shuffle both sides for the join, which lets it split such a key.
    """
    inverted = groups.select(
        *[F.bitwise_not(k).alias(f"_not_{k}") for k in keys], *[c for c in groups.columns if c not in keys]
    )
    same = [F.bitwise_not(k) == F.col(f"_not_{k}") for k in keys]
    return rows.join(inverted, same).drop(*[f"_not_{k}" for k in keys])


def in_blocks(rows: DataFrame, keys: list[str], spread: str, limit: int) -> DataFrame:
    """Deal rows out so that any two rows with equal keys meet in exactly one block.

    A key with up to ``limit`` rows is one block.  A larger key is cut into
    parts by a hash of column ``spread``, and each pair of parts is a block of
    its own, so no task holds more than about two parts at once and no pair is
    lost.  Adds ``low`` and ``high`` (the block's parts) and ``part`` (the row's
    own part).  Blocks lie whole and in one piece within a partition; a block
    with ``low`` < ``high`` is there for pairs across its two parts only.
    """
    large = (
        rows.groupBy(*keys)
        .count()
        .where(F.col("count") > limit)
        .select(*keys, F.ceil(F.col("count") / limit).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    dealt = (
        rows.join(large, keys, "left")
        .withColumn("part", F.pmod(F.xxhash64(spread), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("parts", "other")
    )
    block = [*keys, "low", "high"]
    return dealt.repartition(*block).sortWithinPartitions(*block)


def whole_blocks(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup the frames of a partition made by ``in_blocks`` so that no block is cut in two."""
    block = [*keys, "low", "high"]
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        last = frame[block].iloc[-1]
        open_rows = (frame[block] == last).to_numpy().all(axis=1)
        start = len(frame) - int(np.argmin(open_rows[::-1])) if not open_rows.all() else 0
        if start:
            yield pd.concat([*rest, frame.iloc[:start]], ignore_index=True)
            rest = [frame.iloc[start:]]
        elif rest and not (rest[-1][block].iloc[-1] == last).all():
            yield pd.concat(rest, ignore_index=True)
            rest = [frame]
        else:
            rest.append(frame)
    if rest:
        yield pd.concat(rest, ignore_index=True)


def block_starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Row numbers at which the blocks of a frame from ``whole_blocks`` begin."""
    new = np.zeros(len(frame), bool)
    new[:1] = True
    for name in [*keys, "low", "high"]:
        values = frame[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def spanning_links(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """At most ``size`` - 1 links that connect what the given links between 0 .. size - 1 connect."""
    root = np.arange(size)
    for left, right in links:
        while True:
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right = left[apart], right[apart]
            low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    joined = np.flatnonzero(root != np.arange(size))
    return joined, root[joined]


def components(links: DataFrame) -> DataFrame:
    """The connected components of an undirected graph given as long columns ``a`` and ``b``.

    Returns ``node`` and ``root`` (the smallest node of its component) for every
    node that has a link to another one.  Alternates two steps that hang nodes
    below ever smaller neighbours until the graph is a set of stars; the number
    of rounds grows with the logarithm of the longest path.
    """
    tree = checkpointed(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = tree.union(tree.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = split_join(both, least, ["a"]).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        tree = checkpointed(
            split_join(hung, least, ["a"])
            .where("b != least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least)
            .distinct()
        )
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
