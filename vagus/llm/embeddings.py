"""Near-duplicate vectors by binary codes with error bounds.

A vector is rotated at random and only its signs are kept, together with how well
they represent it.  From the signs of one vector and another vector the cosine of
both can be estimated without bias, and the error has a firm bound.  Only pairs
that may reach the threshold by this bound are computed exactly.  Signs of further
rotations, taken in bands, decide which vectors are compared at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from vagus.llm.blocks import block_starts, checkpointed, components, in_blocks, spanning_links, whole_blocks

BLOCK_ROWS = 2048
ROWS_AT_ONCE = 256
MISSED = 1e-5
COPY_COST = 512  # comparisons that take as long as moving one more copy of a vector


def rotation(size: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation of vectors with ``size`` components."""
    matrix = np.random.default_rng([size, number]).standard_normal((size, size))
    return np.linalg.qr(matrix)[0]


def band_plan(threshold: float, crowd: int) -> tuple[int, int]:
    """Bits per band and number of bands for groups of up to ``crowd`` vectors.

    Longer bands leave fewer vectors to compare, but more of them are needed, and
    each takes a copy of every vector.  The plan with the least work is taken.  With
    it, a pair at the threshold shares no band with a probability below MISSED;
    closer pairs are missed more rarely still.  Small groups need no bits: one band
    holds them whole, and nothing is missed.
    """
    agree = 1 - math.acos(threshold) / math.pi

    def count(bits: int) -> int:
        return math.ceil(math.log(MISSED) / math.log1p(-(agree**bits))) if bits else 1

    bits = min(range(31), key=lambda b: count(b) * (COPY_COST + crowd / 2**b))
    return bits, count(bits)


def bands(vectors: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The signs after random rotations, ``bits`` at a time, as ``count`` integers for each vector."""
    size = vectors.shape[1]
    if not bits:
        return np.zeros((len(vectors), count), np.int64)
    turns = -(-bits * count // size)
    signs = np.hstack([vectors @ rotation(size, 1 + t) > 0 for t in range(turns)])[:, : bits * count]
    return signs.reshape(len(vectors), count, bits) @ (1 << np.arange(bits))


def close_pairs(unit: np.ndarray, across: np.ndarray | None, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with a cosine of at least ``threshold``; between two parts only, if ``across`` names them."""
    size = unit.shape[1]
    turned = unit @ rotation(size, 0)
    code = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    fit = (code * turned).sum(1)
    error = math.sqrt(1 - threshold**2) * np.sqrt(np.maximum(0, 1 - fit**2)) / fit
    for start in range(0, len(unit), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        estimate = code[rows] @ turned.T / fit[rows, None]
        left, right = np.nonzero(estimate >= (threshold - error[rows] - 1e-9)[:, None])
        left += start
        keep = left < right
        if across is not None:
            keep &= across[left] != across[right]
        left, right = left[keep], right[keep]
        exact = np.concatenate([np.zeros(0), *(
            (unit[left[i : i + 65536]] * unit[right[i : i + 65536]]).sum(1) for i in range(0, len(left), 65536)
        )])
        yield left[exact >= threshold], right[exact >= threshold]


def vector_groups(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Groups of vectors that are linked by a cosine of ``threshold`` or more within a label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns a row for each:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own).
    Vectors without a label, and those that are null, empty, zero or hold null or
    non-finite components, link with nothing; neither do vectors of different
    length.  Equal vectors are compared once and counted as often as they occur, so
    a repeated row links with its copies.  A vector without an id is linked like any
    other, but its id comes last; ``component_id`` is null if no member has one.
    """
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    good = vectors.where(usable).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = checkpointed(
        good.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("least"), F.count("*").alias("times"))
        .withColumns({"size": F.size("embedding"), "node": F.monotonically_increasing_id()})
    )
    crowd = distinct.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    bits, count = band_plan(threshold, crowd)

    @pandas_udf("array<int>")
    def banded(values: pd.Series) -> pd.Series:
        out: list[np.ndarray | None] = [None] * len(values)
        lengths = values.map(len)
        for size in lengths.unique():
            rows = np.flatnonzero(lengths == size)
            found = bands(np.stack(values.iloc[rows].tolist()), bits, count).astype(np.int32)
            for row, line in zip(rows, found):
                out[row] = line
        return pd.Series(out, dtype=object)

    keys = ["label", "size", "band", "value"]
    signed = checkpointed(distinct.drop("least").withColumn("bands", banded("embedding")))
    spread = signed.select("*", F.posexplode("bands").alias("band", "value"))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_blocks(frames, keys):
            starts = np.append(block_starts(frame, keys), len(frame))
            for begin, end in zip(starts[:-1], starts[1:]):
                if end - begin > 1:
                    yield compare(frame.iloc[begin:end])

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        node, times = block["node"].to_numpy(), block["times"].to_numpy()
        unit = np.stack(block["embedding"].tolist())
        unit = unit / np.abs(unit).max(1, keepdims=True)
        unit /= np.sqrt((unit**2).sum(1, keepdims=True))
        before = np.stack(block["bands"].tolist())[:, : block["band"].iloc[0]]
        across = block["part"].to_numpy() if block["low"].iloc[0] < block["high"].iloc[0] else None
        linked = np.zeros(len(block), np.int64)

        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for left, right in close_pairs(unit, across, threshold):
                met = np.zeros(len(left), bool)
                for column in before.T:  # such a pair is counted where it met first
                    met |= column[left] == column[right]
                left, right = left[~met], right[~met]
                np.add.at(linked, left, times[right])
                np.add.at(linked, right, times[left])
                yield left, right

        a, b = spanning_links(len(block), found())
        some = np.flatnonzero(linked)
        return pd.DataFrame({
            "a": np.append(node[a], node[some]),
            "b": np.append(node[b], node[some]),
            "n": np.append(np.zeros(len(a), np.int64), linked[some]),
        })

    links = checkpointed(in_blocks(spread, keys, "node", BLOCK_ROWS).mapInPandas(link, "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    rooted = distinct.join(components(links.select("a", "b")), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = (
        rooted.join(counts, "node", "left")
        .join(smallest, "root")
        .select("label", "embedding", (F.coalesce("linked", F.lit(0)) + F.col("times") - 1).alias("n_links"), "component_id")
    )
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        good.join(groups, ["label", "embedding"])
        .select("vec_id", "n_links", "component_id")
        .union(alone)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def vector_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label."""
    return vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
