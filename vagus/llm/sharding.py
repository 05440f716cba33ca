"""Cutting a corpus into shards of nearly equal size without separating equal texts."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vagus.llm.blocks import checkpointed

FIRST_DIGITS = 3
MORE_DIGITS = 2
ROWS_PER_SLOT_RANGE = 10_000


def fill(borders: list[int], whole: list[bool], shards: int, capacity: int, hopeful: bool) -> list[int] | None:
    """Where greedy shards of at most ``capacity`` end, or None if ``shards`` of them don't suffice.

    Segment i lies between borders i and i + 1.  Shards end at borders; a
    ``hopeful`` run may also end inside a segment that is not ``whole``.
    """
    ends, at = [], 0
    for _ in range(shards):
        reach = at + capacity
        last = bisect_right(borders, reach) - 1
        if last == len(borders) - 1:
            return ends
        at = reach if hopeful and not whole[last] else borders[last]
        ends.append(at)
    return None


def smallest_capacity(borders: list[int], whole: list[bool], shards: int, hopeful: bool) -> int:
    """The smallest capacity with which ``fill`` succeeds, by binary search."""
    low, high = 0, borders[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(borders, whole, shards, middle, hopeful) is None:
            low = middle + 1
        else:
            high = middle
    return low


def cut_points(groups: DataFrame, shards: int) -> list[str]:
    """The keys at which contiguous shards begin so that the largest shard is as small as possible.

    ``groups`` has a hexadecimal ``key`` and a ``size`` per row; rows with equal
    keys stay together.  The search first sees sums over keys that share their
    first digits.  It looks again, with more digits, only at those sums in which a
    cut may fall, until every such sum is a single key.  So it finds the exact
    optimum, and the driver never holds more than some thousand sums.
    """

    def sums(digits: int, within: list[str] | None) -> list[tuple[str, int, bool]]:
        rows = groups if within is None else groups.where(F.left("key", F.lit(len(within[0]))).isin(within))
        found = rows.groupBy(F.left("key", F.lit(digits)).alias("start")).agg(
            F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("whole")
        )
        return [(r.start, r.size, r.whole) for r in found.collect()]

    digits = FIRST_DIGITS
    segments = sorted(sums(digits, None))
    while segments:
        borders = [0, *accumulate(size for _, size, _ in segments)]
        whole = [w for _, _, w in segments]
        low = smallest_capacity(borders, whole, shards, True)
        high = smallest_capacity(borders, whole, shards, False)
        early, late = fill(borders, whole, shards, low, False), fill(borders, whole, shards, high, True)
        unsure: set[int] = set()
        start, stop = 0, 0
        for k in range(shards - 1):
            first = bisect_right(borders, start + low) - 1
            last = bisect_right(borders, stop + high) - 1
            unsure.update(i for i in range(first, min(last + 1, len(segments))) if not whole[i])
            start = early[k] if early and k < len(early) else borders[min(first, len(segments))]
            stop = late[k] if late and k < len(late) else borders[-1]
        if not unsure:
            ends = fill(borders, whole, shards, high, False)
            return [segments[borders.index(end)][0] for end in ends]
        digits += MORE_DIGITS
        opened: dict[int, list[str]] = {}
        for i in unsure:
            opened.setdefault(len(segments[i][0]), []).append(segments[i][0])
        finer = [s for length, starts in opened.items() for s in sums(length + MORE_DIGITS, starts)]
        segments = sorted([s for i, s in enumerate(segments) if i not in unsure] + finer)
    return []


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document to a shard; documents with equal texts share one.

    Equal texts are groups that can't be cut.  The groups are ordered by a digest
    of their text and cut into contiguous shards whose largest has the smallest
    possible size in bytes (UTF-8 bytes of the text plus one for each document).
    A group larger than an even share makes the shards uneven.  Null texts are
    one group.  Returns ``doc_id``, ``size``, ``text_crc32`` (null for a null
    text), ``law``, ``shard``, ``slot`` (a gapless number within the shard) and
    ``grown_shard``, which this law leaves null.
    """
    text = F.col("text")
    rows = checkpointed(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.coalesce(F.md5(text), F.lit("0" * 32)).alias("key"),
        )
    )
    cuts = cut_points(rows, shards)
    shard = sum((F.when(F.col("key") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    ranges = max(1, rows.count() // (shards * ROWS_PER_SLOT_RANGE))
    placed = rows.withColumn("shard", shard).withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "range")
        .count()
        .select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "key"))
    return (
        placed.withColumn("within", within)
        .join(offsets, ["shard", "range"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            F.col("shard").cast("int").alias("shard"),
            (F.col("offset") + F.col("within") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def shard_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal size."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
