"""Finding benchmark items in documents.

A window of a document that has an item's length is compared with the item:
first by SimHash fingerprints, found over blocks of equal bits, then exactly by
the shingles both have in common, each counted as often as it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vagus.llm.blocks import checkpointed

SHINGLE_WORDS = 5
RADIUS = 20
BROADCAST_ROWS = 1_000_000


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; words are letters and digits in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.coalesce(F.transform(F.array(words), _hashes)[0], F.array().cast("array<long>"))


def _hashes(words: Column) -> Column:
    count = F.size(words) - SHINGLE_WORDS + 1
    run = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), run))


def fingerprint(hashes: Column) -> Column:
    """The 64-bit SimHash of an array of hashes."""
    ones = lambda b: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
    bit = lambda code, b: code.bitwiseOR(F.when(2 * ones(b) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def fingerprint_blocks(code: Column) -> Column:
    """The 64 bits cut into RADIUS + 1 numbered blocks; codes within the radius agree in at least one."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*[
        F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << high - low) - 1)) * 64 + k
        for k, (low, high) in enumerate(zip(edges, edges[1:]))
    ])


def weighted_similarity(left: Column, right: Column) -> Column:
    """Shared shingles over all shingles, each counted as often as it occurs."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    shared = F.aggregate(F.array_distinct(right), F.lit(0), lambda n, h: n + F.least(times(left, h), times(right, h)))
    return shared / (F.size(left) + F.size(right) - shared)


def _starts(places: Column, needed: Column, size: Column) -> Column:
    """Every start of a window of ``size`` that holds at least ``needed`` of the ordered ``places``."""
    last = lambda i: F.get(places, i + needed - 1)
    run = lambda p, i: F.when(last(i) - p < size, F.sequence(F.greatest(last(i) - size + 1, F.lit(0)), p))
    return F.array_distinct(F.flatten(F.filter(F.transform(places, run), lambda r: r.isNotNull())))


def if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcasting if it is known to have few rows."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Documents that hold a passage with a similarity of ``least`` or more to a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, the best ``similarity`` and the ``start`` of
    that passage as a word number.  A passage so similar, in whatever order and
    even if the document ends within it, has at least ``least`` times as many
    shingles in common with the item as the item has.  So only windows with that
    many places where any of the item's shingles stands are built.  Items of fewer
    than five words, and rows without an id, match nothing.
    """
    wanted = checkpointed(
        items.select("item_id", shingles(F.col("text")).alias("item"))
        .where("item_id is not null and size(item) > 0")
        .dropDuplicates()
    )
    parts = wanted.select("item_id", F.size("item").alias("size"), F.posexplode("item").alias("place", "shingle"))
    found = docs.where("doc_id is not null").select("doc_id", F.posexplode(shingles(F.col("text"))).alias("at", "shingle"))
    pairs = checkpointed(
        found.join(if_small(parts), "shingle")
        .groupBy("doc_id", "item_id", "size")
        .agg(F.count_distinct("place").alias("places"), F.array_sort(F.collect_set("at")).alias("found"))
        .withColumn("needed", F.ceil(F.col("size") * least - 1e-6).cast("int"))
        .where((F.col("places") >= F.col("needed")) & (F.size("found") >= F.col("needed")))
        .select("doc_id", "item_id", _starts(F.col("found"), F.col("needed"), F.col("size")).alias("starts"))
        .where("size(starts) > 0")
    )
    texts = docs.select("doc_id", "text").join(if_small(pairs.select("doc_id").distinct()), "doc_id", "left_semi")
    hashed = texts.select("doc_id", shingles(F.col("text")).alias("hashes"))
    windows = (
        pairs.join(wanted, "item_id")
        .join(hashed, "doc_id")
        .select("doc_id", "item_id", "item", "hashes", F.explode("starts").alias("start"))
        .select("doc_id", "item_id", "start", F.slice("hashes", F.col("start") + 1, F.size("item")).alias("window"))
    )
    coded = windows.withColumn("code", fingerprint(F.col("window")))
    blocks = coded.withColumn("block", F.explode(fingerprint_blocks(F.col("code"))))
    targets = wanted.select("item_id", "item", fingerprint(F.col("item")).alias("target"))
    targets = targets.withColumn("block", F.explode(fingerprint_blocks(F.col("target"))))
    return (
        blocks.join(targets, ["item_id", "block"])
        .where(F.bit_count(F.col("code").bitwiseXOR(F.col("target"))) <= RADIUS)
        .dropDuplicates(["doc_id", "item_id", "start", "code"])
        .withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
        .where(F.col("similarity") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"))
    )


def without_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without an id stay."""
    return docs.join(find_items(docs, items, least).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
