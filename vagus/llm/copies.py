"""Exact copies of texts, with the most frequent ones settled before anything is shuffled.

Texts are compared by the digest of their characters other than white space.
A Misra-Gries summary of all digests names those that may be frequent.  Their
rows are counted, and the groups that are frequent indeed have a small table of
the row that stays, which every task gets.  All other digests are rare, so an
ordinary shuffle spreads them evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vagus.llm.blocks import checkpointed

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FREQUENT = 1000  # a digest is frequent if more than one row in so many has it, so there are fewer such digests
TRACKED = 8192
SUMMARIES = 1024


def winners(rows: DataFrame) -> DataFrame:
    """For each ``digest``, the number of ``rows`` that have it and the one that stays.

    This is the longest text (``chars``), then the smallest ``doc_id`` (null comes
    last), then the first ``row``.
    """
    order = F.struct((-F.col("chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    best = rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
    return best.select("digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))


def frequent_winners(rows: DataFrame) -> DataFrame:
    """The ``winners`` of all digests that more than one in ``FREQUENT`` rows has.

    Tasks summarize their own rows; the summaries are merged in two steps.  A
    summary never misses a frequent digest, but may name others, so all rows of
    the digests it names are counted.
    """
    code = F.xxhash64("digest")
    summaries = (
        rows.select(code.alias("code"), (F.spark_partition_id() % SUMMARIES).alias("lot"))
        .groupBy("lot")
        .agg(F.expr(f"approx_top_k_accumulate(code, {TRACKED})").alias("summary"), F.count("*").alias("n"))
    )
    merged = summaries.groupBy(F.lit("all")).agg(F.expr("approx_top_k_combine(summary)").alias("summary"), F.sum("n").alias("total"))
    named = merged.select(
        "total", F.explode(F.expr(f"approx_top_k_estimate(summary, {FREQUENT})")).alias("found")
    )
    named = named.where(F.col("found.count") * FREQUENT > F.col("total")).select(F.col("found.item").alias("code"), "total")
    candidates = rows.withColumn("code", code).join(F.broadcast(named), "code")
    total = candidates.groupBy("digest").agg(F.first("total").alias("total"))
    return winners(candidates).join(total, "digest").where(F.col("group_size") * FREQUENT > F.col("total")).drop("total")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts that each row of ``docs`` belongs to, and whether the row stays.

    Texts are equal if they are identical without ASCII white space; null counts
    as empty.  Of a group, the row with the most characters stays, then the one
    with the smallest id.  A null id counts as larger than any other.  Of rows
    that agree in text and id, one stays.

    Returns ``doc_id``, ``keep_id`` (the id of the row that stays), ``group_size``
    (rows in the group), ``kept`` and ``text_sha256`` of the text without white
    space, with one row for each of ``docs``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.length(text).alias("chars"),
            F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    frequent = checkpointed(frequent_winners(rows))
    settled = rows.join(F.broadcast(frequent), "digest")
    rare = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    return settled.unionByName(rare.join(winners(rare), "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    This is the row that ``copy_groups`` keeps, or any of the group if several have its id.
    """
    kept = copy_groups(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept")
    )
    plain = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, "")
    same = (F.col("_digest") == F.col("_kept")) & F.col(id_col).eqNullSafe(F.col("_kept_id"))
    marked = docs.withColumn("_digest", F.sha2(plain, 256)).join(kept, same, "left_semi")
    return marked.dropDuplicates(["_digest"]).drop("_digest")


def copy_groups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
