"""From raw documents to model input: filters, removes duplicates and benchmark items, and encodes.

Each stage is a function of (spark, docs, data folder).  It gets what the stage
before it kept, written as Parquet and read again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from vagus.llm.decontamination import without_items
from vagus.llm.pieces import encoded_documents
from vagus.llm.simhash import without_near_duplicates
from vagus.llm.suffixes import without_repeats
from vagus.llm.toxicity import without_toxic
from vagus.session import remove_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; learns from the folder's labels if it has any."""
    try:
        labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        labels = None
    return without_toxic(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of documents that occur earlier in the corpus.

    A character that is cut in two goes as a whole.  Documents of which nothing
    is left go too, but not those that were empty before.
    """
    kept = without_repeats(docs, with_text=True).where("n_removed < n_bytes or n_bytes = 0").alias("kept")
    version = F.pmod(F.xxhash64("text"), F.lit(1 << 20)).cast("int").alias("text_version")
    rest = docs.select("doc_id", version, "lang", "source", F.col("text").isNull().alias("no_text"))
    rest = rest.dropDuplicates(["doc_id", "text_version"]).alias("rest")
    same = F.col("kept.doc_id").eqNullSafe(F.col("rest.doc_id")) & (F.col("kept.text_version") == F.col("rest.text_version"))
    text = F.when(~F.col("no_text"), F.col("text")).alias("text")
    cut = kept.join(rest, same).select("kept.doc_id", text, "lang", "source")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into piece ids, with the text decoded from them."""
    return encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark items", drop_benchmark_items),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; stages are written below ``spark.checkpoint.dir``, and each goes after the next."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/corpus-{uuid.uuid4().hex}-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            remove_stage(spark, before)
        docs, before = spark.read.parquet(path), path
    return STAGES[-1][1](spark, docs, sf_dir)
