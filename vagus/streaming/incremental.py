"""Keeping the study's tables current as input rows arrive.

Inputs are read as Structured Streaming file sources and processed with
``foreachBatch``.  Every product depends only on the input rows that share
its key (a recording, a participant), so a batch is handled by

1. staging its rows in a table partitioned by key bucket and batch id (a
   replayed batch overwrites its own partition, so nothing is repeated),
2. finding its keys and the buckets they fall in,
3. recomputing the product for these keys alone, from all rows staged so
   far, and
4. adding the result to the stored changes, together with a mark for each of
   the keys; nothing stored before is rewritten.

A reader takes the rows of each key from the last change that has a mark for it.
Once the changes outweigh what they change, they are merged into a new copy of
the product.  Earlier copies stay, as others may still read them;
``BucketedStore.superseded`` names those that can go.

Progress is checkpointed by the streaming engine; a restart resumes from
the last committed batch.  After all rows are processed, the stored product
equals the batch job over the whole inputs.  The work folder lives under
the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vagus.operators.stats import drop_outliers
from vagus.plans.exports import RECORDING, export_keys, lines_of, unify_recordings
from vagus.plans.beats import segment_metrics
from vagus.plans.hrv import CORRECTED_FILE_PATTERN, SEGMENT, filtered_segments, marker_names, segment_keys_by_file
from vagus.plans.markers import clean_markers
from vagus.plans.scr import scr_downsampled, scr_events, scr_labelled_samples, scr_reactivity
from vagus.session import materialize, temporary_stages
from vagus.sources.tables import SCHEMAS

BUCKETS = 64
FEW_CHANGES = 16
MANY_CHANGES = 1024
MERGED = "merged"


def bucket_of(cols: Sequence[str], buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


@dataclass
class Source:
    """One streamed input: its table name, file path (or glob) and keying."""

    name: str
    path: str
    keyed: Callable[[DataFrame], DataFrame]


@dataclass
class Touched:
    """The keys of a batch, the buckets they fall in, and the name of the batch."""

    keys: DataFrame
    buckets: list[int]
    batch: str


class BucketedStore:
    """Staged inputs, partitioned by key bucket, and the changes of one product table."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.buckets = spark, root, list(key), buckets

    def _found(self, pattern: str) -> list[str]:
        """Names of the folders below the store that match ``pattern``, on whatever storage it lies."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, pattern))
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [f.getPath().toString() for f in found or []]

    def _bytes(self, folder: str) -> int:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()

    def copies(self) -> list[str]:
        """Names of the product's copies, oldest first; one that was not finished doesn't count."""
        done = sorted(int(os.path.dirname(p).rsplit("-", 1)[1]) for p in self._found("product-*/_SUCCESS"))
        return ["product", *[f"product-{n}" for n in done]]

    @property
    def product_path(self) -> str:
        return os.path.join(self.root, self.copies()[-1])

    def superseded(self) -> list[str]:
        """Folders that new readers no longer use."""
        return [os.path.join(self.root, name) for name in self.copies()[:-1]]

    def staging_path(self, name: str) -> str:
        return os.path.join(self.root, "staging", name)

    def stage(self, name: str, rows: DataFrame, epoch: int) -> Touched:
        staged = rows.withColumn("_bucket", bucket_of(self.key, self.buckets)).withColumn("_epoch", F.lit(epoch))
        (
            staged.hint("rebalance", "_bucket")  # few files a bucket; large buckets are split
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket", "_epoch")
            .parquet(self.staging_path(name))
        )
        batch = self.spark.read.parquet(self.staging_path(name)).where(F.col("_epoch") == epoch)
        buckets = [r[0] for r in batch.select("_bucket").distinct().collect()]
        return Touched(batch.select(*self.key).distinct(), buckets, f"{name}-{epoch}")

    def has_staged(self, name: str) -> bool:
        return bool(self._found(os.path.join("staging", name, "_bucket=*")))

    def staged(self, name: str, schema: str, touched: Touched) -> DataFrame:
        try:
            rows = self.spark.read.parquet(self.staging_path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        rows = rows.where(F.col("_bucket").isin(touched.buckets)).join(touched.keys, self.key, "left_semi")
        names = [part.strip().split(" ")[0] for part in schema.split(",")]
        return rows.select(*names)

    def changes(self, schema: str) -> DataFrame | None:
        """All stored rows and marks (``_live`` is false), or None before any batch."""
        try:
            return self.spark.read.schema(f"{schema}, _live boolean, _version long, _batch string").parquet(self.product_path)
        except AnalysisException:
            return None

    def replace(self, product: DataFrame, touched: Touched) -> None:
        """Store the product of the touched keys in place of what they had.

        Only these rows are written.  A replayed batch overwrites its own earlier rows.
        """
        before = self.changes("_bucket int")
        version = 1 + ((before.agg(F.max("_version")).first()[0] or 0) if before is not None else 0)
        rows = product.withColumn("_live", F.lit(True))
        rows = rows.unionByName(touched.keys.withColumn("_live", F.lit(False)), allowMissingColumns=True)
        # Written to its own folder at once: a partitioned write would sort all rows by the name of the batch.
        path = os.path.join(self.product_path, f"_batch={touched.batch}")
        rows.withColumn("_version", F.lit(version).cast("long")).write.mode("overwrite").parquet(path)

    def _current(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows that count, and the last mark of each key."""
        last = changes.where("not _live").groupBy(*self.key).agg(F.max("_version").alias("_version"))
        return changes.where("_live").join(last, [*self.key, "_version"], "left_semi"), last

    def published(self, schema: str) -> DataFrame:
        """The stored product with its declared columns (empty before any batch)."""
        changes = self.changes(schema)
        if changes is None:
            return self.spark.createDataFrame([], schema)
        only = len(self._found(f"{self.copies()[-1]}/_batch=*")) == 1  # then nothing stored is out of date
        rows = changes.where("_live") if only else self._current(changes)[0]
        return rows.drop("_live", "_version", "_batch")

    def merge_due(self, few: int = FEW_CHANGES, many: int = MANY_CHANGES) -> bool:
        """Whether the changes since the last merge outweigh the rest, or are too many to open.

        Each merge then at least doubles the table or follows ``many`` batches,
        so rewriting stays cheap beside the batches themselves.
        """
        folders = self._found(f"{self.copies()[-1]}/_batch=*")
        changes = [f for f in folders if not f.endswith(f"={MERGED}")]
        if len(changes) < few or len(changes) >= many:
            return len(changes) >= few
        return 2 * sum(map(self._bytes, changes)) >= sum(map(self._bytes, folders))

    def merge_changes(self) -> None:
        """Write what counts of all stored changes as a new copy of the product, which readers use from then on.

        Not to be called while a batch is being stored.  A merge that fails leaves
        the old copy in use, and the next one takes another name.
        """
        rows, last = self._current(self.spark.read.parquet(self.product_path))
        merged = rows.drop("_batch").unionByName(last.withColumn("_live", F.lit(False)), allowMissingColumns=True)
        taken = [int(p.rsplit("-", 1)[1]) for p in self._found("product-*")]
        path = os.path.join(self.root, f"product-{max(taken, default=0) + 1}")
        merged.withColumn("_batch", F.lit(MERGED)).write.partitionBy("_batch").parquet(path)


def run(
    spark: SparkSession,
    store: BucketedStore,
    sources: Sequence[Source],
    recompute: Callable[[Touched], DataFrame],
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream every source to completion, updating the store batch by batch.

    All files that have arrived since the last run make one batch, so the number
    of recomputations doesn't grow with the number of files.  A limit on the files
    of a batch divides them.  The last source holds what the product's rows are
    made from: until some of it has arrived, batches of the others are only staged.
    """
    for src in sources:

        def handle(batch: DataFrame, epoch: int, src: Source = src) -> None:
            touched = store.stage(src.name, src.keyed(batch), epoch)
            if touched.buckets and store.has_staged(sources[-1].name):
                with temporary_stages(spark):
                    touched = replace(touched, keys=materialize(touched.keys, "touched"))
                    store.replace(recompute(touched), touched)
                if store.merge_due():
                    store.merge_changes()

        reader = spark.readStream.schema(SCHEMAS[src.name])
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(src.path).writeStream.foreachBatch(handle)
            .option("checkpointLocation", os.path.join(store.root, "progress", src.name))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one incremental job's store and progress.

    It lives under the shared ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting falls back to a new local temporary folder;
    a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to shared storage for incremental jobs")
        root = tempfile.mkdtemp(prefix="vagus-")
    return os.path.join(root, f"vagus-stream-{name}-{uuid.uuid4().hex[:12]}")


# ------------------------------------------------------------------ keying


def _export_keys(batch: DataFrame) -> DataFrame:
    keys = export_keys()
    return batch.withColumns({name: keys[name] for name in RECORDING})


def _by_id(batch: DataFrame) -> DataFrame:
    return batch


def _corrected_keys(batch: DataFrame) -> DataFrame:
    keyed = segment_keys_by_file(batch, CORRECTED_FILE_PATTERN)
    return keyed.select("file_name", "line_no", "ibi", "id")


def _scr_export_id(batch: DataFrame) -> DataFrame:
    return _export_keys(lines_of(batch, "SCR")).select("file_path", "line_no", "line", "id")


# ------------------------------------------------------------------ jobs


def export_stream_ingest(
    spark: SparkSession, raw_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The unified signal table, kept current as export lines arrive."""
    store = BucketedStore(spark, root, ["id", "session", "measurement"])

    def recompute(touched: Touched) -> DataFrame:
        raw = store.staged("raw_exports", SCHEMAS["raw_exports"], touched)
        return unify_recordings(raw)

    run(spark, store, [Source("raw_exports", raw_path, _export_keys)], recompute, max_files_per_trigger)
    return store.published("id string, session string, measurement string, idx long, time double, value double")


def marker_table_upsert(
    spark: SparkSession, sheets_path: str, clocks_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The clean marker table, with whole participants recomputed on arrival."""
    store = BucketedStore(spark, root, ["id"])

    def recompute(touched: Touched) -> DataFrame:
        sheets = store.staged("marker_sheets", SCHEMAS["marker_sheets"], touched)
        clocks = store.staged("clock_lengths", SCHEMAS["clock_lengths"], touched)
        return clean_markers(sheets, clocks)

    sources = [Source("clock_lengths", clocks_path, _by_id), Source("marker_sheets", sheets_path, _by_id)]
    run(spark, store, sources, recompute, max_files_per_trigger)
    return store.published("id string, session string, time int, marker_name string, marker int")


def scr_event_upsert(
    spark: SparkSession, raw_path: str, sheets_path: str, clocks_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The skin-conductance reactivity table, replaced per participant on arrival."""
    store = BucketedStore(spark, root, ["id"])

    def recompute(touched: Touched) -> DataFrame:
        raw = store.staged("raw_exports", SCHEMAS["raw_exports"], touched)
        sheets = store.staged("marker_sheets", SCHEMAS["marker_sheets"], touched)
        clocks = store.staged("clock_lengths", SCHEMAS["clock_lengths"], touched)
        sig = unify_recordings(raw)
        down = scr_downsampled(sig.where(F.col("measurement") == "SCR").drop("measurement"))
        events = scr_events(scr_labelled_samples(down, clean_markers(sheets, clocks)))
        return scr_reactivity(events).drop("first_marker")

    sources = [
        Source("clock_lengths", clocks_path, _by_id),
        Source("marker_sheets", sheets_path, _by_id),
        Source("raw_exports", raw_path, _scr_export_id),
    ]
    run(spark, store, sources, recompute, max_files_per_trigger)
    return store.published(
        "id string, session string, marker_name string, scr_increase double, scr_reactivity double, "
        "scr_increase_std double, order_scr_increase int"
    )


def hrv_summary_incremental(
    spark: SparkSession,
    corrected_path: str,
    sheets_path: str,
    clocks_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-segment metrics stored by key; the three-sigma rule runs over the full store."""
    store = BucketedStore(spark, root, ["id"])

    def recompute(touched: Touched) -> DataFrame:
        beats = store.staged("corrected_beats", SCHEMAS["corrected_beats"], touched)
        sheets = store.staged("marker_sheets", SCHEMAS["marker_sheets"], touched)
        clocks = store.staged("clock_lengths", SCHEMAS["clock_lengths"], touched)
        seg = filtered_segments(beats)
        metrics = segment_metrics(seg, SEGMENT).select(*SEGMENT, "rmssd", "meanhr")
        return metrics.join(marker_names(clean_markers(sheets, clocks)), SEGMENT, "left")

    sources = [
        Source("clock_lengths", clocks_path, _by_id),
        Source("marker_sheets", sheets_path, _by_id),
        Source("corrected_beats", corrected_path, _corrected_keys),
    ]
    run(spark, store, sources, recompute, max_files_per_trigger)
    stored = store.published(
        "id string, session string, marker int, rmssd double, meanhr double, marker_name string"
    )
    kept = drop_outliers(stored, "rmssd", 3.0, "both")
    return kept.select(*SEGMENT, "rmssd", "meanhr", "marker_name")


# ------------------------------------------------------------------ queries


def _table(root: str, name: str) -> str:
    return os.path.join(root, f"{name}*.parquet")


def export_stream_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return export_stream_ingest(spark, _table(root, "raw_exports"), work_folder(spark, "exports"))


def marker_table_upsert_query(spark: SparkSession, root: str) -> DataFrame:
    return marker_table_upsert(
        spark, _table(root, "marker_sheets"), _table(root, "clock_lengths"), work_folder(spark, "markers")
    )


def scr_event_upsert_query(spark: SparkSession, root: str) -> DataFrame:
    return scr_event_upsert(
        spark,
        _table(root, "raw_exports"),
        _table(root, "marker_sheets"),
        _table(root, "clock_lengths"),
        work_folder(spark, "scr"),
    )


def hrv_summary_incremental_query(spark: SparkSession, root: str) -> DataFrame:
    return hrv_summary_incremental(
        spark,
        _table(root, "corrected_beats"),
        _table(root, "marker_sheets"),
        _table(root, "clock_lengths"),
        work_folder(spark, "hrv"),
    )
