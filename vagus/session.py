"""Session helpers: building a local session and finding shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "vagus") -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    Clusters supply their own session; this is for tests and single machines.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it then gets a new
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="vagus-")
    return root.rstrip("/")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Long pipelines cut their lineage at stage boundaries this way: later
    stages plan against a small leaf instead of the whole chain, the stage is
    computed once even when several branches use it, and a lost executor
    costs a re-read rather than a recomputation from the raw inputs.  Every
    call writes a new table, so a stage always shows its current input.  Inside
    ``temporary_stages`` the table goes once the block is done.
    """
    path = f"{shared_folder(df.sparkSession)}/vagus-{name}-{uuid.uuid4().hex[:16]}"
    made = _stages.get()
    if made is not None:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a stage table that this run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what ``materialize`` wrote within the block.

    For jobs that write their results themselves: a DataFrame built within the
    block can't be read after it.
    """
    made: list[str] = []
    before = _stages.set(made)
    try:
        yield
    finally:
        _stages.reset(before)
        for path in made:
            remove_stage(spark, path)
