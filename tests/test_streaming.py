"""Incremental jobs end equal to the batch jobs, whatever the batches and restarts."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vagus.plans import exports, hrv, markers, scr
from vagus.session import materialize, temporary_stages
from vagus.sources.tables import read_table
from vagus.streaming import incremental


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def _landing(spark, root, name, parts, seed):
    """Split a table into ``parts`` files in shuffled order in a fresh folder."""
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-", dir="/tmp")
    df = read_table(spark, root, name).withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return os.path.join(folder, "part*", "*.parquet")


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "odd")


def test_marker_upsert_equals_batch_and_survives_restart(spark, root):
    sheets = _landing(spark, root, "marker_sheets", 4, 1)
    clocks = _landing(spark, root, "clock_lengths", 2, 2)
    work = incremental.work_folder(spark, "markers-test")
    got = incremental.marker_table_upsert(spark, sheets, clocks, work, max_files_per_trigger=1)
    want = markers.clean_markers_query(spark, root)
    assert _rows(got) == _rows(want)
    again = incremental.marker_table_upsert(spark, sheets, clocks, work, max_files_per_trigger=1)
    assert _rows(again) == _rows(want)


def test_export_ingest_equals_unified_table(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    raw = _landing(spark, root, "raw_exports", 3, 3)
    got = incremental.export_stream_ingest(spark, raw, incremental.work_folder(spark, "exports-test"), max_files_per_trigger=1)
    want = exports.unify_recordings_query(spark, root)
    assert _rows(got) == _rows(want)


def test_hrv_incremental_equals_summary(spark, root):
    beats = _landing(spark, root, "corrected_beats", 3, 4)
    sheets = _landing(spark, root, "marker_sheets", 2, 5)
    clocks = _landing(spark, root, "clock_lengths", 1, 6)
    work = incremental.work_folder(spark, "hrv-test")
    got = incremental.hrv_summary_incremental(spark, beats, sheets, clocks, work, max_files_per_trigger=1)
    want = hrv.hrv_summary_query(spark, root)
    assert _rows(got) == _rows(want)


def test_scr_upsert_equals_reactivity(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    raw = _landing(spark, root, "raw_exports", 2, 7)
    sheets = _landing(spark, root, "marker_sheets", 2, 8)
    clocks = _landing(spark, root, "clock_lengths", 1, 9)
    work = incremental.work_folder(spark, "scr-test")
    got = incremental.scr_event_upsert(spark, raw, sheets, clocks, work, max_files_per_trigger=1)
    want = scr.scr_reactivity_query(spark, root)
    assert _rows(got) == _rows(want)


def _counted(monkeypatch):
    """Names of the batches for which a product is recomputed."""
    batches, plain = [], incremental.BucketedStore.replace
    monkeypatch.setattr(
        incremental.BucketedStore, "replace", lambda self, rows, touched: (batches.append(touched.batch), plain(self, rows, touched))[1]
    )
    return batches


def test_many_files_make_one_batch(spark, root, monkeypatch):
    """Recomputations don't grow with the number of files, and later files still count."""
    batches = _counted(monkeypatch)
    beats = _landing(spark, root, "corrected_beats", 5, 4)
    sheets = _landing(spark, root, "marker_sheets", 3, 5)
    clocks = _landing(spark, root, "clock_lengths", 2, 6)
    work = incremental.work_folder(spark, "hrv-files-test")
    first = beats.replace("part*", "part[0-2]")
    assert incremental.hrv_summary_incremental(spark, first, sheets, clocks, work).count() > 0
    assert batches == ["corrected_beats-0"]
    got = incremental.hrv_summary_incremental(spark, beats, sheets, clocks, work)
    assert batches == ["corrected_beats-0", "corrected_beats-1"]
    assert _rows(got) == _rows(hrv.hrv_summary_query(spark, root))


def test_only_touched_keys_are_recomputed_and_emptied_ones_go(spark, tmp_path):
    """All keys share one bucket; a batch still leaves the stored rows of others as they are, and may be replayed."""
    store = incremental.BucketedStore(spark, str(tmp_path), ["id"], buckets=1)
    schema = "id string, v long"
    seen = []

    def batch(rows, epoch):
        touched = store.stage("t", spark.createDataFrame(rows, schema), epoch)
        held = store.staged("t", schema, touched)
        seen.append({r.id for r in held.collect()})
        store.replace(held.groupBy("id").agg(F.sum("v").alias("v")).where("v > 0"), touched)
        return {tuple(r) for r in store.published(schema).collect()}

    def files():
        return {(str(p), p.stat().st_mtime_ns) for p in tmp_path.glob("product/_batch=*/*.parquet")}

    assert batch([("a", 1), ("b", 2)], 0) == {("a", 1), ("b", 2)}
    before = files()
    assert batch([("a", 4)], 1) == {("a", 5), ("b", 2)}
    assert batch([("b", -2)], 2) == {("a", 5)}
    assert before and before < files()
    assert batch([("a", 4)], 1) == {("a", 5)}
    assert batch([("b", 7)], 3) == {("a", 5), ("b", 7)}
    assert seen == [{"a", "b"}, {"a"}, {"b"}, {"a"}, {"b"}]


def test_merged_changes_read_the_same(spark, tmp_path):
    """Merging drops what later batches replaced; batches, replays and unfinished merges go on from there."""
    store = incremental.BucketedStore(spark, str(tmp_path), ["id"])
    schema = "id string, v long"

    def batch(rows, epoch):
        touched = store.stage("t", spark.createDataFrame(rows, schema), epoch)
        store.replace(store.staged("t", schema, touched).groupBy("id").agg(F.sum("v").alias("v")).where("v > 0"), touched)

    rows = lambda: {tuple(r) for r in store.published(schema).collect()}
    batch([("a", 1), ("b", 2), ("c", 3)], 0)
    assert not store.merge_due() and store.superseded() == []
    for epoch, change in enumerate([("a", 4), ("b", -2), ("a", 1)], 1):
        batch([change], epoch)
    assert store.merge_due(few=4) and not store.merge_due(few=5)
    reader, before = store.published(schema), rows()
    store.merge_changes()
    assert rows() == before == {("a", 6), ("c", 3)}
    assert spark.read.parquet(store.product_path).where("_live").count() == 2
    assert store.superseded() == [str(tmp_path / "product")] and not store.merge_due(few=1)
    batch([("b", 9)], 4)
    batch([("a", 1)], 3)
    assert rows() == {("a", 6), ("b", 9), ("c", 3)}
    (tmp_path / "product-7").mkdir()
    assert rows() == {("a", 6), ("b", 9), ("c", 3)}
    store.merge_changes()
    assert store.product_path.endswith("product-8") and rows() == {("a", 6), ("b", 9), ("c", 3)}
    assert {tuple(r) for r in reader.collect()} == before


def test_no_stage_is_left_behind(spark, root):
    """Neither batches nor a failed block leave the tables they staged."""
    folder = spark.conf.get("spark.checkpoint.dir")
    stages = lambda: {n for n in (os.listdir(folder) if os.path.isdir(folder) else []) if not n.startswith("vagus-stream-")}
    before = stages()
    sheets, clocks = (os.path.join(root, f"{name}*.parquet") for name in ("marker_sheets", "clock_lengths"))
    assert incremental.marker_table_upsert(spark, sheets, clocks, incremental.work_folder(spark, "left-test")).count() > 0
    with pytest.raises(ValueError), temporary_stages(spark):
        assert materialize(spark.range(3)).count() == 3 and stages() > before
        raise ValueError
    assert stages() == before


def test_changes_are_written_and_read_without_sorting_or_joining(spark, tmp_path):
    """A first load is the whole product: nothing in it can be out of date."""
    store = incremental.BucketedStore(spark, str(tmp_path), ["id"])
    touched = store.stage("t", spark.createDataFrame([("a", 1), ("b", 2)], "id string, v long"), 0)
    store.replace(store.staged("t", "id string, v long", touched), touched)
    assert (tmp_path / "product" / "_batch=t-0" / "_SUCCESS").exists()
    got = store.published("id string, v long")
    assert "Join" not in got._jdf.queryExecution().toString()
    assert {tuple(r) for r in got.collect()} == {("a", 1), ("b", 2)}
