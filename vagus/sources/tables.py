"""The study's input tables, read with declared schemas.

Each table is one Parquet dataset named after the table inside a data
folder.  Reading with an explicit schema keeps types stable whatever the
writer inferred, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per text line of a device export file.
    "raw_exports": "file_path string, line_no long, line string",
    # Hand-coded event markers from the two marker sheets.
    "marker_sheets": "sheet string, row_idx long, id string, session string, time string, marker string, note string",
    # Device and sound-file length per puzzle participant, as mm:ss text.
    "clock_lengths": "id string, biograph_length string, sound_file_length string",
    # Inter-beat intervals (ms) from a peak-detection tool, one per line.
    "beat_intervals": "file_name string, line_no long, ibi double",
    # Artefact-corrected intervals, one file per event segment.
    "corrected_beats": "file_name string, line_no long, ibi double",
    # name<TAB>value<TAB>unit lines written by an external HRV tool.
    "hrv_results": "file_name string, line_no long, line string",
    # The participant table exported from a statistics package.
    "participants": (
        "KOD string, sex_0_1 double, eletkor double, TotTrauma_all_GY double, minRT double, meanRT double, "
        "Alert double, Ori double, Exec double, Incong_acc double, FAC1_6 double, FAC2_6 double, FAC3_6 double"
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the data folder ``root``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
