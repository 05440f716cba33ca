"""Write the study's products from one data folder.

``python -m vagus.plans.products DATA_FOLDER OUT_FOLDER`` runs the batch
jobs and writes their tables: the clean marker table (CSV, missing values
empty), the signal table partitioned by measurement with one time,value
file per recording, the quarantine of bad export lines, the 32 Hz
skin-conductance table and the reactivity, category and strongest-event
tables, the conditioned pulse table with each recording packed as one line,
one interval file per event segment (exact-second and as-of segmentation),
and the HRV summary tables.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vagus.plans import beats, exports, hrv, markers, pulse, scr
from vagus.session import temporary_stages
from vagus.sources.files import pack_series, write_per_key, write_table
from vagus.sources.tables import read_table


def write_products(spark: SparkSession, data: str, out: str) -> None:
    def at(name: str) -> str:
        return os.path.join(out, name)

    clean = markers.clean_markers_query(spark, data)
    write_table(clean, at("markers_clean"), na="")

    raw = read_table(spark, data, "raw_exports")
    exports.unify_recordings(raw).write.mode("errorifexists").partitionBy("measurement").parquet(at("signals"))
    sig = spark.read.parquet(at("signals"))
    write_per_key(sig, ["measurement", "id", "session"], "idx", ["time", "value"], at("signal_files"))
    exports.export_bad_lines(raw).write.mode("errorifexists").parquet(at("export_quarantine"))

    down = scr.scr_downsampled(sig.where(F.col("measurement") == "SCR").drop("measurement"))
    down.write.mode("errorifexists").parquet(at("scr_32hz"))
    down = spark.read.parquet(at("scr_32hz"))
    events = scr.scr_events(scr.scr_labelled_samples(down, clean))
    react = scr.scr_reactivity(events)
    write_table(react.drop("first_marker"), at("scr_reactivity"))
    write_table(scr.scr_by_category(events), at("scr_by_category"))
    write_table(scr.scr_largest(react), at("scr_largest"))

    cond = pulse.condition_pulse(sig.where(F.col("measurement") == "BVP").drop("measurement"))
    cond.write.mode("errorifexists").parquet(at("pulse_conditioned"))
    cond = spark.read.parquet(at("pulse_conditioned"))
    pack_series(cond, ["id", "session"], "idx", "value", at("pulse_packed"))

    beat = beats.beat_series(read_table(spark, data, "beat_intervals"))
    seg = beats.segment_beats(beat, clean)
    write_per_key(seg, ["id", "session", "marker"], "idx", ["ibi"], at("interval_segments"), spread=False)
    seg_asof = beats.segment_beats_asof(beat, clean)
    write_per_key(seg_asof, ["id", "session", "marker"], "idx", ["ibi"], at("interval_segments_asof"), spread=False)

    segments = hrv.filtered_segments(read_table(spark, data, "corrected_beats"))
    write_per_key(segments, ["id", "session", "marker"], "idx", ["ibi"], at("corrected_segments_kept"), spread=False)
    summary = hrv.hrv_summary(segments, clean)
    write_table(summary, at("hrv_summary"))
    write_table(hrv.hrv_wide(summary), at("hrv_wide"))
    imported = hrv.import_hrv_results(hrv.hrv_results_long(read_table(spark, data, "hrv_results")), clean)
    write_table(imported, at("hrv_summary_imported"))


def main(argv: list[str]) -> None:
    from vagus.session import local_session

    spark = SparkSession.getActiveSession() or local_session()
    with temporary_stages(spark):
        write_products(spark, argv[1], argv[2])


if __name__ == "__main__":
    main(sys.argv)
