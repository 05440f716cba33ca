"""vagus: Spark jobs for psychophysiology studies.

The package turns raw device exports, hand-coded event markers, beat-interval
files and participant tables into analysis-ready tables: stitched and
downsampled signals, skin-conductance reactivity per event, heart-rate
variability per event, and the regressions and mixed models that relate them
to participant covariates.  Every operator takes and returns Spark DataFrames,
so the same code serves one study or millions of recordings.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
