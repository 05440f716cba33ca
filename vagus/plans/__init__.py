"""The study's jobs, each a function of input DataFrames, plus thin readers of a data folder."""
