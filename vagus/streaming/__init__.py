"""Incremental jobs that keep the study's tables current as inputs arrive."""
