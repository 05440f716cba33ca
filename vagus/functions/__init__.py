"""Column expressions shared by the jobs: parsing, cleaning and keys."""

from vagus.functions.text import (
    base_name,
    clean_metric_name,
    nullif_empty,
    parse_hms,
    parse_mmss,
    parse_number,
    regex_group,
    remove_first,
    role_of,
    strip_trailing,
    strip_ws,
    study_id,
)

__all__ = [
    "base_name",
    "clean_metric_name",
    "nullif_empty",
    "parse_hms",
    "parse_mmss",
    "parse_number",
    "regex_group",
    "remove_first",
    "role_of",
    "strip_trailing",
    "strip_ws",
    "study_id",
]
