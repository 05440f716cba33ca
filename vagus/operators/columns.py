"""Choosing columns by name, position, range or prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame


def resolve_columns(columns: list[str], spec: str | int) -> list[str]:
    """The columns a spec names, in table order.

    A spec is a column name, a 0-based position, a range ``first:last`` of
    names (inclusive, by table order) or a prefix ending in ``*``.
    """
    if isinstance(spec, int):
        return [columns[spec]]
    if spec.endswith("*"):
        return [c for c in columns if c.startswith(spec[:-1])]
    if ":" in spec:
        first, last = spec.split(":", 1)
        i, j = columns.index(first), columns.index(last)
        return columns[min(i, j) : max(i, j) + 1]
    if spec not in columns:
        raise ValueError(f"no column {spec!r}")
    return [spec]


def select_columns(
    df: DataFrame, *specs: str | int, drop: bool = False, rename: dict[str, str] | None = None
) -> DataFrame:
    """Keep (or with ``drop`` remove) the columns named by ``specs``, then rename.

    Kept columns follow the order of the specs; dropping keeps table order.
    """
    chosen: list[str] = []
    for spec in specs:
        for c in resolve_columns(df.columns, spec):
            if c not in chosen:
                chosen.append(c)
    out = df.drop(*chosen) if drop else df.select(*chosen)
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    return out
