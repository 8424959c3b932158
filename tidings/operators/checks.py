"""Data-quality checks over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur in more than one row, with their count ``n``.

    Rows with a NULL in any key column are ignored. An empty result means the
    key is unique. The count is partial-aggregated per task before the
    shuffle, so a hot key costs one row per task.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def project_columns(df: DataFrame, drop: tuple[str, ...] = ("pass",)) -> DataFrame:
    """All columns except the ones named in ``drop`` (by default the
    password), values unchanged."""
    return df.select(*[c for c in df.columns if c not in drop])


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order for a repeatable result.

    Planned as a top-k: each task keeps only ``n`` rows.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)
