"""Validation reports: unique keys, orphaned child rows and required fields.

Each report is a DataFrame of violations rather than a write-time constraint, so it scales with the data and
can be published or asserted on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "rows") -> DataFrame:
    """Key values held by more than one row; nulls are not violations (a unique key allows many)."""
    non_null = df
    for k in keys:
        non_null = non_null.where(F.col(k).isNotNull())
    return (non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key matches no parent row."""
    parent_keys = parent.select(F.col(parent_key or child_key).alias("_pk")).where(F.col("_pk").isNotNull())
    return (child.where(F.col(child_key).isNotNull())
            .join(parent_keys, F.col(child_key) == F.col("_pk"), "left_anti"))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, nulls``: one row per listed field with the number of rows where it is null (NaN is a value)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.expr(f"stack({len(columns)}, {pairs}) as (column, nulls)")).select(
        "column", F.col("nulls").cast("bigint"))


def observe_nulls(df: DataFrame, columns: list[str]) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """``df``, and a function that returns the number of nulls in each of ``columns``. They are counted while ``df`` is
    written or otherwise read whole, without another pass; ask only afterwards, and only if there were rows."""
    if not columns:
        return df, dict
    seen = Observation()
    return df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]), lambda: dict(seen.get)


def assert_unique_names(names: list[str]) -> None:
    """Fail when normalized column names collide."""
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    dup = sorted(n for n, k in seen.items() if k > 1)
    if dup:
        raise ValueError(f"normalized column names collide: {dup}")
