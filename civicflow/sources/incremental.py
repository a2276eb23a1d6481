"""Incremental extraction by high-water mark.

The mark is a one-row aggregate of the target (``max(id)``); only that scalar reaches the driver, and it
enters the source scan as a literal predicate, which Parquet and JDBC readers push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame | None, field: str):
    """Largest ``field`` in the target, or None when the target is missing or empty."""
    if target is None:
        return None
    return target.agg(F.max(field).alias("m")).first()["m"]


def above_mark(source: DataFrame, field: str, mark) -> DataFrame:
    """Rows of ``source`` with ``field`` above ``mark``; everything when there is no mark yet."""
    if mark is None:
        return source
    return source.where(F.col(field) > F.lit(mark))


def incremental_scan(source: DataFrame, target: DataFrame | None, field: str) -> DataFrame:
    """Rows of the source not yet landed in the target, by the target's high-water mark of ``field``.

    Late rows with a value at or below the mark are not returned; that is the defined incremental behaviour.
    """
    return above_mark(source, field, high_water_mark(target, field))
