"""Schema normalization on ingest: safe column names, NUL scrubbing, flattening nested records."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from civicflow.functions.text import strip_nul
from civicflow.operators.quality import assert_unique_names


def strict_name(header: str) -> str:
    """Same rule as ``functions.text.header_strict``, for schema names known on the driver."""
    s = re.sub(r"[().?&'#]", "", header)
    s = re.sub(r"[/\s]", "_", s)
    s = re.sub("_+", "_", s).strip("_")
    return s.lower()


def light_name(header: str) -> str:
    """Same rule as ``functions.text.header_light``."""
    return re.sub(":|#", "", header).replace(" ", "_").lower()


def normalize_columns(df: DataFrame, style: str = "strict") -> DataFrame:
    """Rename every column to a safe lower-case name; fails when two names collide."""
    rule = {"strict": strict_name, "light": light_name}[style]
    names = [rule(c) for c in df.columns]
    assert_unique_names(names)
    return df.toDF(*names)


def scrub_nul(df: DataFrame) -> DataFrame:
    """Remove U+0000 from every top-level string column; other columns are copied. Idempotent."""
    return df.select(*[strip_nul(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def flatten_nested(df: DataFrame, sep: str = "_") -> DataFrame:
    """Recursively turn struct fields into ``parent_child`` columns; arrays and maps stay whole.

    A null struct gives nulls in all of its columns.
    """
    cols = []

    def walk(prefix: list[str], dtype: StructType):
        for f in dtype.fields:
            path = [*prefix, f.name]
            if isinstance(f.dataType, StructType):
                walk(path, f.dataType)
            else:
                cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path)))

    walk([], df.schema)
    return df.select(*cols)
