"""Departmental feeds that land together in one table, one struct column for each feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table


def feed(spark: SparkSession, root: str, table: str, name: str) -> DataFrame:
    """The records of one feed; only its column is read."""
    return read_table(spark, root, table, [name]).where(F.col(name).isNotNull()).select(f"{name}.*")


def code_key(col: str) -> Column:
    """An id or code kept as text, without the ``.0`` that an export through numbers leaves."""
    return F.regexp_replace(col, r"\.0$", "")


def code_labels(spark: SparkSession, root: str, table: str, kind: str) -> DataFrame:
    """``(code, label, days)``: what the codes of one kind mean, one row for each."""
    return feed(spark, root, table, "code_labels").where(F.col("kind") == kind).groupBy("code").agg(
        F.min("label").alias("label"), F.min("days").alias("days"))


def decoded(df: DataFrame, labels: DataFrame, keys: dict[str, Column], value: str = "label") -> DataFrame:
    """Adds (or replaces) one column for each of ``keys``: the label of that code, null for unknown ones. The number of rows stays."""
    for name, key in keys.items():
        meaning = labels.select(F.col("code").alias("_key"), F.col(value).alias(name))
        df = df.withColumn("_key", key).drop(name).join(meaning, "_key", "left").drop("_key")
    return df
