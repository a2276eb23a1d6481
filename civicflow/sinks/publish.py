"""Publication sinks: declared schemas, whole-table replacement, and batched keyed sends to an endpoint.

* ``conform`` casts a table to its declared publication schema and attaches labels and portal types as field
  metadata; under ANSI mode a value that cannot be cast fails the job instead of publishing a null.
* ``replace_table`` writes the table as a new committed generation, so readers switch in one step.
* ``deliver`` sends rows to an endpoint from the executors, partition-parallel, in batches of at most ``batch_size`` rows
  from partitions hashed by key, retrying a failed batch once. The sender must be idempotent by key.
* ``send_and_upsert`` also keeps a table of what the endpoint holds, and reports the batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.operators import tables

BATCH_ROWS = 20_000


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    label: str
    portal_type: str = "text"


def conform(df: DataFrame, fields: list[Field], row_id: str | None = None) -> DataFrame:
    """Select and cast the declared columns, with ``label``, ``portal_type`` and ``row_identifier`` metadata."""
    cols = []
    for f in fields:
        meta = {"label": f.label, "portal_type": f.portal_type, "row_identifier": f.name == row_id}
        cols.append(F.col(f.name).cast(f.type).alias(f.name, metadata=meta))
    return df.select(*cols)


def replace_table(spark: SparkSession, target: str, df: DataFrame) -> DataFrame:
    """Replace the published table whole: the new rows become visible only once completely written."""
    return tables.rotate_snapshot(spark, target, df)


def upsert_table(spark: SparkSession, target: str, df: DataFrame, key: list[str],
                 width: int = tables.KEYS_A_RANGE) -> DataFrame:
    """Keyed upsert of a published table: rows of other keys stay, rows of these keys are replaced. The first key column is a
    number; only the ranges of it that ``df`` touches are rewritten."""
    return tables.merge_ranges(spark, target, df, key[0], lambda old, new: tables.upsert_by_key(old, new, key), width)


Sender = Callable[[pd.DataFrame], None]


def deliver(df: DataFrame, key: str, sender: Sender, batch_size: int = BATCH_ROWS) -> DataFrame:
    """Send every row through ``sender`` in batches of at most ``batch_size``; returns the rows that it took, unchanged,
    with ``_part, _seq`` (their batch) and ``_attempts`` (1 or 2; a batch failing twice fails the job).

    Rows are sent whenever the result is computed, so write it once and read it from there."""
    parts = max(1, math.ceil(df.count() / batch_size))
    grouped = df.repartition(parts, key).select(
        "*", F.spark_partition_id().alias("_part"), F.lit(0).alias("_seq"), F.lit(0).alias("_attempts"))

    def send(rows: pa.Table, seq: int) -> pa.Table:
        payload = rows.drop_columns(["_part", "_seq", "_attempts"]).to_pandas(integer_object_nulls=True)
        attempts = 1
        try:
            sender(payload)
        except Exception:
            attempts = 2
            sender(payload)
        for name, value in (("_seq", seq), ("_attempts", attempts)):
            rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array([value] * len(rows), pa.int32()))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, seq = None, 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            while len(waiting) >= batch_size:
                yield from send(waiting.slice(0, batch_size), seq).to_batches()
                waiting, seq = waiting.slice(batch_size), seq + 1
        if waiting is not None and len(waiting):
            yield from send(waiting, seq).to_batches()

    return grouped.mapInArrow(run, grouped.schema)


def batch_report(delivered: DataFrame) -> DataFrame:
    """``batch, rows, attempts`` of every batch among delivered rows."""
    report = delivered.groupBy("_part", "_seq").agg(F.count("*").alias("rows"), F.max("_attempts").alias("attempts"))
    # One report row per batch, so numbering them in one window is cheap.
    numbered = report.withColumn("batch", F.row_number().over(Window.orderBy("_part", "_seq")))
    return numbered.select(F.col("batch").cast("int"), "rows", F.col("attempts").cast("int"))


def send_and_upsert(spark: SparkSession, target: str, df: DataFrame, key: str, sender: Sender,
                    batch_size: int = BATCH_ROWS) -> DataFrame:
    """Send ``df`` in batches and upsert into ``target`` what the endpoint took; returns the report of the batches.

    The rows taken are kept as a numbered delivery beside the table, so nothing is sent again for the report or the
    upsert."""
    taken = tables.append_batch(spark, f"{target}/deliveries", deliver(df, key, sender, batch_size))
    upsert_table(spark, target, taken.select(*df.columns), [key])
    return batch_report(taken)
