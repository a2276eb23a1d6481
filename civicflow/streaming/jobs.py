"""Incremental table maintenance on Structured Streaming.

Every job reads a landing folder of Parquet files as a file stream, runs with a checkpoint so progress
survives stops and executor loss, and is triggered with ``availableNow`` (process what has landed, then stop),
which suits an hourly schedule as well as a continuous one.

* ``append_stream``: exactly-once append through the file sink's commit log (late rows included).
* ``publish_calls_stream``: each new call published once; the master's ids make a replayed batch a no-op.
* ``upsert_issues_stream``: each micro-batch merged into the id ranges of the master it touches; merging a
  batch again changes nothing.
* ``first_seen_stream``: an id is admitted only by the first batch that has it; the state is the target
  table itself, so it never expires and never lets an old key back in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicflow.functions.text import rstrip_ws
from civicflow.functions.values import nan_to_null
from civicflow.operators import tables
from civicflow.plans import dispatch, service_requests


def landed(spark: SparkSession, landing: str, schema: StructType, max_files: int = 1) -> DataFrame:
    """A file stream over a landing folder; files are taken oldest first, ``max_files`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("latestFirst", False).parquet(landing))


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def vehicle_positions(df: DataFrame) -> DataFrame:
    """Vehicle pings as kept in the master: agency without blank padding, NaN speed as null."""
    return df.withColumns({"agency": rstrip_ws("agency"), "speed": nan_to_null("speed")})


def append_stream(spark: SparkSession, landing: str, schema: StructType, target: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame] = vehicle_positions, max_files: int = 1) -> DataFrame:
    """Transform and append every landed row to ``target`` exactly once; returns the target."""
    stream = transform(landed(spark, landing, schema, max_files))
    _run(stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    return spark.read.parquet(target)


def unseen(batch: DataFrame, target: DataFrame | None, key: str, rows: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose key the target lacks. Only target keys within the batch's key range can match,
    so the target is filtered to that range first (exact, and Parquet statistics then skip older files). The range is
    read from ``rows``, the landed rows that ``batch`` is made of, so ``batch`` itself is computed only once."""
    if target is None:
        return batch
    lo, hi = rows.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return batch
    known = target.select(key).where(F.col(key).between(lo, hi))
    return batch.join(known, key, "left_anti")


def publish_calls_stream(spark: SparkSession, landing: str, schema: StructType, rules: DataFrame,
                         regions: DataFrame, streets: DataFrame, master: str, checkpoint: str,
                         max_files: int = 1, as_of: Callable[[], dt.datetime] = lambda: dispatch.AS_OF) -> DataFrame:
    """Publish calls as they land: per batch, the first-landed row of each id the master lacks is published
    and appended. Calls that are too recent at the time ``as_of()`` of a batch are kept for a later one. Returns the
    master."""
    salt = dispatch.mask_salt(spark)
    prepared = dispatch.prepare_rules(rules)
    layers = dispatch.prepare_layers(regions, streets)

    def batch(df: DataFrame, batch_id: int) -> None:
        recent = dispatch.too_recent(as_of())
        waiting = tables.read_current(spark, f"{master}/withheld")
        landed_calls = df.drop("notes")
        landed_calls = landed_calls if waiting is None else landed_calls.unionByName(waiting)
        due = landed_calls.where(~recent)
        calls = dispatch.first_row_per_id(due, latest=False)
        calls = unseen(calls, tables.read_batches(spark, f"{master}/published"), "incident_id", due)
        tables.append_batch(spark, f"{master}/published", dispatch.publication(calls, prepared, layers, salt))
        tables.rotate_snapshot(spark, f"{master}/withheld", landed_calls.where(recent).distinct())

    _run(landed(spark, landing, schema, max_files).writeStream.foreachBatch(batch)
         .option("checkpointLocation", checkpoint))
    return tables.read_batches(spark, f"{master}/published")


def upsert_issues_stream(spark: SparkSession, landing: str, schema: StructType, regions: DataFrame, master: str,
                         checkpoint: str, max_files: int = 1) -> DataFrame:
    """Upsert each micro-batch of polls into the master (rewriting only the id buckets the batch touches);
    returns the master."""
    def batch(df: DataFrame, batch_id: int) -> None:
        service_requests.upsert_polls(spark, df, regions, master)

    _run(landed(spark, landing, schema, max_files).writeStream.foreachBatch(batch)
         .option("checkpointLocation", checkpoint))
    return service_requests.read_master(spark, master)


def first_seen_stream(spark: SparkSession, landing: str, schema: StructType, target: str, checkpoint: str,
                      key: str = "id", ts: str = "fetched_at", value: str = "status", max_files: int = 1
                      ) -> DataFrame:
    """Admit each key once, from the earliest row of the first batch that has it; returns the target."""
    def batch(df: DataFrame, batch_id: int) -> None:
        first = df.groupBy(key).agg(F.min_by(F.struct(ts, value), F.struct(ts, value)).alias("_f")).select(
            key, F.col(f"_f.{ts}").alias("first_seen_at"), F.col(f"_f.{value}").alias(f"first_{value}"))
        first = unseen(first, tables.read_batches(spark, target), key, df)
        tables.append_batch(spark, target, first)

    _run(landed(spark, landing, schema, max_files).writeStream.foreachBatch(batch)
         .option("checkpointLocation", checkpoint))
    return tables.read_batches(spark, target)
