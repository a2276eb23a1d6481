"""Splitting documents into shards of nearly equal size, with equal texts next to each other.

Documents are ordered by a hash of their text. Boundaries are chosen as quantiles of a sample in which a document's
chance grows with its size, and cut the order into many more ranges than there are shards. What each range holds is then
summed exactly. A range that holds too much is subdivided by text, so that equal texts still share a shard; only the copies of a
text that are large for a shard by themselves are spread. Consecutive ranges fill one shard after the other.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.llm.sampling import drawn
from civicflow.session import pinned

SHARDS = 40
RANGES = 64            # ranges a shard
SAMPLE = 20            # sampled documents a range
OVERFULL = 4           # fair shares that a range may hold before it is subdivided
SPREAD_SHARE = 0.25    # of a shard; rows equal in key are spread if they hold more
SPREAD_ROWS = 1_000_000  # that one task may number; rows equal in key are spread if there are more
OVERHEAD_BYTES = 16    # of a stored document, beside its text


def shard_by_size(rows: DataFrame, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to ``rows(key double, size long)``.

    ``rows`` is read several times and should be slim and pinned. Shards are equal in size up to a few ranges, or up to
    one row where a row is larger than that. Rows equal in ``key`` stay together unless they hold more than a quarter of a shard
    or are more than a million. Keys are never null; an empty table gives an empty result.
    """
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    many = shards * ranges
    steps = F.array(*[F.lit(i / many) for i in range(1, many)])
    splitters = rows.where(drawn(F.col("size") * (SAMPLE * many / max(total, 1)), "_row")).agg(F.percentile_approx("key", steps, 10 * many)).first()[0] or [0.0]
    ranged = Bucketizer(splits=[-float("inf"), *sorted(set(splitters)), float("inf")], inputCol="key",
                        outputCol="_range").transform(rows)

    fair, some = max(total / many, 1), max(count / many, 1)
    parts = (ranged.groupBy("_range").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
             .select("_range", F.expr(f"cast(greatest(1, if(b > {OVERFULL * fair}D, ceil(b / {fair}D), 1),"
                                      f" if(n > {OVERFULL * some}D, ceil(n / {some}D), 1)) as int)").alias("_parts")))
    # at most a few rows for each of the ranges, whatever the size of the table
    ranged = ranged.join(F.broadcast(parts), "_range")
    spread = ranged.where("_parts > 1").groupBy("key").agg(F.sum("size").alias("b"), F.count("*").alias("n")).where(
        f"b > {SPREAD_SHARE * total / shards}D or n > {SPREAD_ROWS}").select("key", F.lit(True).alias("_spread"))
    placed = (ranged.join(F.broadcast(spread), "key", "left")
              .withColumn("_part", F.expr("cast(if(_spread, _parts + pmod(xxhash64(_row), _parts), pmod(xxhash64(key), _parts)) as int)"))
              .drop("_parts", "_spread"))
    held = placed.groupBy("_range", "_part").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = held.withColumn("_sum", F.sum("b").over(before)).withColumn(
        "shard", F.expr(f"cast(least({shards - 1}, floor((_sum - b / 2) * {shards} / {max(total, 1)}D)) as int)"))
    inside = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = filled.withColumn("_start", F.sum("n").over(inside) - F.col("n")).select("_range", "_part", "shard", "_start")
    order = Window.partitionBy("_range", "_part").orderBy("key", "_row")
    return (placed.withColumn("_place", F.row_number().over(order) - 1).join(F.broadcast(starts), ["_range", "_part"])
            .withColumn("slot", F.col("_start") + F.col("_place"))
            .drop("_row", "_range", "_part", "_start", "_place"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, the shards being equal in bytes."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    rows = pinned(docs.select(
        "doc_id", F.expr(f"cast(coalesce(octet_length(text), 0) + {OVERHEAD_BYTES} as long)").alias("size"),
        F.expr("crc32(cast(coalesce(text, '') as binary))").alias("text_crc32"),
        F.expr("cast(shiftrightunsigned(xxhash64(text), 11) as double)").alias("key")))
    return shard_by_size(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
