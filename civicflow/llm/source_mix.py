"""Mixing sources to target weights without sorting.

Every document has a hash that decides its turn. A source's budget is met by taking whole copies of the source, then
the documents whose hash lies below a threshold. The threshold is found from histograms: sizes are summed by source
and hash bucket, the bucket in which the budget runs out is cut into finer buckets, and so on. Only that one bucket of
each source is looked at again, and in the end one comparison for each document applies the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.session import pinned

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BUCKET_BITS = 12
LEVELS = 4
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in order of their names, null last, weigh ``weights`` in turn and share the size of all. A target stops at
    ``most`` times its source's size, and the others share the excess by weight until none is above. With the sources
    ordered by the room that they have for their weight, those that stop come first: the share of a unit of weight is
    settled at the first source that has room for it, which two running sums show.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    whole = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    roomy = (sizes.withColumn("turn", F.row_number().over(by_name) - 1)
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int")))
             .withColumn("cap", (most * F.col("source_size")).cast("double"))
             .withColumn("room", F.col("cap") / F.col("weight")))
    stopped = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    unit = (F.sum("source_size").over(whole) - stopped) / sharing
    settled = roomy.withColumn("unit", unit).withColumn("unit", F.when(F.col("unit") <= F.col("room"), F.col("unit")))
    return settled.withColumn("unit", F.first("unit", ignorenulls=True).over(whole)).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("unit") * F.col("weight"), "cap")).alias("target"))


def _on_source(rows: DataFrame, table: DataFrame, sources: int) -> DataFrame:
    """Joins a table with one row a source, which is broadcast if it is small."""
    named = table.withColumnRenamed("source", "of_source")
    named = F.broadcast(named) if sources <= BROADCAST_SOURCES else named
    return rows.join(named, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def turn_hash(doc_id: str, text: str) -> Column:
    """The number that decides a document's turn; it depends on nothing but the row's id and text."""
    return F.expr(f"shiftrightunsigned(xxhash64({doc_id}, {text}), {64 - BUCKET_BITS * LEVELS})")


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_plan(rows: DataFrame) -> DataFrame:
    """``(source, source_size, target, whole, cut)`` from ``rows(source, size, turn)``: each row of a source is to be taken
    ``whole`` times, and once more if its ``turn`` is at most ``cut``.

    ``rows`` is read once for each of the ``LEVELS`` histograms and should be slim and pinned.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = pinned(source_targets(sizes))
    sources = targets.count()
    cuts = targets.select("source", F.expr("if(source_size = 0, 0, floor(target / source_size))").alias("whole"),
                          F.expr("if(source_size = 0, 0D, target - floor(target / source_size) * source_size)").alias("budget"),
                          F.lit(0).cast("long").alias("cut"))
    for level in range(LEVELS - 1, -1, -1):
        shift = BUCKET_BITS * level
        buckets = (_on_source(rows, cuts, sources).where(F.shiftright("turn", shift + BUCKET_BITS) == F.col("cut"))
                   .groupBy("source", "whole", "budget", F.shiftright("turn", shift).alias("bucket"))
                   .agg(F.sum("size").alias("held")))
        before = F.sum("held").over(Window.partitionBy("source").orderBy("bucket")) - F.col("held")
        ends = (buckets.withColumn("left", F.col("budget") - before).where("left >= 0")
                .groupBy("source", "whole").agg(F.max_by(F.struct("bucket", "left", "held"), "bucket").alias("end")))
        cuts = pinned(ends.select("source", "whole", F.col("end.left").alias("budget"), F.col("end.bucket").alias("cut"),
                                  F.col("end.held").alias("held")))
    ends = cuts.select("source", "whole", F.expr("if(2 * budget > held, cut, cut - 1)").alias("cut"))
    return pinned(targets.join(ends, targets["source"].eqNullSafe(ends["source"])).drop(ends["source"]))


def mix_sources(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` (how many times to take the row) to ``rows``, a table with ``source``
    and ``turn``, by one comparison for each row.

    A source comes as near to its target as whole documents allow; rows equal in id and text have the same turn and are
    taken together. Null is a source like any other, sources without words take nothing, and an empty table gives an empty
    result.
    """
    return (_on_source(rows, plan, plan.count())
            .withColumn("copies", (F.col("whole") + (F.col("turn") <= F.col("cut")).cast("int")).cast("int"))
            .drop("whole", "cut"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source"])
    rows = pinned(docs.select("doc_id", "source", word_count("text").alias("size"), turn_hash("doc_id", "text").alias("turn")))
    return mix_sources(rows, mix_plan(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` (with ``doc_id``, ``text`` and ``source``) as often as it is taken. Texts are
    filtered and repeated where they are read, not shuffled."""
    turn = turn_hash("doc_id", "text").alias("turn")
    plan = mix_plan(pinned(docs.select("source", word_count("text").alias("size"), turn)))
    taken = mix_sources(docs.select("source", turn, F.struct(*docs.columns).alias("row")), plan).where("copies > 0")
    return taken.select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
