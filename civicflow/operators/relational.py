"""Relational idioms that Spark lacks as single operators: ordered "distinct on", per-key newest row,
dense surrogate numbering without a single-partition pass, reproducible shuffles and tagged unions.

Where Spark already has the operator (select, filter, isin, like, inner/left/semi/anti join, union, distinct)
the jobs call it directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(order: Column | str) -> Column:
    """Descending with nulls first: an undated row counts as the newest."""
    c = F.col(order) if isinstance(order, str) else order
    return c.desc_nulls_first()


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One whole row per key: the first under ``order`` (which should end in a unique tiebreak)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: list[str], order: str, tiebreak: list[Column] | None = None) -> DataFrame:
    """Newest row per key; a null ``order`` counts as newest."""
    return first_per_key(df, keys, [newest_first(order), *(tiebreak or [])])


def newest_by(value: Column, order: str, tiebreak: str) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order`` (null counts greatest), ties to the
    greatest ``tiebreak``. Works as one hash/sort aggregate, with partial aggregation before the shuffle."""
    key = F.struct(F.col(order).isNull().alias("_undated"), F.col(order).alias("_o"), F.col(tiebreak).alias("_t"))
    return F.max_by(value, key)


def keep_first_per_key(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Rows whose ``id_col`` is the lowest among rows with the same non-null ``key`` (all such rows when they
    share that id); every row with a null key is kept."""
    lows = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k"))
            .agg(F.min(id_col).alias("_low")))
    kept = df.join(lows, (F.col(key) == F.col("_k")) & (F.col(id_col) == F.col("_low")), "left_semi")
    return kept.unionByName(df.where(F.col(key).isNull()))


def surrogate_key(df: DataFrame, order: list[Column], name: str = "uniq") -> DataFrame:
    """Number rows 1..n without gaps in a total ``order``, without a single-partition window.

    The input is first materialized with a reliable checkpoint, so a per-row id is a fixed, deterministic
    final tiebreak: rows equal in ``order`` (exact repeats, even a third of all rows) can then be split across
    range partitions. Rows are range-partitioned and sorted within partitions, checkpointed again so partition
    contents are fixed, and each row's number is the count of rows in earlier partitions (a tiny
    per-partition table, broadcast) plus its position in its own partition.
    """
    spark = df.sparkSession
    base = df.checkpoint()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), base.rdd.getNumPartitions())
    base = base.withColumn("_tie", F.monotonically_increasing_id())
    keys = [*order, F.col("_tie")]
    ranged = base.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    fixed = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint()
    fixed = fixed.withColumn("_mid", F.monotonically_increasing_id())
    sizes = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"), "_first")
    numbered = fixed.join(F.broadcast(offsets), "_pid")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_mid", "_offset", "_first", "_tie"))


def seeded_order_key(seed: int, cols: list[str]) -> Column:
    """Pseudo-random but reproducible sort key of a row: a hash of the seed and the row's values."""
    return F.sha2(F.concat_ws("\u0001", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                                              for c in cols]), 256)


def shuffle_rows(df: DataFrame, seed: int, name: str = "position") -> DataFrame:
    """A reproducible random permutation 1..n of the rows, independent of partitioning and input order."""
    cols = df.columns
    keyed = df.withColumn("_shuffle_key", seeded_order_key(seed, cols))
    return surrogate_key(keyed, [F.col("_shuffle_key"), *[F.col(c) for c in cols]], name).drop("_shuffle_key")


def union_tagged(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union by column name with a literal source label; columns missing from a source are null."""
    tagged = [df.withColumn(tag, F.lit(label)) for label, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def exists_flag(df: DataFrame, other: DataFrame, on: str, out: str) -> DataFrame:
    """Adds boolean ``out``: whether ``df.on`` occurs in ``other.on`` (an IN-subquery used as a value)."""
    keys = other.select(F.col(on).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (df.join(keys, F.col(on) == F.col("_k"), "left")
              .withColumn(out, F.col("_k").isNotNull()).drop("_k"))


def scalar_lookup(df: DataFrame, dim: DataFrame, on: str, value: str, out: str) -> DataFrame:
    """Correlated scalar subquery: ``value`` of the single matching dimension row, null without a match; a key
    with several matching rows fails the job."""
    grouped = dim.groupBy(F.col(on).alias("_k")).agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
    checked = grouped.withColumn("_v", F.when(F.col("_n") > 1, F.raise_error(
        F.concat(F.lit(f"more than one {value} for {on} "), F.col("_k").cast("string")))).otherwise(F.col("_v")))
    return df.join(checked, F.col(on) == F.col("_k"), "left").withColumn(out, F.col("_v")).drop("_k", "_n", "_v")


def update_from(df: DataFrame, source: DataFrame, on: str, assignments: dict[str, Column]) -> DataFrame:
    """Overwrite columns of matched rows from one source row per key; row count unchanged.

    ``source`` must already hold one row per key (see ``first_per_key``); assignments may refer to source
    columns by name.
    """
    marked = source.withColumn("_matched", F.lit(True))
    joined = df.join(marked, on, "left")
    return joined.withColumns({c: F.when(F.col("_matched"), e).otherwise(F.col(c)) if c in df.columns
                               else F.when(F.col("_matched"), e) for c, e in assignments.items()}) \
        .select(*df.columns, *[c for c in assignments if c not in df.columns])
