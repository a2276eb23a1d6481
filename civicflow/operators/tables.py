"""Table maintenance on immutable files: each change returns a new DataFrame, and persistent tables move
forward in numbered generations.

A generation is a Parquet folder ``<table>/gen=NNNNNN`` written by one Spark job; Spark's committer writes
``_SUCCESS`` only after every task has committed, so readers take the newest generation that has it, a
half-written generation is never read, and the previous generation stays readable as the old table.

Large tables that change a little at a time are kept by key range instead: a change writes the ranges that it touches to
a new folder, and a small list, itself kept in generations, says where each range is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators.quality import observe_nulls


# ---- row-level changes (each a single projection or join) ----------------------------------------------

def alter_columns(df: DataFrame, add: dict[str, Column] | None = None, rename: dict[str, str] | None = None,
                  retype: dict[str, Column] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Add columns that are absent (with a default), rename, retype by expression, drop those present."""
    out = df
    if add:
        out = out.withColumns({c: e for c, e in add.items() if c not in out.columns})
    if rename:
        out = out.withColumnsRenamed({a: b for a, b in rename.items() if a in out.columns})
    if retype:
        out = out.withColumns(retype)
    if drop:
        out = out.drop(*[c for c in drop if c in out.columns])
    return out


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Conditional assignment; every right-hand side sees the old row (one ``withColumns``)."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)) if c in df.columns else F.when(hit, e)
                           for c, e in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is null stay, as in SQL ``DELETE``."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def append_rows(master: DataFrame, delta: DataFrame) -> DataFrame:
    """``INSERT … SELECT`` by column name; columns the delta lacks are null."""
    return master.unionByName(delta, allowMissingColumns=True)


def upsert_by_key(master: DataFrame, delta: DataFrame, key: list[str]) -> DataFrame:
    """Master rows whose key is not in the delta, plus the whole delta (duplicates included)."""
    return master.join(delta.select(*key).distinct(), key, "left_anti").unionByName(delta)


def new_rows(master: DataFrame, delta: DataFrame, key: list[str]) -> DataFrame:
    """Delta rows whose (non-null) key the master lacks."""
    return delta.dropna(subset=key).join(master.select(*key), key, "left_anti").select(*delta.columns)


def insert_new_only(master: DataFrame, delta: DataFrame, key: list[str]) -> DataFrame:
    """Master plus delta rows whose (non-null) key the master lacks, so first-seen values are kept."""
    return master.unionByName(new_rows(master, delta, key))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by name of several frames; missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def create_table(spark: SparkSession, path: str, columns: str, rows: DataFrame | None = None) -> DataFrame:
    """Create a table from its declared ``columns``, empty or holding ``rows``, and return it as read back. Rows are matched by name and
    cast to the declared types; columns that they lack are null. Fails if there is a table at ``path`` already."""
    empty = spark.createDataFrame([], columns)
    if rows is not None:
        rows = rows.select(*[(F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in empty.schema])
    (empty if rows is None else rows).write.parquet(path)
    return spark.read.schema(empty.schema).parquet(path)


# ---- generations ------------------------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def generations(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    """``(number, committed)`` of every generation folder of ``table``, ascending."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("gen="):
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[4:]), bool(done)))
    return sorted(out)


def complete(spark: SparkSession, path: str) -> bool:
    """Whether the files under ``path`` were written completely."""
    fs, p = _fs(spark, path)
    return bool(fs.isFile(p) or fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def generation_path(table: str, n: int) -> str:
    """Folder of generation ``n`` of a table."""
    return f"{table}/gen={n:06d}"


def read_current(spark: SparkSession, table: str, back: int = 0) -> DataFrame | None:
    """The newest committed generation (``back=1``: the one before it, the old table), or None."""
    done = [n for n, ok in generations(spark, table) if ok]
    if len(done) <= back:
        return None
    return spark.read.parquet(generation_path(table, done[-1 - back]))


def rotate_snapshot(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next generation of ``table``; once committed it is current and the former current
    generation is the old one. Returns the new generation as read back."""
    gens = generations(spark, table)
    n = (gens[-1][0] + 1) if gens else 1
    path = generation_path(table, n)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def append_batch(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Add ``df`` to an append-only table as its next numbered batch; returns the batch as read back.

    A batch counts once its write is complete, so what a stopped run leaves behind is never read."""
    return rotate_snapshot(spark, table, df)


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """All complete batches of an append-only table, or None before the first."""
    paths = [generation_path(table, n) for n, done in generations(spark, table) if done]
    return spark.read.parquet(*paths) if paths else None


# ---- tables kept by key range -----------------------------------------------------------------------------

KEYS_A_RANGE = 100_000


def _range_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """Where the rows of each key range are."""
    current = read_current(spark, f"{table}/folders")
    return {r["key_range"]: r["folder"] for r in current.collect()} if current is not None else {}


def _write_ranges(spark: SparkSession, table: str, rows: DataFrame, key: str, width: int) -> dict[str, str]:
    """Write ``rows`` to a new folder by key range; returns where each range is. Rows without a key have their own."""
    folder = f"{table}/ranges/{uuid.uuid4().hex}"
    ranged = rows.withColumn("key_range", F.floor(F.col(key) / F.lit(width)).cast("long"))
    ranged.hint("rebalance", "key_range").write.partitionBy("key_range").parquet(folder)
    fs, path = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return {name: f"{folder}/{name}" for name in names if name.startswith("key_range=")}


def read_ranges(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows of a table kept by key range, or None before the first."""
    folders = _range_folders(spark, table)
    return spark.read.parquet(*folders.values()) if folders else None


def merge_ranges(spark: SparkSession, table: str, rows: DataFrame, key: str,
                 merge: Callable[[DataFrame, DataFrame], DataFrame], width: int = KEYS_A_RANGE,
                 required: list[str] | None = None) -> DataFrame:
    """Merge ``rows`` into a table kept by ranges of the numeric ``key``, ``width`` keys each; returns the table.

    ``rows`` is computed once, as it is written. ``merge(old, new)`` then sees only ranges that the table has and ``rows``
    touches; other ranges are neither read nor written. The new ranges count from the moment that the list of folders is
    replaced, so a stop leaves the old table whole. Nulls in the ``required`` columns are counted during the write, and
    if there are any the table stays as it was and ``ValueError`` names them. The columns of ``rows`` must not include
    ``key_range``.
    """
    counted, nulls = observe_nulls(rows, required or [])
    new = _write_ranges(spark, table, counted, key, width)
    missing = {c: n for c, n in nulls().items() if n} if new else {}
    if missing:
        raise ValueError(f"required values are missing: {missing}")
    old = _range_folders(spark, table)
    both = sorted(new.keys() & old.keys())
    if both:
        merged = merge(spark.read.parquet(*[old[r] for r in both]), spark.read.parquet(*[new[r] for r in both]))
        new |= _write_ranges(spark, table, merged, key, width)
    if new:
        rotate_snapshot(spark, f"{table}/folders", spark.createDataFrame(sorted((old | new).items()), "key_range string, folder string"))
    current = read_ranges(spark, table)
    return spark.createDataFrame([], rows.schema) if current is None else current
