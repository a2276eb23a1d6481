"""Bringing every block of one table together with every block of another."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(rows: pa.RecordBatch) -> bytes:
    """Rows as one binary value that keeps their types."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpacked(block: bytes) -> pa.Table:
    """The rows that ``packed`` made one value of."""
    return pa.ipc.open_stream(block).read_all().combine_chunks()


def in_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """All rows, at most ``size`` in a value of the only column ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({name: [packed(batch.slice(i, size)) for i in range(0, len(batch), size)]})
    return rows.mapInArrow(run, f"`{name}` binary")


def block_pairs(data: DataFrame, asked: DataFrame, blocks: int, share: float, on: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``data`` beside every row of ``asked`` (with equal ``on``), where both are tables of blocks.

    The cells of a grid share out the pairs: its rows share ``data``, its columns ``asked``, and a task streams the pairs of its
    cells. ``blocks`` is the number of rows of ``data`` and ``share`` the size of ``asked`` relative to it; the grid is shaped so
    that as little as possible is copied. The columns of ``asked`` must not depend on the order in which it was computed.
    """
    cells = min(int(data.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks) or 1
    columns = min(cells, max(1, round((cells * share) ** 0.5)))
    rows = -(-cells // columns)
    data = data.withColumn("_row", F.pmod(F.xxhash64(*data.columns), F.lit(rows))).withColumn(
        "_column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))))
    asked = asked.withColumn("_column", F.pmod(F.xxhash64(*asked.columns), F.lit(columns))).withColumn(
        "_row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
    return data.join(asked, [*on, "_row", "_column"]).drop("_row", "_column")
