"""Reading departmental database tables over JDBC, in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: list[str] | None = None, where: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` with an optional column list and predicate.

    With ``partition_column`` and bounds, the read is split into ``partitions`` range queries that run in
    parallel; the column list and predicate are pushed into the generated SQL by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    df = reader.load()
    if columns:
        df = df.select(*columns)
    if where:
        df = df.where(F.expr(where))
    return df
