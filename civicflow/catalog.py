"""Reading the landed source tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """The Parquet dataset path of a landed table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
               heavy: bool = False) -> DataFrame:
    """Scan one table. Selecting ``columns`` here lets the Parquet reader prune everything else.

    ``heavy`` marks a scan that feeds CPU-heavy row work, which is then spread over the default parallelism
    when the files give fewer partitions (see ``operators.parallel``)."""
    df = spark.read.parquet(table_path(root, name))
    df = df.select(*columns) if columns else df
    if heavy:
        from civicflow.operators.parallel import spread
        df = spread(df)
    return df
