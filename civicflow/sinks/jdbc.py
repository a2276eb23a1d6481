"""Writing a cleaned result to an external database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_sink(df: DataFrame, url: str, table: str, if_exists: str = "append", batch_size: int = 10_000,
              properties: dict[str, str] | None = None) -> None:
    """Append to (``if_exists='append'``) or replace (``'overwrite'``) ``table``; each task writes its rows in
    batches of ``batch_size``, with ``truncate`` so a replace keeps the table's definition."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", "true").mode(if_exists))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
