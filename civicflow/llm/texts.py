"""Looking at the texts of a table in Python while their ids stay as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def look_at_texts(docs: DataFrame, look: Callable[[pd.Series], pd.DataFrame], found: str) -> DataFrame:
    """``id`` and the columns ``found`` that ``look`` gives for the texts of every row of ``docs(id, text)``.

    pandas would turn ids next to a null into floating-point numbers, which don't tell large ids apart, so it never gets them."""
    result = StructType.fromDDL(found)
    columns = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_pandas(look(batch.column("text").to_pandas()), columns, preserve_index=False)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *rows.columns], names=["id", *columns.names])

    return docs.select("id", "text").mapInArrow(run, StructType([docs.schema["id"], *result]))
