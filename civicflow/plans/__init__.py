"""Publication jobs composed from the operators, one module per source domain.

Each job is a function of input DataFrames and parameters; each also has a thin form taking
``(spark, root)``, where ``root`` is a folder holding one Parquet dataset per landed table. Where a job's
result can be stated in SQL, a ``.sql`` file of the same name beside the module states it independently.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The independent SQL statement of what job ``name`` returns (DuckDB dialect, tables as views)."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
