"""Keeping CPU-heavy row work spread over the cluster.

Geometry tests, masking and regex cleaning cost far more per row than scanning. A small landed table can
arrive as a single file with a single row group, hence a single task; ``spread`` then redistributes its rows
over the default parallelism before the heavy step. Scans that already have that many partitions (any table
of real size) are left as they are, so at scale it adds no shuffle.

Apply it to scans, not to results of shuffles: there the adaptive planner already sizes partitions, and
asking a shuffled plan for its partition count would run its earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan over the default parallelism when it has fewer partitions."""
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
