"""Drawing rows by a hash, so that a job that runs again draws the same ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drawn(share: Column | float, *columns: str) -> Column:
    """True for about ``share`` of all values of ``columns``. 53 bits decide, so a share of one in many billions works."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(2.0**53) < share
