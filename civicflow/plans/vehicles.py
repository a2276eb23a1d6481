"""Vehicle position pings: the partner extract of police-agency positions, appended by id high-water mark."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.operators import tables
from civicflow.session import work_path
from civicflow.sinks import files
from civicflow.functions.values import ntz
from civicflow.sources import incremental

POLICE_AGENCY = "PLC "  # as stored, blank padding included
PARTNER_SINCE = dt.datetime(2025, 3, 1)


def partner_positions(log: DataFrame, mark=None, agency: str = POLICE_AGENCY,
                      since: dt.datetime = PARTNER_SINCE) -> DataFrame:
    """Police-agency vehicle positions since a date, above an id mark, without receipt time."""
    rows = incremental.above_mark(log, "log_id", mark)
    rows = rows.where((F.col("agency") == agency) & (F.col("logged_at") >= ntz(since)))
    return rows.drop("received_at")


def export_partner_positions(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Add the positions above the extract's largest log_id to the extract and its CSV files; returns them."""
    mark = incremental.high_water_mark(tables.read_batches(spark, f"{folder}/master"), "log_id")
    return files.export_batches(spark, partner_positions(log, mark), folder)


def partner_vehicle_extract(spark: SparkSession, root: str) -> DataFrame:
    """Police vehicle positions appended to a master and a partner CSV by id mark."""
    return export_partner_positions(spark, read_table(spark, root, "vehicle_log"),
                                    work_path(spark, "partner_vehicles", uuid.uuid4().hex))
