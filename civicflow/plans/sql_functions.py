"""SQL access: scalar helpers and table functions callable from Spark SQL.

``register(spark, root)`` creates temporary views over the landed tables (plus the parcel centroids and the
parcel timeline) and temporary SQL functions over them. The functions are SQL-bodied, so Catalyst inlines
them into the calling query instead of calling out to Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from civicflow.catalog import read_table
from civicflow.functions import geo
from civicflow.plans import parcels

SCALARS = [
    # NaN (a missing value written by some loaders) to null.
    "CREATE OR REPLACE TEMPORARY FUNCTION handle_nan(x DOUBLE) RETURNS DOUBLE "
    "RETURN CASE WHEN isnan(x) THEN NULL ELSE x END",
    # Timestamp as portal date text, 'T' between date and time.
    "CREATE OR REPLACE TEMPORARY FUNCTION portal_date(ts TIMESTAMP_NTZ) RETURNS STRING "
    "RETURN replace(cast(ts AS STRING), ' ', 'T')",
    # Portal location text with five decimals; null when a coordinate is missing.
    "CREATE OR REPLACE TEMPORARY FUNCTION portal_location(lat DOUBLE, lon DOUBLE) RETURNS STRING "
    "RETURN CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN NULL ELSE "
    "concat('location (', cast(cast(lat AS DECIMAL(9,5)) AS STRING), ',', cast(cast(lon AS DECIMAL(9,5)) AS STRING), ')') END",
]


def register(spark: SparkSession, root: str) -> None:
    """Register the views ``parcels``, ``parcel_points``, ``parcel_timeline`` and the SQL functions."""
    read_table(spark, root, "parcels").createOrReplaceTempView("parcels")
    parcels.points(read_table(spark, root, "parcels")).createOrReplaceTempView("parcel_points")
    parcels.timeline(read_table(spark, root, "parcels"), read_table(spark, root, "tickets"),
                     read_table(spark, root, "case_actions")).createOrReplaceTempView("parcel_timeline")
    for stmt in SCALARS:
        spark.sql(stmt)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION search_parcels(q STRING) "
        "RETURNS TABLE (parcel_no STRING, address STRING, owner_name STRING) "
        "RETURN SELECT parcel_no, address, owner_name FROM parcels "
        "WHERE q IS NOT NULL AND instr(lower(parcel_no), lower(q)) > 0")
    x, y = geo.state_plane_sql("lon", "lat")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION search_radius(lat DOUBLE, lon DOUBLE, radius DOUBLE) "
        "RETURNS TABLE (parcel_no STRING, distance DOUBLE) "
        f"RETURN SELECT parcel_no, hypot(x - {x}, y - {y}) AS distance FROM parcel_points "
        f"WHERE hypot(x - {x}, y - {y}) <= radius")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION parcel_events(p STRING) "
        "RETURNS TABLE (event_type STRING, event_date DATE, description STRING, parcel_no STRING) "
        "RETURN SELECT event_type, event_date, description, parcel_no FROM parcel_timeline WHERE parcel_no = p")
