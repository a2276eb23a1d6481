"""Located directories: an address list filtered, geocoded against the parcel roll and published; and the
consolidation of many hand-kept survey sheets into one geocoded table without junk rows."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions import geo
from civicflow.functions.text import address_key, collapse_ws, header_strict
from civicflow.operators import tables
from civicflow.operators.relational import union_tagged
from civicflow.plans.parcels import geocode_addresses
from civicflow.session import work_path
from civicflow.sinks import publish
from civicflow.sources.schema import strict_name

DIRECTORY_FIELDS = [
    publish.Field("case_no", "string", "Case Number", "text"),
    publish.Field("address", "string", "Address", "text"),
    publish.Field("case_status", "string", "Status", "text"),
    publish.Field("parcel_no", "string", "Parcel Number", "text"),
    publish.Field("longitude", "double", "Longitude", "number"),
    publish.Field("latitude", "double", "Latitude", "number"),
    publish.Field("location", "string", "Location", "location"),
]


def locate(df: DataFrame, address: str, parcels: DataFrame) -> DataFrame:
    """Adds ``parcel_no, x, y, longitude, latitude, location`` by geocoding ``address`` against the parcel
    roll (each distinct address once); misses keep nulls."""
    keyed = df.withColumn("address_key", address_key(address))
    found = geocode_addresses(keyed, parcels).drop("address_key")
    lon, lat = geo.wgs84_sql("x", "y")
    found = found.withColumns({"longitude": F.expr(lon), "latitude": F.expr(lat)})
    return found.withColumn("location", geo.location_text(F.col("latitude"), F.col("longitude")))


def located_directory(listing: DataFrame, keep: Column, address: str, parcels: DataFrame) -> DataFrame:
    """Rows of ``listing`` passing ``keep`` with a non-blank address, geocoded, conformed to the directory's
    declared schema."""
    rows = tables.delete_where(listing.where(keep), F.col(address).isNull() | (collapse_ws(address) == ""))
    return publish.conform(locate(rows.withColumn("address", collapse_ws(address)), "address", parcels),
                           DIRECTORY_FIELDS, row_id="case_no")


def geocoded_directory(spark: SparkSession, root: str) -> DataFrame:
    """Directory of dangerous-building cases, one row per case, located by address and published whole."""
    actions = read_table(spark, root, "case_actions", ["case_no", "case_type", "case_status", "case_address"])
    cases = (actions.where(F.col("case_type") == "DANGEROUS BUILDING").groupBy("case_no")
             .agg(F.min(F.struct("case_status", "case_address")).alias("_c"))
             .select("case_no", "_c.case_status", F.col("_c.case_address").alias("case_address")))
    directory = located_directory(cases, F.lit(True), "case_address", read_table(spark, root, "parcels"))
    return publish.replace_table(spark, work_path(spark, "directory", uuid.uuid4().hex), directory)


# ---- survey sheets ---------------------------------------------------------------------------------------

SURVEY_COLUMNS = ["case_no", "address", "action", "created"]


def repeated_header(titles: list[str]) -> Column:
    """True for rows whose filled cells all repeat the title of their column, compared as safe names."""
    return reduce(and_, [F.coalesce(F.nullif(header_strict(collapse_ws(F.col(f"`{t}`").cast("string"))), F.lit(""))
                                    == strict_name(t), F.lit(True)) for t in titles], F.lit(True))


def consolidate_sheets(sheets: dict[str, DataFrame], mappings: dict[str, dict[str, str]], parcels: DataFrame
                       ) -> DataFrame:
    """Unify survey sheets whose columns differ by name: each sheet's columns are renamed by its mapping
    (missing ones become null), rows are tagged with their sheet, junk rows (no address, or the sheet's own
    header repeated) are dropped, dates are typed, and each address is geocoded once against the parcel roll."""
    aligned = {}
    for label, df in sheets.items():
        mapping = mappings[label]
        rows = tables.delete_where(df, repeated_header([c for c in df.columns if c in mapping or c in SURVEY_COLUMNS]))
        renamed = tables.alter_columns(rows, rename=mapping)
        aligned[label] = renamed.select(*[F.col(c) if c in renamed.columns else F.lit(None).cast("string").alias(c)
                                          for c in SURVEY_COLUMNS])
    rows = union_tagged(aligned, "sheet")
    junk = (F.col("address").isNull() | (collapse_ws("address") == "") |
            (F.upper(collapse_ws("address")) == "ADDRESS") | F.col("case_no").isNull())
    rows = tables.delete_where(rows, junk)
    rows = tables.alter_columns(rows, retype={"created": F.col("created").try_cast("timestamp_ntz"),
                                              "address": collapse_ws("address")})
    return locate(rows, "address", parcels).drop("x", "y")
