"""Crime reports: two full extracts (generations) published as stably masked private, public and recent
views, plus partner extracts, serial numbers and report-number deduplication.

Published locations stay stable across generations: a crime id seen in the previous generation reuses its
earlier mask and region stamps exactly (carried forward by an equi-join on the id), and only unseen ids are
stamped and masked anew. The new generation is written completely before it is promoted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions import geo
from civicflow.functions.text import contains_any
from civicflow.functions.values import iso_text
from civicflow.operators import privacy, relational, tables
from civicflow.plans import dispatch
from civicflow.session import work_path
from civicflow.sinks import files

AS_OF = dt.date(2026, 7, 1)
RECENT_DAYS = 90
PARTNER_SINCE = dt.date(2025, 3, 1)
# Abbreviated offense descriptions and their published wording.
OFFENSE_WORDING = {"OUIL": "OPERATING UNDER THE INFLUENCE OF LIQUOR OR DRUGS"}
# Offender-relationship classes: ranked groups of two-digit relationship codes, first matching group wins.
RELATIONSHIP_CLASSES = [
    ("IPV", ["01", "02", "13", "33", "34", "24", "26", "32"]),
    ("DV", ["05", "10", "25", "07", "04", "11", "03", "09", "06", "08", "12", "20"]),
    ("OTH", ["23", "21", "22", "28", "29", "30", "18", "98", "99", "31"]),
]
STAMP_COLUMNS = ["block_id", "neighborhood", "council_district", "zip_code"]


def snapshot(reports: DataFrame, n: int) -> DataFrame:
    """The rows of one extract generation."""
    return reports.where(F.col("snapshot") == n)


def with_feet(df: DataFrame) -> DataFrame:
    """Adds the true point in feet, ``geox, geoy`` (reports store feet times 100; 0 when unknown)."""
    return df.withColumns({"geox": F.col("x100") / 100.0, "geoy": F.col("y100") / 100.0})


def mask_rows(rows: DataFrame, layers: dispatch.Layers, salt: str) -> DataFrame:
    """Stamps and masks each row from its own true point: adds ``x, y`` (masked feet) and the stamps."""
    stamped = dispatch.stamp_calls(with_feet(rows), layers)
    masked = dispatch.masked_points(stamped, layers, "crime_id", salt)
    return masked.withColumns({"x": F.col("_mask.x"), "y": F.col("_mask.y")}).drop("_mask", "_near", "_px", "_py")


def previous_masks(previous: DataFrame, layers: dispatch.Layers, salt: str) -> DataFrame:
    """One masked, stamped row per crime id of the previous generation (any one row of a repeated id)."""
    one = previous.groupBy("crime_id").agg(F.min(F.struct("x100", "y100")).alias("_p")).select(
        "crime_id", "_p.x100", "_p.y100")
    return mask_rows(one, layers, salt).select("crime_id", "x", "y", *STAMP_COLUMNS)


def carry_forward(current: DataFrame, known: DataFrame, layers: dispatch.Layers, salt: str) -> DataFrame:
    """Every current row with ``x, y`` and stamps: reused from ``known`` (one row per id) when the id is known,
    else stamped and masked from its own point. Adds ``reused``."""
    k = known.select("crime_id", *[F.col(c).alias(f"_k_{c}") for c in ["x", "y", *STAMP_COLUMNS]])
    old = current.join(k, "crime_id", "inner")
    old = old.withColumns({c: F.col(f"_k_{c}") for c in ["x", "y", *STAMP_COLUMNS]}).drop(
        *[f"_k_{c}" for c in ["x", "y", *STAMP_COLUMNS]]).withColumn("reused", F.lit(True))
    fresh = mask_rows(current.join(known.select("crime_id"), "crime_id", "left_anti"), layers, salt)
    fresh = fresh.drop("geox", "geoy").withColumn("reused", F.lit(False))
    return old.unionByName(fresh)


def incident_parts(df: DataFrame) -> DataFrame:
    """Adds ``_date`` and the published time fields from ``MM/DD/YYYY`` dates and ``HHMM`` times."""
    d = F.to_date(F.try_to_timestamp(F.col("incident_date"), F.lit("MM/dd/yyyy")))
    ok = d.isNotNull() & F.col("incident_time").rlike("^[0-9]{4}$")
    ts = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T"), F.substring("incident_time", 1, 2), F.lit(":"),
                  F.substring("incident_time", 3, 2), F.lit(":00.000"))
    return df.withColumns({
        "_date": d,
        "incident_timestamp": F.when(ok, ts),
        "day_of_week": F.when(ok, F.dayofweek(d)),
        "hour_of_day": F.when(ok, F.substring("incident_time", 1, 2).cast("int")),
        "year": F.when(ok, F.year(d)),
    })


def private_view(masked: DataFrame) -> DataFrame:
    """The located, masked private view of one generation's masked rows."""
    wording = F.col("offense_description")
    for abbr, words in OFFENSE_WORDING.items():
        wording = F.when(F.col("offense_description") == abbr, F.lit(words)).otherwise(wording)
    df = incident_parts(masked)
    ll = geo.wgs84_sql("x", "y")
    df = df.withColumns({"longitude": F.expr(ll[0]), "latitude": F.expr(ll[1])})
    return df.select(
        F.col("crime_id").cast("string").alias("crime_id"), "report_number",
        privacy.generalize_address("address").alias("address"), wording.alias("offense_description"),
        "offense_category", "state_offense_code", "incident_timestamp", "incident_time", "day_of_week",
        "hour_of_day", "year", "precinct", *STAMP_COLUMNS, "longitude", "latitude",
        iso_text("reported_at").alias("ibr_date"),
        geo.location_text(F.col("latitude"), F.col("longitude")).alias("location"))


def public_view(private: DataFrame) -> DataFrame:
    """Rows as published to the open-data portal."""
    return private.where(F.col("ibr_date").isNotNull())


def recent_view(masked: DataFrame, as_of: dt.date = AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    """Map view: public rows whose incident date lies in the ``days`` before ``as_of``."""
    d = F.to_date(F.try_to_timestamp(F.col("incident_date"), F.lit("MM/dd/yyyy")))
    start = as_of - dt.timedelta(days=days)
    rows = masked.where((d >= F.lit(start)) & (d < F.lit(as_of)))
    return public_view(private_view(rows)).select(
        "crime_id", "report_number", "offense_description", "offense_category", "incident_timestamp",
        "neighborhood", "council_district", "longitude", "latitude")


def publish_generation(spark: SparkSession, reports: DataFrame, layers: dispatch.Layers, salt: str, name: str
                       ) -> DataFrame:
    """Mask one generation against the current masked table ``name`` (if any), write it as the new
    generation, and rotate: current becomes old, new becomes current. Returns the new masked rows."""
    known = tables.read_current(spark, name)
    if known is None:
        masked = mask_rows(reports, layers, salt).drop("geox", "geoy").withColumn("reused", F.lit(False))
    else:
        one = known.groupBy("crime_id").agg(F.min(F.struct("x", "y", *STAMP_COLUMNS)).alias("_k")).select(
            "crime_id", "_k.*")
        masked = carry_forward(reports, one, layers, salt)
    return tables.rotate_snapshot(spark, name, masked)


def run_generations(spark: SparkSession, root: str) -> DataFrame:
    """Publish snapshot 1, then snapshot 2, into a fresh table; returns the current (second) generation."""
    reports = read_table(spark, root, "crime_reports", heavy=True)
    layers = dispatch.prepare_layers(read_table(spark, root, "map_regions"), read_table(spark, root, "street_segments"))
    salt = dispatch.mask_salt(spark)
    name = work_path(spark, "crime_incidents", uuid.uuid4().hex)
    publish_generation(spark, snapshot(reports, 1), layers, salt, name)
    return publish_generation(spark, snapshot(reports, 2), layers, salt, name)


def relationship_class(col: str = "relation_codes") -> F.Column:
    """Class of the offender relationship from a comma list of ordinal digit plus two-digit code."""
    s = F.regexp_replace(F.regexp_replace(F.col(col), ",[1-9]", ","), "^1", "")
    out = F.col(col)
    for label, codes in reversed(RELATIONSHIP_CLASSES):
        out = F.when(contains_any(s, codes), F.lit(label)).otherwise(out)
    return out


# ---- queries over a folder of landed tables -------------------------------------------------------------

def crime_incident_private(spark: SparkSession, root: str) -> DataFrame:
    """The current crime snapshot as the located, stably masked private view."""
    return private_view(run_generations(spark, root))


def crime_incident_public(spark: SparkSession, root: str) -> DataFrame:
    """The public cut of the private crime view: reported incidents only."""
    return public_view(crime_incident_private(spark, root))


def crime_incident_recent(spark: SparkSession, root: str) -> DataFrame:
    """Public crime rows of the 90 days before the as-of date, for the map."""
    return recent_view(run_generations(spark, root))


def crime_new_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Current-snapshot incidents whose id the previous snapshot lacks."""
    reports = read_table(spark, root, "crime_reports")
    return (snapshot(reports, 2).join(snapshot(reports, 1).select("crime_id"), "crime_id", "left_anti")
            .select("crime_id", "report_number", "address", "reported_at"))


def incident_mask_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    """Masked points and stamps of current incidents, reused for ids already published."""
    reports = read_table(spark, root, "crime_reports", heavy=True)
    layers = dispatch.prepare_layers(read_table(spark, root, "map_regions"), read_table(spark, root, "street_segments"))
    salt = dispatch.mask_salt(spark)
    known = previous_masks(snapshot(reports, 1), layers, salt)
    out = carry_forward(snapshot(reports, 2), known, layers, salt)
    return out.select("crime_id", "x", "y", *STAMP_COLUMNS, "reused")


def incident_serial_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Current-snapshot rows numbered 1 to n in a stable total order."""
    rows = snapshot(read_table(spark, root, "crime_reports"), 2).select("crime_id", "report_number", "reported_at")
    order = [F.col("crime_id").asc_nulls_first(), F.col("reported_at").asc_nulls_first(),
             F.col("report_number").asc_nulls_first()]
    return relational.surrogate_key(rows, order, "uniq").select("uniq", "crime_id", "report_number", "reported_at")


def report_number_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One current report per report number (lowest crime id); unnumbered rows kept."""
    rows = snapshot(read_table(spark, root, "crime_reports"), 2)
    return relational.keep_first_per_key(rows, "report_number", "crime_id").select(
        "crime_id", "report_number", "address", "offense_description", "reported_at")


def partner_incidents(reports: DataFrame, since: dt.date = PARTNER_SINCE) -> DataFrame:
    """Unmasked current incidents since a date with the ranked offender-relationship class."""
    rows = snapshot(reports, 2)
    d = F.to_date(F.try_to_timestamp(F.col("incident_date"), F.lit("MM/dd/yyyy")))
    rows = rows.where(d >= F.lit(since))
    return rows.select("crime_id", "report_number", "address", "incident_date", "incident_time",
                       "offense_description", "state_offense_code", (F.col("x100") / 100.0).alias("x"),
                       (F.col("y100") / 100.0).alias("y"),
                       relationship_class().alias("ranked_relationship")).distinct()


def partner_incident_extract(spark: SparkSession, root: str) -> DataFrame:
    """Unmasked current incidents for a research partner, also written as a CSV file with a header."""
    out = partner_incidents(read_table(spark, root, "crime_reports"))
    files.csv_export(out, work_path(spark, "partner_incidents", uuid.uuid4().hex))
    return out
