"""Building permits and licenses: five trade-permit feeds as one register, permit cases by view, and who holds a license."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions import geo
from civicflow.functions.text import address_key, clean_parcel_number, collapse_ws, join_text, rstrip_ws
from civicflow.functions.values import iso_text_seconds, nan_to_null
from civicflow.operators.relational import union_tagged
from civicflow.plans import geocoding
from civicflow.plans.dispatch import AS_OF
from civicflow.plans.parcels import geocode_addresses, with_centroid
from civicflow.plans.trades import TRADES
from civicflow.session import pinned
from civicflow.sources.feeds import code_labels, decoded, feed

REVIEW_CODES = ["020", "030", "385"]
DISMANTLE_ACTIONS = ["Final Grade Inspection", "Open Hole Demo Inspection", "Winter Grade Inspection"]
ACTIONS_AFTER = dt.datetime(2014, 1, 1)


def known_parcel(df: DataFrame, dirty: str, parcels: DataFrame, out: str = "parcel_no") -> DataFrame:
    """Adds ``out``: the cleaned parcel number if the parcel roll has it, else null."""
    known = parcels.select(F.col("parcel_no").alias("_known")).where("_known is not null").distinct()
    return (df.withColumn("_clean", clean_parcel_number(dirty)).join(known, F.col("_clean") == F.col("_known"), "left")
            .withColumn(out, F.col("_known")).drop("_clean", "_known"))


def place_permits(permits: DataFrame, parcels: DataFrame, streets: DataFrame) -> DataFrame:
    """Adds ``location`` from the first source that knows one: the permit's known parcel, a parcel with its address, or the house
    number on the street that the address means."""
    number, street = geocoding.split_address("site_address")
    centres = with_centroid(parcels.where("parcel_no is not null and shape is not null")).groupBy(F.col("parcel_no").alias("permit_parcel")).agg(
        F.min(F.struct("x", "y")).alias("_parcel"))
    rows = geocode_addresses(permits.withColumn("address_key", address_key("site_address")), parcels).withColumn("_roll", F.struct("x", "y"))
    rows = rows.drop("address_key", "parcel_no", "x", "y").join(centres, "permit_parcel", "left")
    rows = geocoding.street_locations(rows.withColumns({"street_number": number, "street_name": street}), streets)
    known = F.coalesce("_parcel", F.when(F.col("_roll.x").isNotNull(), F.col("_roll")), F.struct("x", "y"))
    lon, lat = geo.wgs84_sql("_at.x", "_at.y")
    return rows.withColumn("_at", known).withColumn("location", geo.location_text(F.expr(lat), F.expr(lon)))


def permit_register(spark: SparkSession, root: str) -> DataFrame:
    """Every different trade permit of five feeds, with its trade, the meaning of its use code, known parcel and location."""
    def trade(name: str) -> DataFrame:
        issued, work, use, zoning = TRADES[name]
        rows = feed(spark, root, "building_records", f"trade_{name}")
        owner = join_text(" ", "owner_first_name", "owner_last_name") if "owner_last_name" in rows.columns else F.col("owner_name")
        return rows.select(
            "permit_no", F.col(issued).alias("issued_at"), F.col("permit_expire").alias("expires_at"),
            F.col("permit_completed").alias("completed_at"), "permit_status", collapse_ws("site_address").alias("site_address"),
            F.col("parcel_no").alias("parcel_dirty"), F.col(work).alias("work"), F.col(use).alias("use_code"),
            F.col(zoning).alias("zoning"), nan_to_null("floor_area").alias("floor_area"),
            nan_to_null("amount_due").alias("amount_due"), owner.alias("owner_name"),
            collapse_ws("owner_address").alias("owner_address"), "contractor_name").distinct()

    parcels = read_table(spark, root, "parcels", ["parcel_no", "address", "shape"])
    permits = pinned(union_tagged({name: trade(name) for name in TRADES}, "trade"))
    uses = code_labels(spark, root, "building_records", "permit_use")
    placed = place_permits(known_parcel(permits, "parcel_dirty", parcels, "permit_parcel"), parcels, read_table(spark, root, "street_segments"))
    placed = decoded(placed, uses, {"use": F.col("use_code")})
    return placed.select("trade", "permit_no", *[iso_text_seconds(c).alias(c) for c in ("issued_at", "expires_at", "completed_at")],
                         "permit_status", "site_address", F.col("permit_parcel").alias("parcel_no"), "work",
                         "use", "zoning", "floor_area", "amount_due", "owner_name",
                         "owner_address", "contractor_name", "location")


def permit_case_views(spark: SparkSession, root: str) -> DataFrame:
    """Plan reviews and dismantling inspections by action, building and right-of-way cases, with costs and fees."""
    details = feed(spark, root, "building_records", "permit_details").groupBy("case_no").agg(
        F.max("permit_type").alias("permit_type"), nan_to_null(F.max("estimated_cost")).alias("estimated_cost"))
    fees = feed(spark, root, "building_records", "permit_fees").groupBy("case_no").agg(
        F.max("amount_due").alias("amount_due"), F.lit(True).alias("has_fee"))
    cases = known_parcel(feed(spark, root, "building_records", "permit_cases"), "parcel_dirty",
                         read_table(spark, root, "parcels", ["parcel_no"]))
    cases = (cases.withColumn("address", join_text(" ", "street_number", "street_prefix", "street_name"))
             .join(details, "case_no", "left").join(fees, "case_no", "left"))
    actions = (feed(spark, root, "building_records", "permit_actions").where(F.col("done_at") > F.lit(ACTIONS_AFTER).cast("timestamp_ntz"))
               .select("case_no", "action_code", rstrip_ws("description").alias("action"), "done_at"))
    reviews = actions.where(F.col("action_code").isin(REVIEW_CODES)).select("case_no", "action", "done_at").distinct()
    views = {
        "plan_review": cases.where("case_type in ('PRV', 'BLD') and has_fee").join(reviews, "case_no"),
        "dismantle": cases.where("parcel_no is not null").join(actions.where(F.col("action").isin(DISMANTLE_ACTIONS)), "case_no"),
        "building": cases.where("case_type = 'BLD' and parcel_no is not null").withColumn("done_at", F.col("issued_at")),
        "right_of_way": cases.where("case_type = 'ENG'").withColumn("done_at", F.col("issued_at")),
    }
    return union_tagged(views, "view").select(
        "view", "case_no", "action", iso_text_seconds("done_at").alias("event_date"), "address", "parcel_no", "permit_type",
        "estimated_cost", "amount_due")


def license_register(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Business licenses, and contractors whose registration has not expired at ``as_of`` with their latest company name."""
    table = "building_records"
    business = known_parcel(feed(spark, root, table, "business_licenses"), "parcel_dirty", read_table(spark, root, "parcels", ["parcel_no"]))
    business = decoded(business, code_labels(spark, root, table, "business_license"), {"license_type": F.col("license_code")})
    names = (feed(spark, root, table, "contractor_names").where("role_type = 'CON' and is_primary = 'Y'")
             .withColumn("company", F.trim(join_text(", ", "first_name", "last_name")))
             .groupBy("person_id").agg(F.max_by("company", F.struct("updated_at", "company")).alias("name")))
    contractors = feed(spark, root, table, "contractors").where(
        (F.col("role_type") == "CON") & (F.col("expires_at") >= F.lit(as_of).cast("timestamp_ntz"))).join(names, "person_id", "left")
    contractors = decoded(contractors, code_labels(spark, root, table, "contractor_license"), {"license_type": F.col("license_code")})
    return union_tagged({
        "business": business.select(
            "license_no", F.col("business_name").alias("name"), join_text(" ", "owner_first_name", "owner_last_name").alias("holder"),
            "license_type", join_text(" ", "street_number", "street_prefix", "street_name").alias("address"), "parcel_no",
            iso_text_seconds("issued_at").alias("issued_at")),
        "contractor": contractors.select(
            "license_no", "name", F.col("master_name").alias("holder"), "license_type",
            iso_text_seconds("expires_at").alias("expires_at")),
    }, "register")
