"""Food safety: inspected establishments, their inspections with compliance, and every finding spelled out."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions.text import decode_values, like_any, replace_first, standardize_org
from civicflow.functions.values import closed_months, iso_text_seconds
from civicflow.plans import geocoding
from civicflow.plans.directory import locate
from civicflow.plans.dispatch import AS_OF
from civicflow.sources.feeds import code_key, code_labels, decoded, feed

TABLE = "food_records"
PUBLISHED_FROM = dt.datetime(2016, 8, 1)
UNPUBLISHED_TYPES = ["Compliance Insp.", "Compliance Insp./FO", "Other", "Site Check", "Vending", "STFU Operational", "CoO Site Check"]
COMPLAINTS = ["%FBI%", "%Food Borne%"]
LICENSE_TYPES = {"SFE": "Fixed Establishment", "SMC": "Mobile Food Commissary", "SST": "Special Transitory Food Unit"}
VIOLATION_TYPES = {"P": "Priority", "F": "Foundation", "C": "Core"}
YES_NO = {"true": "Yes", "false": "No"}


def published_inspections(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Inspections of published types in whole months up to ``as_of``, with the name of the establishment if it is known."""
    types = code_labels(spark, root, TABLE, "inspection_type")
    establishments = feed(spark, root, TABLE, "establishments").select("establishment_id", "name").distinct()
    rows = feed(spark, root, TABLE, "inspections").where(closed_months("inspected_at", PUBLISHED_FROM, as_of))
    rows = decoded(rows, types, {"type": code_key("type_key")}).where(~F.col("type").isin(UNPUBLISHED_TYPES))
    return rows.join(establishments, "establishment_id", "left").select(
        "inspection_id", "establishment_id", "name", iso_text_seconds("inspected_at").alias("inspection_date"),
        F.when(like_any("type", COMPLAINTS), "Complaint").otherwise(F.col("type")).alias("inspection_type"), "inspector_code")


def food_inspections(spark: SparkSession, root: str) -> DataFrame:
    """Published inspections of known establishments with their findings by severity; in compliance are those whose
    critical findings are all corrected."""
    def many(condition: str) -> Column:
        return F.count_if(F.expr(condition))
    counts = feed(spark, root, TABLE, "findings").groupBy(code_key("inspection_key").cast("long").alias("inspection_id")).agg(
        many("priority = 'P'").alias("priority_count"), many("priority = 'F'").alias("foundation_count"),
        many("priority = 'C'").alias("core_count"), many("critical = 'true'").alias("critical_count"),
        many("critical = 'false'").alias("noncritical_count"),
        many("critical = 'true' and corrected = 'true'").alias("corrected_critical_count"))
    known = feed(spark, root, TABLE, "establishments").select("establishment_id").distinct()
    rows = published_inspections(spark, root).join(known, "establishment_id", "left_semi").join(counts, "inspection_id", "left")
    rows = rows.fillna(0, [c for c in counts.columns if c.endswith("_count")])
    return rows.withColumn("in_compliance", F.when(F.col("critical_count") <= F.col("corrected_critical_count"), "Yes").otherwise("No"))


def food_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Inspected establishments with license, risk, interval between reviews, and location."""
    latest = (feed(spark, root, TABLE, "establishment_licenses").groupBy("license_no")
              .agg(F.max_by("licensed_at", F.struct("year", "licensed_at")).alias("licensed_at")))
    rows = feed(spark, root, TABLE, "establishments").where(
        (F.col("last_inspected_at") >= F.lit(PUBLISHED_FROM).cast("timestamp_ntz")) & (F.col("license_type") != "SVN"))
    rows = rows.withColumn("address", F.regexp_replace(replace_first("address", r"\.", ""), r"\.+$", ""))
    located = locate(rows.join(latest, "license_no", "left"), "address", read_table(spark, root, "parcels", ["parcel_no", "address", "shape"]))
    kind = (F.when(F.upper("license_type") == "SMF", "Mobile Food Establishment").when(F.col("license_type").isin("SRF", "Tes"), None)
            .otherwise(decode_values("license_type", LICENSE_TYPES, F.col("license_type"))))
    for codes, name, key in [("establishment_type", "establishment_type", code_key("type_key")),
                             ("establishment_status", "establishment_status", code_key("status_key")),
                             ("risk", "risk_category", F.substring("risk_factor", 1, 1))]:
        located = decoded(located, code_labels(spark, root, TABLE, codes), {name: key})
    return located.select(
        "establishment_id", "name", "address", F.regexp_replace("zip_code", "-0000$", "").alias("zip_code"), "owner_name", "license_no",
        kind.alias("license_type"), iso_text_seconds("licensed_at").alias("latest_license_date"),
        "establishment_type", F.initcap("establishment_status").alias("establishment_status"), "risk_category",
        F.coalesce(F.col("review_days") + 30, F.lit(90)).cast("int").alias("review_frequency_days"), "location")


def food_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every finding of a published inspection: the rule, what was wrong where, and whether it was corrected.

    A finding leads to its item row, and the codes there lead to the words of a common list."""
    items = feed(spark, root, TABLE, "finding_items").withColumn("finding_id", code_key("finding_key").cast("long")).drop("finding_key")
    items = items.groupBy("finding_id").agg(*[F.first(c).alias(c) for c in items.columns if c != "finding_id"])
    words = code_labels(spark, root, TABLE, "food_item")
    rules = code_labels(spark, root, TABLE, "violation")
    rows = (feed(spark, root, TABLE, "findings").withColumn("inspection_id", code_key("inspection_key").cast("long"))
            .join(published_inspections(spark, root), "inspection_id").join(items, "finding_id", "left"))
    rows = decoded(rows, words, {name: code_key(key) for name, key in {
        "item": "item_key", "sub_item": "subitem_key", "problem": "problem_key", "location": "area_key", "sub_location": "location_key",
        "correction": "correction_key"}.items()})
    rows = decoded(rows, rules, {"violation_description": code_key("violation_key")})
    rows = decoded(rows, rules, {"days_to_correct": code_key("violation_key")}, "days")
    corrected = F.when(F.col("corrected") == "true", "Yes").when((F.col("corrected") == "false") & F.col("priority").isin("P", "F"), "No").when(
        (F.col("corrected") == "false") & (F.col("priority") == "C"), "Not required")
    return rows.select(
        "finding_id", "inspection_id", "inspection_date", "inspection_type", "establishment_id", "name", "violation_code",
        "violation_description",
        decode_values("priority", VIOLATION_TYPES).alias("violation_type"), decode_values("critical", YES_NO).alias("critical"),
        "item", "sub_item", "problem", "location", "sub_location", corrected.alias("corrected"), "days_to_correct",
        iso_text_seconds("corrected_at").alias("corrected_date"), "correction")


def unlicensed(establishments: DataFrame, licenses: DataFrame, streets: DataFrame) -> DataFrame:
    """The rows of ``establishments`` (``establishment_id, name, owner_name, address``) at whose street and house number no business
    license names them or their owner, two mistakes in the name allowed, and how many licenses there are at that address."""
    place = ["street", "house_number"]
    number, street = geocoding.split_address("address")
    found = geocoding.meant_streets(establishments.withColumns({"street_number": number, "street_name": street}), streets).dropna(subset=place)
    held = geocoding.meant_streets(licenses.select("license_no", "business_name", "street_number", "street_name"), streets).dropna(subset=place)
    holders = held.select(*place, standardize_org("business_name").alias("holder")).where("holder is not null").distinct()
    covered = found.join(holders, place).where(reduce(or_, [F.coalesce(F.levenshtein(standardize_org(c), "holder", 2) >= 0, F.lit(False))
                                                            for c in ("name", "owner_name")])).select("establishment_id").distinct()
    here = held.groupBy(*place).agg(F.countDistinct("license_no").alias("licenses_here"))
    return found.join(covered, "establishment_id", "left_anti").join(here, place, "left").select(
        "establishment_id", "name", "street", "house_number", F.coalesce("licenses_here", F.lit(0)).alias("licenses_here"))


def unlicensed_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Active food establishments without a business license at their address."""
    status = code_labels(spark, root, TABLE, "establishment_status")
    active = decoded(feed(spark, root, TABLE, "establishments"), status, {"status": code_key("status_key")}).where("status = 'ACTIVE'")
    return unlicensed(active, feed(spark, root, "building_records", "business_licenses"), read_table(spark, root, "street_segments"))
