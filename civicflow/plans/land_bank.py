"""Land-bank property and demolitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions import geo
from civicflow.functions.text import clean_parcel_number
from civicflow.functions.values import iso_text_seconds, nan_to_null
from civicflow.operators.proximity import nearest_places
from civicflow.operators.relational import union_tagged
from civicflow.plans.dispatch import AS_OF
from civicflow.plans.parcels import with_centroid
from civicflow.sources.feeds import feed

TABLE = "land_bank_records"
NOTIFIED = 10
SOLD_PROGRAMS = ["Auction", "Own It Now", "Own It Now - Bundled Property", "Side Lot", "Community Partner Sale"]
LISTED_TYPES = ["Auction", "Demo Pull Sale", "Renovation Sale", "Own It Now", "Own It Now - Bundled Property"]
COMPLETED_FROM = dt.datetime(2014, 1, 1)


def _located(df: DataFrame) -> DataFrame:
    df = df.withColumns({c: nan_to_null(c) for c in ("latitude", "longitude")})
    return df.withColumn("location", geo.location_text(F.col("latitude"), F.col("longitude")))


def property_sales(spark: SparkSession, root: str) -> DataFrame:
    """What the land bank owns, offers and has sold under its programs, without test addresses, with location text."""
    properties = _located(feed(spark, root, TABLE, "bank_properties")).where("not coalesce(address like '%Fake St%', false)")
    columns = ["property_id", "address", "parcel_no", "program", "neighborhood", "council_district", "location"]
    sales = feed(spark, root, TABLE, "bank_sales")
    buyers = feed(spark, root, TABLE, "bank_buyers").where("buyer_status = 'Selected'")
    listed = sales.where((F.col("sale_status") == "For Sale On Site") & F.col("sale_type").isin(LISTED_TYPES))
    sold = sales.where((F.col("sale_status") == "Closed") & F.col("sale_type").isin(SOLD_PROGRAMS)).join(buyers, "sale_id")
    return union_tagged({
        "owned": properties.where("ownership = 'Bank Owned'").select(*columns, "status"),
        "for_sale": properties.where("status = 'For Sale'").join(listed, "property_id").select(
            *columns, "sale_id", iso_text_seconds("listed_at").alias("listed_at")),
        "sold": properties.withColumnRenamed("program", "_program").join(sold, "property_id").withColumn("program", F.col("sale_type")).select(
            *columns, "sale_id", iso_text_seconds("closed_at").alias("closed_at"), nan_to_null("final_price").alias("final_price"),
            "purchaser_type"),
    }, "view")


def demolition_status(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Demolitions that are completed, planned or in the pipeline, with passed abatement and the first listing of each
    document that was shared about them."""
    now = F.lit(as_of).cast("timestamp_ntz")
    demolitions = _located(feed(spark, root, TABLE, "demolitions")).withColumn("price", nan_to_null("price"))
    abated = feed(spark, root, TABLE, "abatement_surveys").where("passed_at is not null").groupBy("demolition_id").agg(
        F.max("passed_at").alias("abatement_passed_at"), F.max_by("verifier_name", F.struct("passed_at", "survey_id")).alias("verifier_name"))
    documents = (feed(spark, root, TABLE, "posted_documents").where("public_url is not null")
                 .groupBy("demolition_id", "public_url").agg(F.min("listed_at").alias("first_listed_at"))
                 .groupBy("demolition_id").agg(F.count("*").alias("documents"), F.min("first_listed_at").alias("first_document_at")))
    active = F.col("pulled_at").isNull() & F.col("knocked_down_at").isNull()
    stage = (F.when((F.col("knocked_down_at") >= F.lit(COMPLETED_FROM).cast("timestamp_ntz")) & (F.col("price") > 0)
                    & (F.col("contractor_name") != ""), "completed")
             .when(active & (F.coalesce("planned_at", "projected_at") >= now), "upcoming")
             .when(active & (F.col("status") == "Demo Pipeline"), "pipeline"))
    dates = ["proceed_at", "projected_at", "planned_at", "knocked_down_at", "abatement_passed_at", "first_document_at"]
    joined = demolitions.withColumn("stage", stage).where("stage is not null").join(abated, "demolition_id", "left").join(documents, "demolition_id", "left")
    return joined.select("stage", "demolition_id", "address", "parcel_no", "is_commercial", "contractor_name", "price",
                         *[iso_text_seconds(c).alias(c) for c in dates], "verifier_name",
                         F.coalesce("documents", F.lit(0)).cast("long").alias("documents"), "location")


def notices(demolitions: DataFrame, parcels: DataFrame, neighbours: int = NOTIFIED) -> DataFrame:
    """The nearest other parcels of each contracted demolition, by the distance of their centroids, with one of their owners."""
    due = demolitions.where("status = 'Demo Contracted' and price > 0 and contractor_name != ''").select(
        "demolition_id", clean_parcel_number("parcel_no").alias("parcel"),
        iso_text_seconds(F.coalesce("planned_at", "projected_at")).alias("demolish_by")).distinct()
    centres = with_centroid(parcels.where("parcel_no is not null and shape is not null")).select(clean_parcel_number("parcel_no").alias("parcel_no"), "x", "y")
    asked = centres.join(due.select(F.col("parcel").alias("parcel_no")).distinct(), "parcel_no", "left_semi")
    near = nearest_places(asked.withColumnRenamed("parcel_no", "probe"), centres.withColumnRenamed("parcel_no", "place"), neighbours)
    owners = parcels.groupBy(clean_parcel_number("parcel_no").alias("place")).agg(F.min("owner_name").alias("owner_name"))
    return due.join(near, F.col("parcel") == F.col("probe")).join(owners, "place", "left").select(
        "demolition_id", F.col("place").alias("neighbour_parcel_no"), F.col("rank").alias("notice_rank"), "distance", "demolish_by", "owner_name")


def demolition_notices(spark: SparkSession, root: str) -> DataFrame:
    """Whom to warn before a demolition, and the date it must be done by."""
    return notices(feed(spark, root, TABLE, "demolitions"), read_table(spark, root, "parcels", ["parcel_no", "owner_name", "shape"], heavy=True))
