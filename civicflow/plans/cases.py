"""Building-department cases: newest actions, dangerous-building milestones, annual inspections, orphans.

Every per-case figure is an aggregate over the case's action rows (``max_by`` with an ordering struct in
which an undated action counts as newest), so a case with very many actions is combined map-side before the
shuffle instead of being gathered into one window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions.text import clean_parcel_number, rstrip_ws, strip_ws
from civicflow.functions.values import ntz
from civicflow.operators import spatial

# Dangerous-building stages: (output prefix, action description, has an outcome column).
MILESTONES = [
    ("inspection", "Inspection Performed", True),
    ("notice", "Notice Sent", False),
    ("hearing", "Hearing Held", True),
    ("order", "Council Order", True),
    ("demolition", "Emergency Demolition Ordered", False),
]
DANGEROUS_BUILDING = "DANGEROUS BUILDING"
ANNUAL_INSPECTION = "ANNUAL INSPECTION"


def _newest_key(ts: str) -> Column:
    """Ordering where a null timestamp counts as the newest, ties to the greatest action id."""
    return F.struct(F.col(ts).isNull().alias("_undated"), F.col(ts).alias("_ts"), F.col("action_id").alias("_id"))


def newest_where(cond: Column, value: Column, ts: str) -> Column:
    """Aggregate: ``value`` of the newest row satisfying ``cond`` (by ``ts``, null newest); null if none."""
    return F.max_by(F.when(cond, value), F.when(cond, _newest_key(ts)))


def latest_actions(actions: DataFrame) -> DataFrame:
    """One row per case: its newest action (created_at, undated newest; ties to the greatest action_id)."""
    has_action = F.col("action_id").isNotNull()
    row = F.struct("action_id", rstrip_ws("description").alias("description"), "code", "outcome", "created_at")
    return (actions.groupBy("case_no").agg(newest_where(has_action, row, "created_at").alias("_a"))
            .select("case_no", "_a.action_id", "_a.description", "_a.code", "_a.outcome", "_a.created_at"))


def milestones(actions: DataFrame) -> DataFrame:
    """One row per dangerous-building case with the latest date (and outcome) of each stage."""
    cases = actions.where(F.col("case_type") == DANGEROUS_BUILDING).withColumn("_stage", strip_ws("description"))
    aggs = []
    for prefix, label, _ in MILESTONES:
        aggs.append(newest_where(F.col("_stage") == label, F.struct("done_at", "outcome"), "done_at").alias(prefix))
    out = cases.groupBy("case_no").agg(*aggs)
    cols = [F.col("case_no")]
    for prefix, _, has_outcome in MILESTONES:
        cols.append(F.col(f"{prefix}.done_at").alias(f"{prefix}_date"))
        if has_outcome:
            cols.append(F.col(f"{prefix}.outcome").alias(f"{prefix}_outcome"))
    return out.select(*cols)


def annual_outcomes(actions: DataFrame) -> DataFrame:
    """Annual-inspection cases with the latest certificate date and the latest inspection result."""
    cases = actions.where(F.col("case_type") == ANNUAL_INSPECTION)
    cert = (F.col("menu") == "CERT") & (F.col("code") == "CC")
    insp = (F.col("menu") == "INSP") & (F.col("code") == "AI")
    out = cases.groupBy("case_no").agg(
        F.max(clean_parcel_number("parcel_dirty")).alias("parcel_no"),
        newest_where(cert, F.struct("done_at"), "done_at").alias("_cert"),
        newest_where(insp, F.struct("outcome", "done_at"), "done_at").alias("_insp"))
    return out.select("case_no", "parcel_no", F.col("_cert.done_at").alias("cert_compliance_date"),
                      F.col("_insp.outcome").alias("last_result"), F.col("_insp.done_at").alias("last_result_date"))


def parcel_orphans(actions: DataFrame, parcels: DataFrame) -> DataFrame:
    """Distinct (case_no, cleaned parcel number) pairs whose number matches no cleaned parcel number."""
    known = parcels.select(clean_parcel_number("parcel_no").alias("_known")).where(F.col("_known").isNotNull())
    pairs = (actions.select("case_no", clean_parcel_number("parcel_dirty").alias("parcel_clean"))
             .where(F.col("parcel_clean").isNotNull()).distinct())
    return pairs.join(known.distinct(), F.col("parcel_clean") == F.col("_known"), "left_anti")


def case_latest_action(spark: SparkSession, root: str) -> DataFrame:
    """The newest action of every building case (an undated action counts as newest)."""
    return latest_actions(read_table(spark, root, "case_actions"))


def case_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Latest date and outcome of each dangerous-building stage, one row per case."""
    return milestones(read_table(spark, root, "case_actions"))


def annual_inspection_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Annual-inspection cases with their latest certificate date and inspection result."""
    return annual_outcomes(read_table(spark, root, "case_actions"))


def case_parcel_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Building cases whose cleaned parcel number matches no parcel."""
    return parcel_orphans(read_table(spark, root, "case_actions"), read_table(spark, root, "parcels"))


RENTAL_TYPES = ["RENTAL REGISTRATION", "RENTAL CERTIFICATE"]
RENTAL_AS_OF = dt.datetime(2026, 7, 1)
RENTAL_WINDOW_DAYS = 365
REGION_CELL_FT = 2000.0


def rental_compliance_rows(actions: DataFrame, parcels: DataFrame, regions: DataFrame,
                           as_of: dt.datetime = RENTAL_AS_OF) -> DataFrame:
    """One located, zoned row per active rental case with its latest action.

    The location is the centroid of the case's parcel; only cases without one are geocoded, by their
    address against the parcel roll.
    """
    start = ntz(as_of - dt.timedelta(days=RENTAL_WINDOW_DAYS))
    end = ntz(as_of)
    rental = actions.where(F.col("case_type").isin(RENTAL_TYPES))
    recent = (F.col("created_at") >= start) & (F.col("created_at") < end)
    latest = F.struct(rstrip_ws("description").alias("latest_action"), F.col("created_at").alias("latest_action_date"))
    cases = (rental.groupBy("case_no")
             .agg(F.max(F.when(recent, True)).alias("_active"),
                  F.min(F.struct("case_type", "parcel_dirty", "case_address")).alias("_case"),
                  newest_where(F.col("action_id").isNotNull(), latest, "created_at").alias("_latest"))
             .where(F.col("_active"))
             .select("case_no", "_case.case_type", clean_parcel_number("_case.parcel_dirty").alias("_pclean"),
                     "_case.case_address", "_latest.latest_action", "_latest.latest_action_date"))
    shaped = with_centroid(parcels.select("parcel_no", "address", "shape"))
    known = (parcels.select(clean_parcel_number("parcel_no").alias("_k")).where(F.col("_k").isNotNull()).distinct())
    by_number = (shaped.where(F.col("x").isNotNull())
                 .groupBy(clean_parcel_number("parcel_no").alias("_k"))
                 .agg(F.min(F.struct("x", "y")).alias("_pt")))
    by_address = (shaped.where(F.col("x").isNotNull() & F.col("address").isNotNull())
                  .groupBy(F.upper(strip_ws("address")).alias("_a"))
                  .agg(F.min(F.struct("x", "y")).alias("_apt")))
    located = (cases.join(known, F.col("_pclean") == F.col("_k"), "left")
               .withColumn("parcel_no", F.when(F.col("_k").isNotNull(), F.col("_pclean"))).drop("_k")
               .join(by_number, F.col("parcel_no") == F.col("_k"), "left").drop("_k"))
    missing = located.where(F.col("_pt").isNull())
    found = located.where(F.col("_pt").isNotNull()).withColumn("_apt", F.lit(None).cast("struct<x:double,y:double>"))
    geocoded = missing.join(by_address, F.upper(strip_ws("case_address")) == F.col("_a"), "left").drop("_a")
    both = found.unionByName(geocoded)
    both = both.withColumn("_loc", F.coalesce("_pt", "_apt")).withColumns({"x": F.col("_loc.x"), "y": F.col("_loc.y")})
    index = spatial.region_layer_index(regions.where(F.col("layer").isin("neighborhood", "council_district")),
                                       REGION_CELL_FT)
    stamped = spatial.stamp_regions(both, "x", "y", index, {"neighborhood": ("neighborhood", "name"),
                                                           "_district": ("council_district", "region_id")},
                                    REGION_CELL_FT)
    return stamped.select("case_no", "case_type", "parcel_no", "case_address", "latest_action", "latest_action_date",
                          "x", "y", "neighborhood", F.col("_district").cast("int").alias("council_district"))


def rental_compliance(spark: SparkSession, root: str) -> DataFrame:
    """One located, zoned row per active rental case with its latest action."""
    return rental_compliance_rows(read_table(spark, root, "case_actions"), read_table(spark, root, "parcels"),
                                  read_table(spark, root, "map_regions"))


def with_centroid(parcels: DataFrame) -> DataFrame:
    """Adds the parcel shape's centroid ``x, y`` in feet."""
    return parcels.withColumn("_c", spatial.polygon_centroid("shape")).withColumns(
        {"x": F.col("_c.x"), "y": F.col("_c.y")}).drop("_c")
