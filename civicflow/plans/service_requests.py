"""Service requests: polls of changed issues upserted into one master row per issue, its public view with
sensitive request types redacted, flattened poll rows, and a GeoJSON map layer.

Upserting polls in fetched-at order, each poll replacing the rows of the ids it holds, leaves for every id
the rows of its latest poll; the master is therefore one aggregate per id over master and new polls
(``max_by`` on (fetched_at, updated_at instant)), which partially aggregates before the shuffle, and replaying
a poll changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions import geo
from civicflow.functions.values import elapsed_days, is_number, local_wall_clock
from civicflow.operators import spatial, tables
from civicflow.operators.graph import components
from civicflow.session import work_path
from civicflow.sinks import files
from civicflow.sources.schema import flatten_nested

REGION_CELL_FT = 2000.0
# Request types whose text and location are never published.
SENSITIVE_TITLES = ["Suspected Criminal Activity", "Drug House Report", "Other Police Matter"]
REDACTED = "Redacted"
MASTER_COLUMNS = ["id", "status", "request_type_title", "description", "address", "lat", "lng", "created_at",
                  "acknowledged_at", "closed_at", "reopened_at", "updated_at", "report_method", "priority_code",
                  "canonical_issue_id"]


def poll_rows(issues: DataFrame) -> DataFrame:
    """Poll rows in master shape, with ``fetched_at`` kept for ordering."""
    return issues.select("fetched_at", *[F.col("request_type.title").alias(c) if c == "request_type_title"
                                         else F.col(c) for c in MASTER_COLUMNS])


def _instant(col: str) -> F.Column:
    return F.try_to_timestamp(F.col(col), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def latest_per_issue(rows: DataFrame) -> DataFrame:
    """One row per id from its latest poll; within that poll the latest updated_at; exact repeats are one;
    remaining ties go to the greatest row."""
    order = F.struct(F.col("fetched_at"), _instant("updated_at").alias("_u"),
                     *[F.col(c) for c in MASTER_COLUMNS if c != "id"])
    picked = rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), order).alias("_r"))
    return picked.select("_r.*")


def enrich(master: DataFrame, regions: DataFrame) -> DataFrame:
    """Adds days_to_close and the neighborhood and council district of the reprojected point."""
    ok = is_number("lat") & is_number("lng")
    x, y = geo.state_plane_sql("lng", "lat")
    pts = master.withColumns({"_x": F.when(ok, F.expr(x)), "_y": F.when(ok, F.expr(y))})
    index = spatial.region_layer_index(regions.where(F.col("layer").isin("neighborhood", "council_district")),
                                       REGION_CELL_FT)
    stamped = spatial.stamp_regions(pts, "_x", "_y", index, {"neighborhood": ("neighborhood", "name"),
                                                            "_district": ("council_district", "region_id")},
                                    REGION_CELL_FT)
    days = elapsed_days(local_wall_clock("created_at"), local_wall_clock("closed_at"))
    extra = [c for c in ("fetched_at",) if c in master.columns]
    return stamped.withColumns({"days_to_close": days, "council_district": F.col("_district").cast("int")}).select(
        *MASTER_COLUMNS, "days_to_close", "neighborhood", "council_district", *extra)


def master_rows(issues: DataFrame, regions: DataFrame) -> DataFrame:
    """The master rows of a set of polls (latest per issue), enriched."""
    return enrich(latest_per_issue(poll_rows(issues)).drop("fetched_at"), regions)


def upsert_polls(spark: SparkSession, issues: DataFrame, regions: DataFrame, master: str,
                 id_range: int = tables.KEYS_A_RANGE) -> DataFrame:
    """Merge polled rows into the persistent master; returns the master.

    Issue ids are assigned in increasing order, so polls, which carry recently changed issues, mostly fall in the newest id
    ranges, and only those are rewritten. Only polled rows are placed in their neighborhoods; others keep theirs.
    Merging the same rows again changes nothing, so polls may be split over batches in any way and batches repeated.
    """
    polled = enrich(latest_per_issue(poll_rows(issues)), regions)
    tables.merge_ranges(spark, master, polled, "id", lambda old, new: latest_per_issue(old.unionByName(new)), id_range)
    current = read_master(spark, master)
    return polled.drop("fetched_at") if current is None else current  # nothing has landed yet


def read_master(spark: SparkSession, master: str) -> DataFrame | None:
    """The current service-request master, or None before the first poll."""
    rows = tables.read_ranges(spark, master)
    return None if rows is None else rows.drop("fetched_at")


def public_view(master: DataFrame) -> DataFrame:
    """Rows as published to the open-data portal."""
    sensitive = F.coalesce(F.col("request_type_title").isin(SENSITIVE_TITLES), F.lit(False))
    desc = F.when(F.col("description") == "NaN", F.lit(None)).otherwise(F.col("description"))
    out = master.withColumns({
        "description": F.when(sensitive, F.lit(REDACTED)).otherwise(desc),
        "address": F.when(sensitive, F.lit(REDACTED)).otherwise(F.col("address")),
        "lat": F.when(~sensitive, F.col("lat")),
        "lng": F.when(~sensitive, F.col("lng")),
    })
    out = out.withColumn("location", geo.location_text(F.col("lat"), F.col("lng")))
    return out.select("id", "status", "request_type_title", "description", "address", "lat", "lng", "location",
                      "created_at", "closed_at", "days_to_close", "neighborhood", "council_district")


def map_features(public: DataFrame) -> DataFrame:
    """Located public rows as map-feature columns."""
    located = public.where(is_number("lat") & is_number("lng"))
    return located.select("id", F.col("request_type_title").alias("title"), "status",
                          F.col("lng").alias("longitude"), F.col("lat").alias("latitude"), "created_at")


def duplicate_groups(issues: DataFrame) -> DataFrame:
    """``id, group_id, group_size``: issues joined by links to their canonical issues, over any number of steps. Ids that are
    only named, never polled, connect others but belong to no group themselves."""
    ids = issues.select("id").distinct()
    links = issues.select("id", "canonical_issue_id").where("canonical_issue_id != id").distinct()
    linked = ids.join(components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = linked.groupBy("component").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    return linked.join(groups, "component").select("id", "group_id", "group_size")


# ---- queries over a folder of landed tables -------------------------------------------------------------

def service_request_master(spark: SparkSession, root: str) -> DataFrame:
    """Every poll of service requests upserted into one persistent master row per issue."""
    master = work_path(spark, "service_master", uuid.uuid4().hex)
    return upsert_polls(spark, read_table(spark, root, "service_issues"), read_table(spark, root, "map_regions"),
                        master)


def service_request_public(spark: SparkSession, root: str) -> DataFrame:
    """The open-data view of the service-request master, sensitive types redacted."""
    return public_view(master_rows(read_table(spark, root, "service_issues"), read_table(spark, root, "map_regions")))


def issue_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Polled issue rows with their nested records flattened to plain columns."""
    rows = read_table(spark, root, "service_issues", ["id", "fetched_at", "status", "updated_at", "request_type",
                                                      "reporter"])
    return flatten_nested(rows)


def issue_map_features(spark: SparkSession, root: str) -> DataFrame:
    """The current public layer as rows; also written as one WGS84 GeoJSON point feature per row."""
    features = map_features(service_request_public(spark, root))
    files.geojson_export(features, "longitude", "latitude", features.columns,
                         work_path(spark, "issue_features", uuid.uuid4().hex))
    return features


def duplicate_issue_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of service requests that report the same problem."""
    return duplicate_groups(read_table(spark, root, "service_issues", ["id", "canonical_issue_id"]))
