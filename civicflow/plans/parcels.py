"""The assessor parcel roll: search, uniqueness, the parcel mart, timelines, centroids and spatial joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions import geo
from civicflow.functions.text import address_key, clean_parcel_number, join_text, rstrip_ws, standardize_org
from civicflow.functions.values import iso_text_seconds
from civicflow.operators import quality, relational, spatial
from civicflow.operators.tile_shapes import tile_shapes
from civicflow.session import work_path
from civicflow.sinks import files

REGION_CELL_FT = 2000.0


def search(parcels: DataFrame, text: str | None) -> DataFrame:
    """Parcels whose number contains ``text``, ignoring case; a null text matches nothing."""
    if text is None:
        return parcels.limit(0).select("parcel_no", "address", "owner_name")
    hit = F.instr(F.lower("parcel_no"), F.lit(text.lower())) > 0
    return parcels.where(hit).select("parcel_no", "address", "owner_name")


def with_centroid(parcels: DataFrame, geom: str = "shape") -> DataFrame:
    """Adds ``x, y``: the area-weighted centroid of the shape in feet (null without a shape)."""
    return parcels.withColumn("_c", spatial.polygon_centroid(geom)).withColumns(
        {"x": F.col("_c.x"), "y": F.col("_c.y")}).drop("_c")


def points(parcels: DataFrame) -> DataFrame:
    """One row per parcel with a shape: centroid in feet and in WGS84 degrees."""
    c = with_centroid(parcels.where(F.col("shape").isNotNull()).select("parcel_no", "shape"))
    return c.withColumn("_ll", geo.to_wgs84("x", "y")).select(
        "parcel_no", "x", "y", F.col("_ll.lon").alias("longitude"), F.col("_ll.lat").alias("latitude"))


def roll(parcels: DataFrame, regions: DataFrame) -> DataFrame:
    """The published roll: year built, valuation, last sale, council district and neighborhood per row."""
    index = spatial.region_layer_index(regions.where(F.col("layer").isin("council_district", "neighborhood")),
                                       REGION_CELL_FT)
    c = with_centroid(parcels)
    stamped = spatial.stamp_regions(c, "x", "y", index, {
        "_district": ("council_district", "region_id"), "neighborhood": ("neighborhood", "name")}, REGION_CELL_FT)
    return stamped.select(
        "parcel_no", "address", "owner_name", "property_class",
        F.greatest("res_year", "com_year").cast("int").alias("year_built"),
        "assessed_value", "taxable_value",
        iso_text_seconds("last_sale_date").alias("last_sale_date"),
        "last_sale_price",
        F.col("_district").cast("int").alias("council_district"), "neighborhood")


def zip_join(parcels: DataFrame, regions: DataFrame) -> DataFrame:
    """Left spatial join of centroids to zip polygons: overlapping zips fan out, none gives one null row."""
    index = spatial.region_layer_index(regions.where(F.col("layer") == "zip_code"), REGION_CELL_FT)
    c = with_centroid(parcels.where(F.col("shape").isNotNull()).select("parcel_no", "shape")).drop("shape")
    joined = spatial.contains_join(c, "x", "y", index, REGION_CELL_FT, keep=["region_id"])
    return joined.select("parcel_no", "x", "y", F.col("region_id").alias("zip_code"))


def radius_search(parcels: DataFrame, probe: tuple[float, float], radius: float) -> DataFrame:
    """Parcels whose centroid lies within ``radius`` feet of ``probe``, nearest first (rank with gaps)."""
    c = with_centroid(parcels.where(F.col("shape").isNotNull()).select("parcel_no", "address", "shape"))
    near = spatial.within_distance(c, "x", "y", probe[0], probe[1], radius)
    # The matches of one probe are bounded by the area of the search disc, so ranking them is cheap.
    ranked = near.withColumn("rank", F.rank().over(Window.orderBy("distance")))
    return ranked.select("parcel_no", "address", "distance", F.col("rank").cast("int"))


def shape_wgs84(parcels: DataFrame) -> DataFrame:
    """Parcel shapes with every vertex converted to WGS84."""
    return parcels.select("parcel_no", F.expr(geo.polygon_to_wgs84_sql("shape")).alias("shape_wgs84"))


def number_uniqueness(parcels: DataFrame) -> DataFrame:
    """Parcel numbers that break the roll's unique key."""
    return quality.duplicate_keys(parcels, ["parcel_no"], "rows")


def timeline(parcels: DataFrame, tickets: DataFrame, actions: DataFrame) -> DataFrame:
    """Sales, violations and case actions of every parcel as ``event_type, event_date, description, parcel_no``."""
    sales = parcels.select(F.lit("sale").alias("event_type"), F.col("last_sale_date").alias("_ts"),
                           join_text("", F.lit("Sold for "), F.col("last_sale_price").cast("string")).alias("description"),
                           F.col("parcel_no"))
    violations = tickets.select(F.lit("violation").alias("event_type"), F.col("issued_at").alias("_ts"),
                                F.col("violation_description").alias("description"),
                                clean_parcel_number("parcel_no").alias("parcel_no"))
    steps = actions.where(F.col("action_id").isNotNull()).select(
        F.lit("case action").alias("event_type"), F.col("created_at").alias("_ts"),
        rstrip_ws("description").alias("description"), clean_parcel_number("parcel_dirty").alias("parcel_no"))
    events = sales.unionByName(violations).unionByName(steps)
    return (events.where(F.col("parcel_no").isNotNull() & F.col("_ts").isNotNull())
            .select("event_type", F.to_date("_ts").alias("event_date"), "description", "parcel_no")
            .orderBy("parcel_no", "event_date"))


def unique_parcels(parcels: DataFrame) -> DataFrame:
    """One row for each parcel number, and how many ``rows`` it had."""
    return (parcels.where("parcel_no is not null").groupBy("parcel_no")
            .agg(F.min(F.struct("address", "owner_name")).alias("_r"), F.count("*").alias("rows"))
            .select("parcel_no", "_r.address", "_r.owner_name", "rows"))


def matched_children(children: DataFrame, number: str, unique: DataFrame) -> DataFrame:
    """``children`` with their cleaned parcel number as ``parcel_clean`` and ``parcel_match``: ``known``, ``unknown``, or
    ``none`` for rows without a number."""
    numbers = unique.select(F.col("parcel_no").alias("_known"))
    rows = children.withColumn("parcel_clean", clean_parcel_number(number))
    return (rows.join(numbers, F.col("parcel_clean") == F.col("_known"), "left")
            .withColumn("parcel_match", F.when(F.col("_known").isNotNull(), "known").when(F.col("parcel_clean").isNotNull(), "unknown").otherwise("none"))
            .drop("_known"))


def build_mart(spark: SparkSession, parcels: DataFrame, tickets: DataFrame, actions: DataFrame, target: str) -> DataFrame:
    """Write the parcel mart to the new folder ``target`` and return its ``parcels``: unique parcels, and every row without a
    number, with counts of their tickets and case actions.

    ``tickets`` and ``case_actions`` are written once each, in parts by ``parcel_match``: ``known`` is the child table of the
    mart, ``unknown`` the report of orphans. ``parcel_numbers`` has one row for each number with the ``rows`` that it had;
    those above one are repeated. Every later table is made from what was written, so no input is read or matched twice.
    """
    unique_parcels(parcels).write.parquet(f"{target}/parcel_numbers")
    unique = spark.read.parquet(f"{target}/parcel_numbers")
    summary = unique.drop("rows")
    for name, rows, number, count in (("tickets", tickets, "parcel_no", "ticket_count"),
                                      ("case_actions", actions, "parcel_dirty", "action_count")):
        matched_children(rows, number, unique).write.partitionBy("parcel_match").parquet(f"{target}/{name}")
        counts = child_rows(spark, target, name).groupBy(F.col("parcel_clean").alias("parcel_no")).agg(F.count("*").alias(count))
        summary = summary.join(counts, "parcel_no", "left").fillna(0, [count])
    unnumbered = parcels.where("parcel_no is null").select(
        "parcel_no", "address", "owner_name", F.lit(0).cast("long").alias("ticket_count"), F.lit(0).cast("long").alias("action_count"))
    summary.unionByName(unnumbered).write.parquet(f"{target}/parcels")
    return spark.read.parquet(f"{target}/parcels")


def child_rows(spark: SparkSession, target: str, name: str, match: str = "known") -> DataFrame:
    """Rows of a child table of the mart by how their parcel number matched."""
    return spark.read.parquet(f"{target}/{name}").where(F.col("parcel_match") == match)


def geocode_addresses(df: DataFrame, parcels: DataFrame, key_col: str = "address_key") -> DataFrame:
    """Resolve each distinct address key once against the parcel roll (a parcel with a shape, any one when
    several share the key), then join the answers back: adds ``parcel_no, x, y`` (centroid in feet)."""
    gaz = with_centroid(parcels.where(F.col("shape").isNotNull()).select(
        address_key("address").alias("_key"), F.col("parcel_no").alias("_parcel"), "shape"))
    gaz = (gaz.where(F.col("_key").isNotNull()).groupBy("_key")
           .agg(F.min(F.struct("_parcel", "x", "y")).alias("_g")))
    wanted = df.select(F.col(key_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    resolved = wanted.join(gaz, "_key", "inner")
    out = df.join(resolved, F.col(key_col) == F.col("_key"), "left")
    return out.withColumns({"parcel_no": F.col("_g._parcel"), "x": F.col("_g.x"), "y": F.col("_g.y")}).drop("_key", "_g")


def ticket_address_key(tickets: DataFrame) -> DataFrame:
    """Each ticket's normalized violation address key (null when a part is missing)."""
    key = F.when(F.col("street_number").isNotNull() & F.col("street_name").isNotNull(),
                 address_key(F.concat_ws(" ", "street_number", "street_name")))
    return tickets.select("ticket_id", key.alias("address_key"))


# ---- queries over a folder of landed tables -------------------------------------------------------------

SEARCH_TEXT = "00012"
PROBE_FT = (13470000.0, 320000.0)
RADIUS_FT = 3000.0
SHUFFLE_SEED = 17


def parcel_search(spark: SparkSession, root: str) -> DataFrame:
    """Parcels whose number contains the search text, ignoring case."""
    return search(read_table(spark, root, "parcels"), SEARCH_TEXT)


def parcel_number_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Parcel numbers held by more than one row of the roll."""
    return number_uniqueness(read_table(spark, root, "parcels"))


def parcel_points(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted centroid of each parcel shape, in feet and WGS84 degrees."""
    return points(read_table(spark, root, "parcels", heavy=True))


def parcel_roll(spark: SparkSession, root: str) -> DataFrame:
    """The published parcel roll with year built, last sale, council district and neighborhood."""
    return roll(read_table(spark, root, "parcels", heavy=True), read_table(spark, root, "map_regions"))


def parcel_zip_join(spark: SparkSession, root: str) -> DataFrame:
    """Parcel centroids joined to the zip polygons containing them (overlaps fan out)."""
    return zip_join(read_table(spark, root, "parcels", heavy=True), read_table(spark, root, "map_regions"))


def parcel_radius_search(spark: SparkSession, root: str) -> DataFrame:
    """Parcels whose centroid lies within the radius of the probe point, nearest first."""
    return radius_search(read_table(spark, root, "parcels", heavy=True), PROBE_FT, RADIUS_FT)


def parcel_shape_reprojection(spark: SparkSession, root: str) -> DataFrame:
    """Parcel polygons converted vertex by vertex to WGS84."""
    return shape_wgs84(read_table(spark, root, "parcels", heavy=True))


def parcel_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Sales, violations and case actions of every parcel, ordered by parcel and date."""
    return timeline(read_table(spark, root, "parcels"), read_table(spark, root, "tickets"),
                    read_table(spark, root, "case_actions"))


def parcel_mart(spark: SparkSession, root: str) -> DataFrame:
    """Builds and writes the whole mart under the shared working folder; returns the parcel table written."""
    return build_mart(spark, read_table(spark, root, "parcels", ["parcel_no", "address", "owner_name"]), read_table(spark, root, "tickets"),
                      read_table(spark, root, "case_actions"), work_path(spark, "parcel_mart", uuid.uuid4().hex))


def seeded_row_shuffle(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible random permutation of the parcel rows."""
    rows = read_table(spark, root, "parcels", ["parcel_no", "address"])
    return relational.shuffle_rows(rows, SHUFFLE_SEED, "position").select("position", "parcel_no", "address")


def address_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Ticket violation addresses geocoded against the parcel roll, each distinct address once."""
    keyed = ticket_address_key(read_table(spark, root, "tickets"))
    return geocode_addresses(keyed, read_table(spark, root, "parcels")).select(
        "ticket_id", "address_key", "parcel_no", "x", "y")


def payment_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose ticket is missing from the ticket table."""
    return quality.orphans(read_table(spark, root, "ticket_payments", ["payment_id", "ticket_id"]),
                           read_table(spark, root, "tickets", ["ticket_id"]), "ticket_id")


REQUIRED_TICKET_FIELDS = ["ticket_id", "ticket_number", "issued_at", "violation_code", "fine_amount", "street_name"]


def ticket_required_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the ticket fields the publication requires."""
    return quality.null_counts(read_table(spark, root, "tickets"), REQUIRED_TICKET_FIELDS)



TILE_ZOOMS = (13, 19)


def parcel_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Tile assignment of parcel shapes at zooms 13 to 19, written grouped by tile; returns features per tile."""
    shapes = read_table(spark, root, "parcels", ["parcel_no", "shape"], heavy=True)
    assigned = files.tile_assignment(shapes, "shape", *TILE_ZOOMS, keep=["parcel_no"])
    return files.tile_features(files.write_tiles(assigned, work_path(spark, "parcel_tiles", uuid.uuid4().hex)))


def parcel_tile_shapes(spark: SparkSession, root: str) -> DataFrame:
    """What every map tile shows of the parcels, from zoom 13 to 19: their shapes cut to the tile and simplified, written by tile."""
    parcels = read_table(spark, root, "parcels", ["parcel_no", "shape"], heavy=True)
    shapes = tile_shapes(parcels, "shape", range(TILE_ZOOMS[0], TILE_ZOOMS[1] + 1), "parcel_no")
    return files.write_tiles(shapes, work_path(spark, "parcel_tile_shapes", uuid.uuid4().hex)).select(*shapes.columns)


def portfolios(parcels: DataFrame, tickets: DataFrame, actions: DataFrame) -> DataFrame:
    """Per standardized owner name: different parcels, tickets on them that are not void with their fines, and open cases."""
    owners = parcels.select(standardize_org("owner_name").alias("owner"), clean_parcel_number("parcel_no").alias("parcel")).where(
        "owner != ''").distinct()
    held = owners.where("parcel is not null")
    fined = (tickets.where("is_void = 0").withColumn("parcel", clean_parcel_number("parcel_no")).groupBy("parcel")
             .agg(F.count("*").alias("n"), F.sum(F.coalesce("fine_amount", F.lit(0))).alias("fines"), F.max("issued_at").alias("last")))
    open_cases = actions.where("case_status = 'Open'").select(clean_parcel_number("parcel_dirty").alias("parcel"), "case_no").distinct()
    cases = held.join(open_cases, "parcel").groupBy("owner").agg(F.countDistinct("case_no").alias("cases"))
    totals = owners.join(fined, "parcel", "left").groupBy("owner").agg(
        F.count("parcel").alias("parcel_count"), F.coalesce(F.sum("n"), F.lit(0)).alias("ticket_count"),
        F.coalesce(F.sum("fines"), F.lit(0)).cast("decimal(28,2)").alias("fine_total"), F.max("last").alias("last_ticket_at"))
    return totals.join(cases, "owner", "left").select(
        "owner", "parcel_count", "ticket_count", "fine_total", "last_ticket_at", F.coalesce("cases", F.lit(0)).alias("open_case_count"))


def owner_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """What each property owner holds and owes the city's attention for."""
    return portfolios(read_table(spark, root, "parcels", ["owner_name", "parcel_no"]),
                      read_table(spark, root, "tickets", ["parcel_no", "is_void", "fine_amount", "issued_at"]),
                      read_table(spark, root, "case_actions", ["case_no", "case_status", "parcel_dirty"]))
