"""Dispatch calls: address cleaning and masking, region stamps, nearest streets, point masking, and the
incremental open-data publication of new calls.

Privacy order of the publication: regions are stamped from the true point before it is masked, so a
published point may lie outside its published region; raw coordinates and notes never reach the master.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions import geo
from civicflow.functions.values import ntz, parse_amount, round_whole
from civicflow.operators import privacy, spatial, tables
from civicflow.session import setting, work_path
from civicflow.sinks import files
from civicflow.sources import incremental, schema

AS_OF = dt.datetime(2026, 7, 1)
REGION_CELL_FT = 2000.0
STREET_CELL_FT = 500.0
SALT_SETTING = "civicflow.mask.salt"

# Duration texts and their published names.
DURATION_COLUMNS = {"intake_time": "intaketime", "dispatch_time": "dispatchtime", "travel_time": "traveltime",
                    "total_response_time": "totalresponsetime", "time_on_scene": "time_on_scene",
                    "total_time": "totaltime"}
CALL_STAMPS = {"block_id": ("block", "region_id"), "neighborhood": ("neighborhood", "name"),
               "_district": ("council_district", "region_id"), "zip_code": ("zip_code", "region_id")}


def mask_salt(spark: SparkSession) -> str:
    """Path of the text file that holds the secret salt of point masks, as the session setting names it. Without the
    setting, a random secret is made for this session, so masks can't be undone but differ from run to run."""
    path = setting(spark, SALT_SETTING, "") or work_path(spark, "secrets", "mask_salt")
    if not setting(spark, SALT_SETTING, "") and not tables.complete(spark, path):
        spark.range(1).select(F.lit(secrets.token_hex(32)).alias("value")).write.text(path)
    return path


def true_point(x: str = "geox", y: str = "geoy") -> tuple[F.Column, F.Column]:
    """Coordinates only when both are positive (zero means unknown)."""
    ok = (F.col(x) > 0) & (F.col(y) > 0)
    return F.when(ok, F.col(x)), F.when(ok, F.col(y))


def with_true_point(df: DataFrame, x: str = "geox", y: str = "geoy") -> DataFrame:
    """Adds the true point ``_px, _py`` (null unless both coordinates are positive)."""
    px, py = true_point(x, y)
    return df.withColumns({"_px": px, "_py": py})


# ---- address text ---------------------------------------------------------------------------------------

def place_rules(rules: DataFrame) -> DataFrame:
    """The exact-match place rules of the rule table."""
    return rules.where(F.col("rule_set") == "place")


def resolved_place_rules(rules: DataFrame, replacement: str) -> DataFrame:
    """Place rules with one replacement column, resolved through their chains."""
    return privacy.resolve_rule_chains(place_rules(rules), replacement=replacement)


@dataclass(frozen=True)
class AddressRules:
    """The rule table prepared once: resolved street-address and public-name chains, and keyword rules."""
    street: DataFrame
    public: DataFrame
    keywords: list[tuple[str, str]]


def prepare_rules(rules: DataFrame) -> AddressRules:
    """The address rule table prepared once for a run."""
    return AddressRules(resolved_place_rules(rules, "street_address"), resolved_place_rules(rules, "public_name"),
                        privacy.keyword_rules(rules.where(F.col("rule_set") == "redact")))


def lookup_addresses(df: DataFrame, value: str, rules: AddressRules) -> DataFrame:
    """Adds ``address`` and ``is_anon``: place names replaced by street addresses (to be masked), then by
    approved public names (kept, flagged), then crime keywords redacted (flagged)."""
    out = privacy.apply_place_rules(df.withColumn("is_anon", F.lit(False)), value, rules.street, "address")
    out = privacy.apply_place_rules(out, "address", rules.public, "address", flag="is_anon")
    return privacy.apply_keyword_rules(out, "address", "is_anon", rules.keywords)


def publish_address(df: DataFrame, raw: str, rules: AddressRules) -> DataFrame:
    """Adds ``incident_address`` as published: cleaned and looked up; flagged values stay, the rest are
    generalized to a block or corner, and anything left unmasked is redacted."""
    cleaned = df.withColumn("_clean", privacy.clean_call_address(raw))
    looked = lookup_addresses(cleaned, "_clean", rules)
    general = privacy.generalize_address("address")
    value = F.when(F.col("is_anon"), F.col("address")).otherwise(general)
    flag = F.col("is_anon") | general.isNotNull()
    return looked.withColumn("incident_address", privacy.redact_unflagged(value, flag)).drop("_clean", "address", "is_anon")


# ---- spatial --------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class Layers:
    """Reference layers prepared once per run: the region cell index and the street cell index."""
    regions: DataFrame
    streets: DataFrame


def prepare_layers(regions: DataFrame, streets: DataFrame | None = None,
                   radius: float = privacy.MASK_SEARCH_FT) -> Layers:
    """The region and street indexes prepared (measured and cached) once for a run."""
    region_index = spatial.region_layer_index(regions, REGION_CELL_FT)
    street_index = spatial.line_cell_index(streets, radius, STREET_CELL_FT) if streets is not None else None
    return Layers(region_index, street_index)


def stamp_calls(df: DataFrame, regions: DataFrame | Layers) -> DataFrame:
    """Adds block_id, neighborhood, council_district and zip_code from the true point."""
    index = regions.regions if isinstance(regions, Layers) else spatial.region_layer_index(regions, REGION_CELL_FT)
    stamped = spatial.stamp_regions(with_true_point(df), "_px", "_py", index, CALL_STAMPS, REGION_CELL_FT)
    return stamped.withColumn("council_district", F.col("_district").cast("int")).drop("_district", "_px", "_py")


def nearest_streets(df: DataFrame, streets: DataFrame | Layers, radius: float = privacy.MASK_SEARCH_FT) -> DataFrame:
    """Adds ``_near`` (nearest street line within the radius of the true point) and the true point."""
    index = streets.streets if isinstance(streets, Layers) else spatial.line_cell_index(streets, radius,
                                                                                         STREET_CELL_FT)
    return spatial.nearest_line(with_true_point(df), "_px", "_py", index, radius, STREET_CELL_FT, "_near")


def masked_points(df: DataFrame, streets: DataFrame | Layers, key: str, salt: str) -> DataFrame:
    """Adds ``_near`` and ``_mask`` (masked point in feet) for rows keyed by ``key``."""
    near = nearest_streets(df, streets)
    return privacy.mask_points(near, key, "_near", salt, "_mask")


def first_row_per_id(calls: DataFrame, latest: bool) -> DataFrame:
    """One whole row per incident_id: the one with the latest (or earliest) extracted_at; exact repeats are
    one row, other ties go to the greatest row."""
    ordered = F.struct("extracted_at", *[c for c in calls.columns if c != "extracted_at"])
    pick = F.max if latest else F.min
    picked = calls.groupBy("incident_id").agg(pick(ordered).alias("_r"))
    return picked.select(*[f"_r.{c}" for c in calls.columns])


# ---- publication ----------------------------------------------------------------------------------------

def response_times(calls: DataFrame, layers: DataFrame | Layers) -> DataFrame:
    """Calls, timed calls, and the median and ninth-decile response time by month, neighborhood and priority."""
    one = calls.where("call_date is not null").dropDuplicates(
        ["incident_id", "call_date", "priority", "total_response_time", "geox", "geoy"])
    timed = stamp_calls(one, layers).withColumns({"month": F.substring("call_date", 1, 7), "minutes": F.regexp_replace(
        "total_response_time", ",", "").try_cast("double")})
    return timed.groupBy("month", "neighborhood", "priority").agg(
        F.count("*").alias("calls"), F.count("total_response_time").alias("timed_calls"),
        *[F.expr(f"percentile_disc({share}) within group (order by minutes)").alias(name)
          for share, name in ((0.5, "median_minutes"), (0.9, "p90_minutes"))])


def too_recent(as_of: dt.datetime) -> Column:
    """True for calls dated within a day of ``as_of`` or later, which are not published yet; undated calls are not held back."""
    cutoff = (as_of - dt.timedelta(days=1)).date()
    return F.coalesce(F.to_date("call_date") >= F.lit(cutoff), F.lit(False))


def new_calls(calls: DataFrame, mark, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Calls above the published high-water mark, one row for each id, without those too recent at ``as_of`` and without the
    long notes, which are never published."""
    fresh = incremental.above_mark(calls.drop("notes"), "incident_id", mark)
    return first_row_per_id(fresh.where(~too_recent(as_of)), latest=True)


def keep_withheld(spark: SparkSession, path: str, fresh: DataFrame, published: DataFrame | None,
                  as_of: dt.datetime) -> DataFrame:
    """Adds the calls of ``fresh`` that are too recent at ``as_of`` to the table of withheld calls and returns that table.
    Calls leave it once they are in ``published``, not when they are offered, so a stop in between loses none."""
    held, waiting = fresh.where(too_recent(as_of)), tables.read_current(spark, path)
    if waiting is not None:
        held = tables.append_rows(held, waiting)
    if published is not None:
        known = published.select(F.col("incident_id").alias("_known"))
        held = held.join(known, F.col("incident_id").eqNullSafe(F.col("_known")), "left_anti")
    return tables.rotate_snapshot(spark, path, held.distinct())


def publication(calls: DataFrame, rules: AddressRules, layers: Layers, salt: str) -> DataFrame:
    """The open-data rows of the given (already deduplicated) calls."""
    df = publish_address(calls, "incident_address", rules)
    df = stamp_calls(df, layers)
    df = masked_points(df, layers, "incident_id", salt)
    ll = geo.wgs84_sql("_mask.x", "_mask.y")
    df = df.withColumns({"longitude": F.expr(ll[0]), "latitude": F.expr(ll[1])})
    return df.select(
        "incident_id", "agency", "incident_address", F.col("zip").alias("zip_code"), "priority", "callcode",
        "calldescription", "category",
        F.concat(F.col("call_date"), F.lit("T"), F.col("call_time")).alias("call_timestamp"),
        F.col("call_time").alias("time_of_call"), "precinct_sca",
        F.col("responding_unit").alias("respondingunit"), F.col("officer_initiated").alias("officerinitiated"),
        *[F.replace(c, F.lit(","), F.lit("")).alias(out) for c, out in DURATION_COLUMNS.items()],
        "neighborhood", "block_id", "council_district", "longitude", "latitude",
        geo.location_text(F.col("latitude"), F.col("longitude")).alias("location"))


def publish_new_calls(spark: SparkSession, calls: DataFrame, rules: DataFrame, regions: DataFrame,
                      streets: DataFrame, master_path: str, view: str = "dispatch_calls_public",
                      as_of: dt.datetime = AS_OF) -> DataFrame:
    """Incremental publication: reads only ids above the master's high-water mark, appends their published
    rows (no raw coordinates or notes) to the master table, and replaces the public view over the master. Calls that
    are too recent wait in a table beside the master and are offered again at every run, as the mark may pass them.

    The master grows by complete batches and the mark is read from those alone, so a rerun after a stop at any point
    appends every call once.
    """
    master = tables.read_batches(spark, master_path)
    fresh = incremental.above_mark(calls.drop("notes"), "incident_id", incremental.high_water_mark(master, "incident_id"))
    withheld = keep_withheld(spark, f"{master_path}_withheld", fresh, master, as_of)
    rows = publication(new_calls(tables.append_rows(fresh, withheld), None, as_of), prepare_rules(rules),
                       prepare_layers(regions, streets), mask_salt(spark))
    tables.append_batch(spark, master_path, rows)
    published = tables.read_batches(spark, master_path)
    published.createOrReplaceTempView(view)
    return published


# ---- queries over a folder of landed tables -------------------------------------------------------------

def call_address_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Typed call addresses without municipality codes and apartment tails."""
    calls = read_table(spark, root, "cad_calls", ["incident_id", "incident_address"], heavy=True)
    return calls.withColumn("cleaned_address", privacy.clean_call_address("incident_address"))


def place_rule_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Call addresses with place names replaced by street addresses or approved public names."""
    rules = read_table(spark, root, "address_rules")
    calls = call_address_cleanup(spark, root)
    street = resolved_place_rules(rules, "street_address")
    public = resolved_place_rules(rules, "public_name")
    out = privacy.apply_place_rules(calls.withColumn("is_anon", F.lit(False)), "cleaned_address", street, "address")
    out = privacy.apply_place_rules(out, "address", public, "address", flag="is_anon")
    return out.select("incident_id", "address", "is_anon")


def place_rule_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each place name followed through the ordered rules to its final street address."""
    return resolved_place_rules(read_table(spark, root, "address_rules"), "street_address")


def redaction_keyword_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Call addresses after place rules, with crime keywords typed as addresses redacted."""
    rules = read_table(spark, root, "address_rules")
    looked = place_rule_lookup(spark, root)
    keywords = privacy.keyword_rules(rules.where(F.col("rule_set") == "redact"))
    return privacy.apply_keyword_rules(looked, "address", "is_anon", keywords)


def address_generalization(spark: SparkSession, root: str) -> DataFrame:
    """Call addresses generalized to a hundred block or a corner."""
    calls = read_table(spark, root, "cad_calls", ["incident_id", "incident_address"], heavy=True)
    return calls.withColumn("generalized", privacy.generalize_address("incident_address"))


def text_nul_scrub(spark: SparkSession, root: str) -> DataFrame:
    """Landed dispatch calls with U+0000 removed from every text cell."""
    return schema.scrub_nul(read_table(spark, root, "cad_calls", heavy=True))


def call_duration_parse(spark: SparkSession, root: str) -> DataFrame:
    """Dispatch duration texts as two-place decimals and rounded whole values."""
    calls = read_table(spark, root, "cad_calls", ["incident_id", "total_time", "travel_time"])
    out = calls.withColumns({"total_time": parse_amount("total_time"), "travel_time": parse_amount("travel_time")})
    return out.select("incident_id", "total_time", round_whole("total_time").alias("total_time_whole"),
                      "travel_time", round_whole("travel_time").alias("travel_time_whole"))


HIGH_WATER_CUTOFF = dt.datetime(2026, 1, 1)


def call_high_water_extract(spark: SparkSession, root: str) -> DataFrame:
    """The rows landed at or after the cutoff that lie above the id mark of everything landed before it."""
    calls = read_table(spark, root, "cad_calls")
    cutoff = ntz(HIGH_WATER_CUTOFF)
    master = calls.where(F.col("extracted_at") < cutoff)
    landing = calls.where(F.col("extracted_at") >= cutoff)
    return incremental.incremental_scan(landing, master, "incident_id")


def call_region_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Block, neighborhood, council district and zip code of each call's true point."""
    calls = read_table(spark, root, "cad_calls", ["incident_id", "geox", "geoy"], heavy=True)
    stamped = stamp_calls(calls, read_table(spark, root, "map_regions"))
    return stamped.select("incident_id", "block_id", "neighborhood", "council_district", "zip_code")


def call_points_wgs84(spark: SparkSession, root: str) -> DataFrame:
    """Call points in WGS84 degrees with portal location text."""
    calls = with_true_point(read_table(spark, root, "cad_calls", ["incident_id", "geox", "geoy"], heavy=True))
    lon, lat = geo.wgs84_sql("_px", "_py")
    out = calls.withColumns({"longitude": F.expr(lon), "latitude": F.expr(lat)})
    return out.select("incident_id", "longitude", "latitude",
                      geo.location_text(F.col("latitude"), F.col("longitude")).alias("location"))


def nearest_street_segment(spark: SparkSession, root: str) -> DataFrame:
    """Nearest street centreline within 250 feet of each call point, and the closest point."""
    calls = read_table(spark, root, "cad_calls", ["incident_id", "geox", "geoy"], heavy=True)
    calls = calls.where((F.col("geox") > 0) & (F.col("geoy") > 0))
    near = nearest_streets(calls, read_table(spark, root, "street_segments"))
    return near.select("incident_id", F.col("_near.gid").alias("gid"), F.col("_near.cx").alias("cx"),
                       F.col("_near.cy").alias("cy"), F.col("_near.d").alias("distance"))


def point_masking(spark: SparkSession, root: str) -> DataFrame:
    """Each call point moved to a keyed random spot near its street."""
    calls = read_table(spark, root, "cad_calls", ["incident_id", "geox", "geoy", "extracted_at"])
    calls = calls.where((F.col("geox") > 0) & (F.col("geoy") > 0))
    first = first_row_per_id(calls, latest=False)
    masked = masked_points(first, read_table(spark, root, "street_segments"), "incident_id", mask_salt(spark))
    return masked.select("incident_id", F.col("_near.gid").alias("gid"), F.col("_mask.x").alias("mx"),
                         F.col("_mask.y").alias("my"))


def dispatch_call_publication(spark: SparkSession, root: str) -> DataFrame:
    """A first publication run into a fresh master: every eligible call is new."""
    master = work_path(spark, "dispatch_master", uuid.uuid4().hex)
    return publish_new_calls(spark, read_table(spark, root, "cad_calls"), read_table(spark, root, "address_rules"),
                             read_table(spark, root, "map_regions"), read_table(spark, root, "street_segments"),
                             master)


def response_time_report(spark: SparkSession, root: str) -> DataFrame:
    """How fast calls were answered, by month, neighborhood and priority."""
    columns = ["incident_id", "call_date", "priority", "total_response_time", "geox", "geoy"]
    return response_times(read_table(spark, root, "cad_calls", columns, heavy=True), read_table(spark, root, "map_regions"))


def header_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Normalized safe names for a set of raw headers, with collisions of the strict form flagged."""
    from civicflow.functions.text import header_light, header_strict
    heads = (read_table(spark, root, "cad_calls", ["calldescription"]).select(F.col("calldescription").alias("header"))
             .unionByName(read_table(spark, root, "tickets", ["violation_description"])
                          .select(F.col("violation_description").alias("header")))
             .where(F.col("header").isNotNull()).distinct())
    named = heads.withColumns({"strict": header_strict("header"), "light": header_light("header")})
    counts = named.groupBy(F.col("strict").alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    return (named.join(counts, F.col("strict") == F.col("_s"))
            .select("header", "strict", "light", (F.col("_n") > 1).alias("collides")))


PARTNER_SINCE = dt.date(2025, 3, 1)
PARTNER_CALL_COLUMNS = ["incident_id", "agency", "incident_address", "zip", "priority", "callcode", "calldescription",
                        "category", "call_date", "call_time", "responding_unit", "geox", "geoy"]


def partner_calls(calls: DataFrame, regions: DataFrame, since: dt.date = PARTNER_SINCE, mark=None) -> DataFrame:
    """Unmasked distinct calls since ``since`` (above ``mark`` when given) with neighborhood and district."""
    rows = incremental.above_mark(calls.dropDuplicates(), "incident_id", mark)
    rows = rows.where(F.to_date("call_date") >= F.lit(since))
    index = spatial.region_layer_index(regions.where(F.col("layer").isin("neighborhood", "council_district")),
                                       REGION_CELL_FT)
    stamped = spatial.stamp_regions(with_true_point(rows), "_px", "_py", index, {
        "neighborhood": ("neighborhood", "name"), "_district": ("council_district", "region_id")}, REGION_CELL_FT)
    return stamped.select(*PARTNER_CALL_COLUMNS, "neighborhood",
                          F.col("_district").cast("int").alias("council_district"))


def export_partner_calls(spark: SparkSession, calls: DataFrame, regions: DataFrame, folder: str) -> DataFrame:
    """Add the calls above the previous extract's high-water mark to the extract and its CSV files; returns them."""
    mark = incremental.high_water_mark(tables.read_batches(spark, f"{folder}/master"), "incident_id")
    return files.export_batches(spark, partner_calls(calls, regions, mark=mark), folder)


def partner_call_extract(spark: SparkSession, root: str) -> DataFrame:
    """Unmasked distinct calls for a research partner, appended to a CSV extract by id mark."""
    return export_partner_calls(spark, read_table(spark, root, "cad_calls", heavy=True), read_table(spark, root, "map_regions"),
                                work_path(spark, "partner_calls", uuid.uuid4().hex))
