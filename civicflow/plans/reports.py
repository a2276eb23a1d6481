"""Reports that put several departments' records side by side or follow them over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions import geo
from civicflow.functions.text import clean_parcel_number
from civicflow.functions.values import elapsed_days, is_number, local_wall_clock
from civicflow.operators import spatial
from civicflow.operators.relational import union_tagged
from civicflow.plans.dispatch import REGION_CELL_FT, true_point
from civicflow.plans.parcels import with_centroid
from civicflow.sources.feeds import feed

CLOSED = ["Closed", "Archived"]
DISTANCE_STEP_FT, DISTANCE_BANDS = 400, 4
DAYS_STEP, DAYS_BANDS = 7, 4


def month_of(moment: Column) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.date_format(moment, "yyyy-MM")


# ---- units --------------------------------------------------------------------------------------------------

def unit_workload(log: DataFrame) -> DataFrame:
    """Hours that each unit spent in every status per month, and the calls it worked on meanwhile.

    A status holds until the unit's next ping. That is sought within the day; a day's last ping is followed by the first of the
    unit's next active day, so no task needs all pings of a busy unit."""
    rows = log.where("unit_code is not null and logged_at is not null").withColumns(
        {"unit_code": F.trim("unit_code"), "day": F.to_date("logged_at")})
    pings = rows.select("unit_code", "day", "logged_at", "log_id", "status").distinct()
    order = Window.partitionBy("unit_code", "day").orderBy("logged_at", "log_id", "status")
    days = pings.groupBy("unit_code", "day").agg(F.min("logged_at").alias("first")).withColumn(
        "onward", F.lead("first").over(Window.partitionBy("unit_code").orderBy("day"))).drop("first")
    held = pings.withColumn("until", F.lead("logged_at").over(order)).join(days, ["unit_code", "day"]).withColumn(
        "until", F.coalesce("until", "onward", "logged_at"))
    start = F.date_trunc("month", "logged_at").cast("timestamp_ntz")
    split = held.withColumn("start", F.explode(F.sequence(start, F.date_trunc("month", "until").cast("timestamp_ntz"), F.expr("interval 1 month"))))
    piece = split.withColumn("days", elapsed_days(F.greatest("logged_at", "start"), F.least("until", F.expr("start + interval 1 month"))))
    hours = piece.where((F.col("days") > 0) | (F.col("start") <= F.col("logged_at"))).groupBy(
        "unit_code", month_of(F.col("start")).alias("month"), "status").agg((24 * F.sum("days")).alias("hours"))
    calls = rows.select("unit_code", month_of(F.col("day")).alias("month"), "status", "incident_id").where("incident_id is not null").distinct() \
        .groupBy("unit_code", "month", F.col("status").alias("_status")).agg(F.count("*").alias("calls"))
    return hours.join(calls, (hours.unit_code == calls.unit_code) & (hours.month == calls.month) & F.col("status").eqNullSafe(F.col("_status")), "left").select(
        hours.unit_code, hours.month, "status", "hours", F.coalesce("calls", F.lit(0)).alias("calls"))


def unit_workload_report(spark: SparkSession, root: str) -> DataFrame:
    """How each emergency unit spends its time."""
    return unit_workload(read_table(spark, root, "vehicle_log", ["log_id", "logged_at", "unit_code", "status", "incident_id"]))


# ---- service requests -----------------------------------------------------------------------------------------

def request_backlog(issues: DataFrame) -> DataFrame:
    """Open requests at the end of every month by type, and how old they were, as the latest poll before then shows them."""
    last = issues.agg(F.max("fetched_at")).first()[0]
    polls = issues.groupBy("id", "fetched_at").agg(
        F.coalesce(F.max(F.col("status").isin(CLOSED)), F.lit(False)).alias("closed"), F.min("request_type.title").alias("request_type"),
        F.min(local_wall_clock("created_at")).alias("created"))
    known_until = F.coalesce(F.lead("fetched_at").over(Window.partitionBy("id").orderBy("fetched_at")),
                             F.expr("interval 1 month") + F.date_trunc("month", F.lit(last)).cast("timestamp_ntz"))
    shown = polls.withColumn("until", known_until).where("not closed").withColumns({
        "from": F.date_trunc("month", "fetched_at").cast("timestamp_ntz"), "to": F.date_trunc("month", "until").cast("timestamp_ntz")})
    ends = shown.where("to > from").withColumn("month_end", F.explode(F.expr("sequence(from + interval 1 month, to, interval 1 month)")))
    aged = ends.withColumn("age", elapsed_days("created", "month_end"))
    return aged.groupBy(month_of(F.col("month_end") - F.expr("interval 1 day")).alias("month"), "request_type").agg(
        F.count("*").alias("open_issues"), F.expr("percentile_disc(0.5) within group (order by age)").alias("median_age_days"),
        F.max("age").alias("oldest_age_days"))


def request_backlog_report(spark: SparkSession, root: str) -> DataFrame:
    """The backlog of service requests at every month's end."""
    return request_backlog(read_table(spark, root, "service_issues", ["id", "fetched_at", "status", "request_type", "created_at"]))


# ---- neighborhoods --------------------------------------------------------------------------------------------

def scorecard(events: dict[str, DataFrame], regions: DataFrame) -> DataFrame:
    """Different ids of each kind of ``events`` (``id, at, x, y``) by neighborhood and month; those without a date or place count
    nowhere."""
    index = spatial.region_layer_index(regions.where("layer = 'neighborhood'"), REGION_CELL_FT)
    dated = union_tagged({kind: df.select("id", month_of(F.col("at")).alias("month"), "x", "y") for kind, df in events.items()}, "kind")
    placed = spatial.stamp_regions(dated.where("month is not null and x is not null and y is not null").distinct(), "x", "y", index,
                                   {"neighborhood": ("neighborhood", "name")}, REGION_CELL_FT)
    once = placed.where("neighborhood is not null").select("neighborhood", "month", "kind", "id").distinct()
    return once.groupBy("neighborhood", "month").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in events])


def neighborhood_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Calls, crimes, service requests, blight tickets and finished demolitions of every neighborhood and month."""
    def from_degrees(df: DataFrame, lon: str, lat: str) -> DataFrame:
        x, y = geo.state_plane_sql(lon, lat)
        known = is_number(lon) & is_number(lat)
        return df.withColumns({"x": F.when(known, F.expr(x)), "y": F.when(known, F.expr(y))})
    x, y = true_point()
    calls = read_table(spark, root, "cad_calls", ["incident_id", "call_date", "geox", "geoy"], heavy=True).select(
        F.col("incident_id").alias("id"), F.col("call_date").try_cast("date").alias("at"), x.alias("x"), y.alias("y"))
    x, y = true_point("x100", "y100")
    crimes = read_table(spark, root, "crime_reports").where("snapshot = 2").select(
        F.col("crime_id").alias("id"), F.try_to_timestamp("incident_date", F.lit("MM/dd/yyyy")).alias("at"), (x / 100).alias("x"), (y / 100).alias("y"))
    requests = from_degrees(read_table(spark, root, "service_issues", ["id", "created_at", "lng", "lat"]), "lng", "lat").withColumn(
        "at", local_wall_clock("created_at"))
    centres = with_centroid(read_table(spark, root, "parcels", ["parcel_no", "shape"], heavy=True)).select(
        clean_parcel_number("parcel_no").alias("parcel"), "x", "y")
    tickets = read_table(spark, root, "tickets", ["ticket_id", "is_void", "issued_at", "parcel_no"]).where("is_void = 0").select(
        F.col("ticket_id").alias("id"), F.col("issued_at").alias("at"), clean_parcel_number("parcel_no").alias("parcel")).join(centres, "parcel")
    demolitions = from_degrees(feed(spark, root, "land_bank_records", "demolitions"), "longitude", "latitude").select(
        F.col("demolition_id").alias("id"), F.col("knocked_down_at").alias("at"), "x", "y")
    return scorecard({"calls": calls, "crimes": crimes, "requests": requests, "tickets": tickets, "demolitions": demolitions},
                     read_table(spark, root, "map_regions"))


# ---- crime ------------------------------------------------------------------------------------------------------

def near_repeats(incidents: DataFrame) -> DataFrame:
    """How many pairs of ``incidents(crime_id, category, day, x, y)`` lie in each band of distance and time, and how many chance would
    put there, by category.

    Incidents of one place and day are one weighted row. Only rows within the widest distance are paired, once for each two cells of the
    map; pairs by time alone come from the number of incidents a day, and all pairs from their total. What rows of one incident add is
    taken off."""
    widest = DISTANCE_STEP_FT * DISTANCE_BANDS
    rows = incidents.distinct()

    def band(apart: str, step: int, bands: int) -> Column:  # the one after the last holds all that is farther apart
        return F.when(F.col(apart) <= step * bands, F.greatest(F.ceil(F.col(apart) / step), F.lit(1))).otherwise(bands + 1).cast("int")

    def by_band(pairs: DataFrame, weight: Column, name: str) -> DataFrame:
        apart = pairs.select("a.category", F.hypot(F.col("a.x") - F.col("b.x"), F.col("a.y") - F.col("b.y")).alias("feet"),
                             F.abs(F.datediff("a.day", "b.day")).alias("days"), weight.alias("n"))
        return apart.groupBy("category", band("feet", DISTANCE_STEP_FT, DISTANCE_BANDS).alias("d"),
                             band("days", DAYS_STEP, DAYS_BANDS).alias("t")).agg(F.sum("n").alias(name))

    own = by_band(rows.alias("a").join(rows.alias("b"), F.expr("a.category = b.category and a.crime_id = b.crime_id")),
                  F.lit(1), "own")  # both ways, and each with itself

    points = rows.groupBy("category", "day", "x", "y").agg(F.count("*").alias("w"))
    # Without nulls in the cells, the join needs no filter of its own, and everything below reads the same shuffled points.
    cells = points.withColumns({"cx": F.coalesce(F.floor(F.col("x") / widest), F.lit(0)), "cy": F.coalesce(F.floor(F.col("y") / widest), F.lit(0))})
    # A cell meets four of its eight neighbors, and itself with the later day first. Only pairs of one cell and day are found both ways.
    steps = F.stack(F.lit(5), *map(F.lit, [0, 0, 0, 1, 1, -1, 1, 0, 1, 1])).alias("i", "j")
    around = cells.select("*", steps).select("category", "day", "x", "y", "w", F.expr("i <> 0 or j <> 0").alias("beside"),
                                             (F.col("cx") + F.col("i")).alias("cx"), (F.col("cy") + F.col("j")).alias("cy"))
    # Squares, with a foot to spare, rule out most pairs before any distance is taken.
    close = by_band(around.alias("a").join(cells.alias("b"), F.expr(
        f"""a.category = b.category and a.cx = b.cx and a.cy = b.cy and (a.beside or a.day >= b.day)
        and (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= {(widest + 1) ** 2}""")), F.expr("a.w * b.w * if(a.beside or a.day > b.day, 2, 1)"), "close")

    dates, bands = Window.partitionBy("category").orderBy(F.unix_date("day")), range(1, DAYS_BANDS + 1)
    within = {0: F.lit(0)} | {t: F.sum("w").over(dates.rangeBetween(-DAYS_STEP * t, DAYS_STEP * t)) for t in bands}
    daily = points.groupBy("category", "day").agg(F.sum("w").alias("w")).select(
        "category", "w", *[(F.col("w") * (within[t] - within[t - 1])).alias(str(t)) for t in bands])
    totals = daily.groupBy("category").agg((F.sum("w") * F.sum("w")).alias("all"), *[F.sum(str(t)).alias(str(t)) for t in bands])
    grid = totals.unpivot(["category", "all"], [str(t) for t in bands], "t", "soon").select(
        "category", F.explode(F.sequence(F.lit(1), F.lit(DISTANCE_BANDS))).alias("d"), F.col("t").cast("int").alias("t"), "all", "soon")

    counts = grid.unionByName(close, allowMissingColumns=True).unionByName(own, allowMissingColumns=True).groupBy("category", "d", "t").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("all", "soon", "close", "own")])

    def over(n: str, *by: str) -> Column:
        return F.sum(n).over(Window.partitionBy("category", *by))

    def pairs(both_ways: Column, own_pairs: Column) -> Column:
        return ((both_ways - own_pairs) / 2).cast("long")
    both = counts.select("category", "d", "t", pairs(F.col("all"), over("own")).alias("everything"), pairs(F.col("soon"), over("own", "t")).alias("soon"),
                         pairs(over("close", "d"), over("own", "d")).alias("near"), pairs(F.col("close"), F.col("own")).alias("observed"))
    expected = F.col("near").cast("double") * F.col("soon") / F.col("everything")
    return both.where((F.col("d") <= DISTANCE_BANDS) & (F.col("t") <= DAYS_BANDS) & (F.col("everything") > 0)).withColumn("expected", expected).select(
        F.col("category").alias("offense_category"), (DISTANCE_STEP_FT * F.col("d")).alias("distance_to"), (DAYS_STEP * F.col("t")).alias("days_to"),
        "observed", "expected", F.expr("try_divide(observed, expected)").alias("ratio"))


def near_repeat_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Whether crimes of a kind follow each other nearby and soon more than chance explains."""
    x, y = true_point("x100", "y100")
    return near_repeats(read_table(spark, root, "crime_reports", ["crime_id", "snapshot", "offense_category", "incident_date", "x100", "y100"])
                        .where("snapshot = 2 and offense_category is not null").select(
                            "crime_id", F.col("offense_category").alias("category"),
                            F.to_date(F.try_to_timestamp("incident_date", F.lit("MM/dd/yyyy"))).alias("day"), (x / 100).alias("x"), (y / 100).alias("y"))
                        .where("day is not null and x is not null and y is not null"))
