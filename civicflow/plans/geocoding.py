"""Geocoding through a pluggable resolver fed in batches, and address-range location on street centrelines.

``resolve_in_batches`` sends each distinct address once: the distinct set is spread over the executors and
each task hands its addresses to the resolver ``batch_size`` at a time (the hosted service takes 1,000 per
call), from Arrow batches, so nothing passes through the driver. The answers are joined back to every row.

``locate_on_ranges`` then places a parsed ``(house number, street)`` on the street centreline whose address
range holds the number, by linear interpolation along the line; the join is an equi-join on
``(street_name, hundred block)``, with each segment registered under every hundred its range spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions import geo
from civicflow.functions.text import address_key, plain_name, strip_ws
from civicflow.operators.fuzzy import closest_names
from civicflow.operators.tables import union_all
from civicflow.plans.trades import TRADES
from civicflow.session import pinned
from civicflow.sources.feeds import feed

BATCH = 1000
ANSWER_SCHEMA = "query string, house_number long, street string, matched boolean"
# Street type words and their standard abbreviations.
STREET_TYPES = {"AVENUE": "AVE", "STREET": "ST", "BOULEVARD": "BLVD", "DRIVE": "DR", "ROAD": "RD", "COURT": "CT",
                "PLACE": "PL", "LANE": "LN", "PARKWAY": "PKWY", "HIGHWAY": "HWY", "TERRACE": "TER"}
_ADDRESS = re.compile(r"^\s*(\d+)\s+(.+?)\s*$")

Resolver = Callable[[list[str]], list[dict]]


def parse_addresses(batch: list[str]) -> list[dict]:
    """Stand-in resolver: splits ``'123 MAIN STREET'`` into house number and standardized street name."""
    out = []
    for q in batch:
        m = _ADDRESS.match(q or "")
        if not m:
            out.append({"query": q, "house_number": None, "street": None, "matched": False})
            continue
        words = re.sub(r"\s+", " ", m.group(2).upper()).split(" ")
        words[-1] = STREET_TYPES.get(words[-1], words[-1])
        out.append({"query": q, "house_number": int(m.group(1)), "street": " ".join(words), "matched": True})
    return out


def resolve_in_batches(df: DataFrame, address: str, resolver: Resolver = parse_addresses, batch_size: int = BATCH,
                       schema: str = ANSWER_SCHEMA) -> DataFrame:
    """One answer row per distinct non-null address, from ``resolver`` called with at most ``batch_size``
    addresses at a time; every answer carries its ``query``."""
    distinct = df.select(F.col(address).alias("query")).where(F.col("query").isNotNull()).distinct()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        for pdf in frames:
            pending.extend(pdf["query"].tolist())
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield pd.DataFrame(resolver(chunk))
        if pending:
            yield pd.DataFrame(resolver(pending))

    return distinct.mapInPandas(run, schema)


def join_answers(df: DataFrame, address: str, answers: DataFrame) -> DataFrame:
    """Attach resolver answers to every row by its address; rows without an answer keep nulls."""
    return df.join(answers, F.col(address) == F.col("query"), "left").drop("query")


def locate_on_ranges(df: DataFrame, streets: DataFrame, number: str = "house_number", street: str = "street"
                     ) -> DataFrame:
    """Adds ``gid, x, y``: the point at the number's position along the centreline whose address range
    (``from_address`` to ``to_address``) holds it; the lowest gid when ranges overlap; null when none does."""
    ranges = streets.select("gid", F.col("street_name").alias("_street"), "from_address", "to_address", "geom",
                            F.explode(F.sequence(F.floor(F.col("from_address") / 100).cast("long"),
                                                 F.floor(F.col("to_address") / 100).cast("long"))).alias("_rh"))
    keyed = df.withColumn("_hundred", F.floor(F.col(number) / 100).cast("long"))
    cond = ((F.col(street) == F.col("_street")) & (F.col("_hundred") == F.col("_rh")) &
            F.col(number).between(F.col("from_address"), F.col("to_address")))
    hits = keyed.withColumn("_row", F.monotonically_increasing_id()).join(ranges, cond, "left").drop("_rh")
    t = F.when(F.col("to_address") > F.col("from_address"),
               (F.col(number) - F.col("from_address")) / (F.col("to_address") - F.col("from_address"))).otherwise(0.0)
    step = "named_struct('a', p[i - 1], 'b', p[i], 'len', hypot(p[i].x - p[i - 1].x, p[i].y - p[i - 1].y))"
    steps = f"flatten(transform(filter(geom, p -> size(p) > 1), p -> transform(sequence(1, size(p) - 1), i -> {step})))"
    share = "if(s.len = 0, 0D, least(1D, acc.left / s.len))"
    walk = ("aggregate(_steps, named_struct('left', _s * aggregate(_steps, 0D, (t, s) -> t + s.len), 'x', geom[0][0].x, 'y', geom[0][0].y), "
            "(acc, s) -> if(acc.left < 0, acc, named_struct('left', if(acc.left > s.len, acc.left - s.len, -1D), "
            f"'x', s.a.x + {share} * (s.b.x - s.a.x), 'y', s.a.y + {share} * (s.b.y - s.a.y))))")
    located = (hits.withColumns({"_s": t, "_steps": F.expr(steps)})
               .withColumn("_pt", F.when(F.col("gid").isNotNull(), F.expr(walk))))
    best = located.withColumn("_pick", F.struct(F.col("gid").isNull().alias("_miss"), "gid", "_pt"))
    cols = [c for c in df.columns]
    one = best.groupBy("_row", *cols).agg(F.min("_pick").alias("_p"))
    return one.select(*cols, F.col("_p.gid").alias("gid"), F.col("_p._pt.x").alias("x"), F.col("_p._pt.y").alias("y"))


MOST_EDITS = 2


def street_forms(streets: DataFrame) -> DataFrame:
    """``(match, form)``: every street name, and what people write for it: the whole name, or all but its last word."""
    names = streets.select(F.col("street_name").alias("match")).where("match is not null").distinct()
    whole = names.withColumn("form", plain_name("match"))
    return whole.unionByName(whole.withColumn("form", F.regexp_replace("form", r" ?[^ ]*$", ""))).where("form != ''").distinct()


def split_address(col: str) -> tuple[F.Column, F.Column]:
    """What stands before and after the first white space of a trimmed address; both null without any."""
    parts = F.split(strip_ws(col), r"\s+", 2)
    return F.when(F.size(parts) == 2, parts[0]), F.when(F.size(parts) == 2, parts[1])


def house_number(col: str) -> F.Column:
    """The digits that a street number starts with."""
    return F.regexp_extract(strip_ws(col), r"^[0-9]+", 0).try_cast("long")


def meant_streets(typed: DataFrame, streets: DataFrame) -> DataFrame:
    """Adds ``street, edits, house_number`` to ``typed(street_number, street_name, ...)``: the street of the map that the typed name
    means, up to two mistakes included. Each different name is looked up once."""
    named = typed.withColumns({"_name": plain_name("street_name"), "house_number": house_number("street_number")})
    names = pinned(named.select(F.col("_name").alias("name")).distinct())
    found = pinned(closest_names(names, street_forms(streets), MOST_EDITS)).select(F.col("name").alias("_name"), F.col("match").alias("street"), "edits")
    return named.join(found, "_name", "left").drop("_name")


def street_locations(typed: DataFrame, streets: DataFrame) -> DataFrame:
    """Adds ``x, y`` to what ``meant_streets`` finds: the point of the number in the street's address range. Each different address is
    located once."""
    meant = meant_streets(typed, streets)
    wanted = meant.select("street", "house_number").where("street is not null and house_number is not null").distinct()
    return meant.join(locate_on_ranges(wanted, streets).drop("gid"), ["street", "house_number"], "left")


def typed_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every different street number and name as typed on tickets and trade permits."""
    number, street = split_address("site_address")
    permits = [feed(spark, root, "building_records", f"trade_{name}").select(number.alias("street_number"), street.alias("street_name"))
               .where("street_name is not null") for name in TRADES]
    return union_all([read_table(spark, root, "tickets", ["street_number", "street_name"]), *permits]).distinct()


def typed_address_locations(spark: SparkSession, root: str) -> DataFrame:
    """The street that every typed address means, the mistakes in its name, and the location of its house number."""
    return street_locations(typed_addresses(spark, root), read_table(spark, root, "street_segments")).select(
        "street_number", "street_name", "street", "edits", "x", "y")


def geocode_resolver_batches(spark: SparkSession, root: str) -> DataFrame:
    """Ticket violation addresses resolved in batches of 1,000 and located on street address ranges."""
    tickets = read_table(spark, root, "tickets", ["ticket_id", "street_number", "street_name"])
    keyed = tickets.withColumn("address", F.when(F.col("street_number").isNotNull() & F.col("street_name").isNotNull(),
                                                 address_key(F.concat_ws(" ", "street_number", "street_name"))))
    answers = resolve_in_batches(keyed, "address")
    located = locate_on_ranges(join_answers(keyed.select("ticket_id", "address"), "address", answers),
                               read_table(spark, root, "street_segments"))
    lon, lat = geo.wgs84_sql("x", "y")
    return located.select("ticket_id", "address", "house_number", "street", "matched", "gid", "x", "y",
                          F.expr(lon).alias("longitude"), F.expr(lat).alias("latitude"))
