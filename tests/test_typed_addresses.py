"""Streets meant by hand-typed addresses, against a comparison with every street name, and where permits are placed. All
names are made up for the tests."""

from __future__ import annotations

import random
import re

from civicflow.catalog import read_table
from civicflow.operators import fuzzy
from civicflow.plans import geocoding, permits


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name: str) -> str:
    return " ".join(re.sub(r"[^A-Z0-9\s]", "", name.upper()).split())


def meant(typed: str | None, streets: set[str]) -> tuple:
    """The closest street and its edits, by looking at all of them."""
    if typed is None:
        return None, None
    found = sorted((min(edits(plain(typed), f) for f in {plain(s), " ".join(plain(s).split()[:-1])} if f), s) for s in streets)
    return (found[0][1], found[0][0]) if found[0][0] <= 2 and found[1][0] > found[0][0] else (None, None)


def test_every_typed_address_finds_the_closest_street(spark, odd):
    streets = read_table(spark, odd, "street_segments")
    names = {r[0] for r in streets.select("street_name").distinct().collect()}
    pick, rows = random.Random(2), [("12", None), (None, "1ST ST"), ("x", ""), ("7", "x" * 3_000), ("99999999999999999999", "2ND ST"), ("5", "2ND")]
    for name in sorted(names):
        for _ in range(4):
            letters = list(name)
            for _ in range(pick.randrange(4)):
                at = pick.randrange(len(letters))
                letters[at:at + 1] = pick.choice([[], ["Q"], [letters[at], "E"], [letters[at].lower()], [letters[at], " ", " "]])
                letters = letters or ["A"]
            rows.append((f" {pick.randrange(6_000)}-{pick.randrange(9)}", "".join(letters)))
    rows = [*{*rows}]
    got = geocoding.street_locations(spark.createDataFrame(rows, "street_number string, street_name string"), streets).collect()
    assert len(got) == len(rows)
    assert {(r["street_number"], r["street_name"]): (r["street"], r["edits"]) for r in got} == {r: meant(r[1], names) for r in rows}
    assert sum((r["edits"] or 0) > 0 for r in got) > 100

    ranges = [r for r in streets.orderBy("gid").collect() if r["from_address"] is not None and r["to_address"] is not None]
    for r in got[:150]:
        number = re.match(r"[0-9]+", (r["street_number"] or "").strip())
        segment = next((s for s in ranges if number and s["street_name"] == r["street"] and s["from_address"] <= int(number[0]) <= s["to_address"]), None)
        assert (r["x"] is None) == (segment is None)
        if segment and len(segment["geom"]) == 1 and len(segment["geom"][0]) == 2:
            (a, b), share = segment["geom"][0], (int(number[0]) - segment["from_address"]) / (segment["to_address"] - segment["from_address"])
            assert abs(r["x"] - a["x"] - share * (b["x"] - a["x"])) + abs(r["y"] - a["y"] - share * (b["y"] - a["y"])) < 1e-3


def test_equally_close_names_are_left_out(spark):
    known = spark.createDataFrame([("OAK ST", "OAK"), ("OAT ST", "OAT"), ("ELM ST", "ELM"), ("ELM ST", "ELM ST"), ("NONE", None)], "match string, form string")
    typed = spark.createDataFrame([("OAX",), ("OAK",), ("EL",), (None,), ("",), ("BIRCH",)], "name string")
    assert {tuple(r) for r in fuzzy.closest_names(typed, known).collect()} == {("OAK", "OAK ST", 0), ("EL", "ELM ST", 1)}


def test_permits_of_known_parcels_are_located(spark, odd, sf001):
    for root in (sf001, odd):
        shaped = read_table(spark, root, "parcels", ["parcel_no", "shape"]).where("shape is not null").select("parcel_no").distinct()
        register = permits.permit_register(spark, root).cache()
        assert register.join(shaped, "parcel_no", "left_semi").where("location is null").count() == 0
        assert register.where("location is not null").count() > 0.95 * register.count()


def test_typed_addresses_are_all_there_once(spark, odd):
    got = geocoding.typed_address_locations(spark, odd)
    assert got.count() == geocoding.typed_addresses(spark, odd).count() == got.select("street_number", "street_name").distinct().count()
