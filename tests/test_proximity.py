"""Nearest places and places within a radius, against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from civicflow.catalog import read_table
from civicflow.operators import proximity
from civicflow.plans import land_bank, parcels


@pytest.fixture(scope="module")
def points():
    """A dense town, a few far places, copies, keys with several points, and places nowhere."""
    pick = random.Random(1)
    rows = [(f"p{i % 380}", pick.uniform(0, 1_000), pick.uniform(0, 1_000)) for i in range(400)]
    rows += [("far", 1e6, -5e5), ("farther", 2e6, 0.0), *[(f"same{i}", 5.0, 5.0) for i in range(15)], rows[0]]
    return rows + [("a", None, 1.0), ("b", float("nan"), 1.0), (None, 3.0, 3.0)]


def distances(probe: str, rows: list) -> dict[str, float]:
    found: dict[str, float] = {}
    for k, x, y in rows:
        for other, u, v in rows:
            if k == probe and other not in (None, probe) and all(c is not None and math.isfinite(c) for c in (x, y, u, v)):
                found[other] = min(found.get(other, math.inf), math.hypot(x - u, y - v))
    return found


def test_nearest_places_equal_all_pairs(spark, points):
    table = spark.createDataFrame(points, "place string, x double, y double")
    asked = ["p1", "p7", "p379", "far", "farther", "same3", "a"]
    probes = table.where(table.place.isin(asked)).withColumnRenamed("place", "probe")
    got: dict[str, list] = {p: [] for p in asked}
    for r in proximity.nearest_places(probes, table, 10).collect():
        got[r["probe"]].append((r["place"], r["rank"], round(r["distance"], 6)))
    for probe in asked:
        every = distances(probe, points)
        ranked = {p: 1 + sum(other < d for other in every.values()) for p, d in every.items()}
        assert sorted(got[probe]) == sorted((p, n, round(every[p], 6)) for p, n in ranked.items() if n <= 10), probe
    assert len(got["same3"]) == 14
    assert proximity.nearest_places(probes, table.where("false"), 10).count() == 0
    assert proximity.nearest_places(probes, table.where("place = 'p2'"), 10).where("probe = 'farther'").count() == 1


def test_places_within_a_radius(spark, points):
    table = spark.createDataFrame(points, "place string, x double, y double")
    got = proximity.places_within(table.withColumnRenamed("place", "probe").where("probe in ('p1', 'far')"), table, 150.0)
    assert {r["place"] for r in got.collect() if r["place"] not in ("p1", "far", None)} == {p for p, d in distances("p1", points).items() if d <= 150}
    assert "CartesianProduct" not in got._jdf.queryExecution().toString() and "NestedLoop" not in got._jdf.queryExecution().toString()


def test_demolition_notices_equal_all_pairs(spark, odd):
    roll = [(r["parcel_no"], r["x"], r["y"]) for r in parcels.with_centroid(read_table(spark, odd, "parcels")).collect() if r["parcel_no"]]
    got: dict[tuple, dict] = {}
    clean = {r["demolitions"]["demolition_id"]: r["demolitions"] for r in read_table(spark, odd, "land_bank_records", ["demolitions"]).where(
        "demolitions is not null").collect()}
    for r in land_bank.demolition_notices(spark, odd).collect():
        d = clean[r["demolition_id"]]
        assert d["status"] == "Demo Contracted" and d["contractor_name"] and not d["price"] <= 0
        due = d["planned_at"] or d["projected_at"]
        assert r["demolish_by"] == (due and due.strftime("%Y-%m-%dT%H:%M:%S"))
        got.setdefault((r["demolition_id"], d["parcel_no"].strip().upper().replace("-", "").removesuffix(".0").rstrip(".") + "."), {})[r["neighbour_parcel_no"]] = r["distance"]
    assert len(got) > 5
    for (_, parcel), near in list(got.items())[:12]:
        assert sorted(near.values()) == pytest.approx(sorted(distances(parcel, roll).values())[:len(near)]) and len(near) >= 10
