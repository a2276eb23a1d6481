"""Case and parcel jobs: SQL statements where they exist, brute force for the spatial ones."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions.text import clean_parcel_number
from civicflow.plans import cases, parcels, reference_sql
from compare import assert_same
from geometry_brute import centroid, contains

JOBS = {
    "case_latest_action": cases.case_latest_action,
    "case_milestones": cases.case_milestones,
    "annual_inspection_outcomes": cases.annual_inspection_outcomes,
    "case_parcel_orphans": cases.case_parcel_orphans,
    "parcel_search": parcels.parcel_search,
    "parcel_number_uniqueness": parcels.parcel_number_uniqueness,
    "payment_orphans": parcels.payment_orphans,
    "ticket_required_nulls": parcels.ticket_required_nulls,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, root), root, reference_sql(name))


def test_centroids_match_brute_force(spark, odd):
    got = sorted((r.parcel_no or "", round(r.x, 5), round(r.y, 5)) for r in parcels.parcel_points(spark, odd).collect())
    expected = []
    for p in read_table(spark, odd, "parcels").where("shape is not null").collect():
        cx, cy = centroid([[[v.asDict() for v in ring] for ring in part] for part in p.shape])
        expected.append((p.parcel_no or "", round(cx, 5), round(cy, 5)))
    assert got and got == sorted(expected)


def test_holed_two_part_centroid(spark):
    """A 10x10 square with a 2x2 hole, plus a separate 10x10 square."""
    def sq(x0, y0, s):
        x0, y0, s = float(x0), float(y0), float(s)
        return [{"x": x0, "y": y0}, {"x": x0 + s, "y": y0}, {"x": x0 + s, "y": y0 + s}, {"x": x0, "y": y0 + s},
                {"x": x0, "y": y0}]
    shape = [[sq(0, 0, 10), sq(1, 1, 2)], [sq(20, 0, 10)]]
    df = spark.createDataFrame([("P", shape)], "parcel_no string, shape array<array<array<struct<x:double,y:double>>>>")
    got = parcels.with_centroid(df).first()
    want = centroid([[[dict(v) for v in r] for r in p] for p in shape])
    assert math.isclose(got.x, want[0]) and math.isclose(got.y, want[1])


def test_zip_join_matches_brute_force(spark, odd):
    got = sorted((r.parcel_no or "", round(r.x, 6), r.zip_code or "") for r in parcels.parcel_zip_join(spark, odd).collect())
    regions = read_table(spark, odd, "map_regions").where("layer = 'zip_code'").dropDuplicates(["region_id"]).collect()
    polys = [(g.region_id, [[[v.asDict() for v in ring] for ring in part] for part in g.geom]) for g in regions]
    expected = []
    for p in read_table(spark, odd, "parcels").where("shape is not null").collect():
        c = centroid([[[v.asDict() for v in ring] for ring in part] for part in p.shape])
        hits = sorted(rid for rid, poly in polys if contains(poly, c[0], c[1]))
        for z in hits or [""]:
            expected.append((p.parcel_no or "", round(c[0], 6), z))
    assert got == sorted(expected)


def test_radius_search_rank(spark, sf001):
    rows = parcels.parcel_radius_search(spark, sf001).collect()
    assert all(r.distance <= parcels.RADIUS_FT for r in rows)
    ordered = sorted(rows, key=lambda r: r.distance)
    for r in ordered:
        assert r.rank == 1 + sum(1 for o in rows if o.distance < r.distance)


def test_shuffle_is_permutation_and_stable(spark, sf001):
    a = parcels.seeded_row_shuffle(spark, sf001)
    rows = a.collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    again = parcels.seeded_row_shuffle(spark, sf001).collect()
    assert {(r.position, r.parcel_no, r.address) for r in rows} == {(r.position, r.parcel_no, r.address) for r in again}
    shuffled_input = read_table(spark, sf001, "parcels", ["parcel_no", "address"]).repartition(5, F.rand(3))
    from civicflow.operators.relational import shuffle_rows
    third = shuffle_rows(shuffled_input, parcels.SHUFFLE_SEED).collect()
    assert {(r.position, r.parcel_no, r.address) for r in third} == {(r.position, r.parcel_no, r.address) for r in rows}


def test_mart_counts(spark, sf001):
    out = parcels.parcel_mart(spark, sf001)
    pr = read_table(spark, sf001, "parcels")
    assert out.count() == pr.where("parcel_no is not null").select("parcel_no").distinct().count() + \
        pr.where("parcel_no is null").count()
    for table, number, count in (("tickets", "parcel_no", "ticket_count"), ("case_actions", "parcel_dirty", "action_count")):
        held = Counter(r[0] for r in read_table(spark, sf001, table).select(clean_parcel_number(number)).collect())
        assert all(r[count] == (held[r["parcel_no"]] if r["parcel_no"] else 0) for r in out.collect())


def test_geocoded_addresses_match_brute_force(spark, odd):
    def key(text):
        return " ".join(text.upper().split())
    roll, keys = defaultdict(list), defaultdict(set)
    for p in read_table(spark, odd, "parcels").where("shape is not null and address is not null").collect():
        roll[key(p["address"])].append((p["parcel_no"], centroid(p["shape"])))
    for t in read_table(spark, odd, "tickets").collect():
        known = t["street_number"] is not None and t["street_name"] is not None
        keys[t["ticket_id"]].add(key(f"{t['street_number']} {t['street_name']}") if known else None)
    got = parcels.address_geocode(spark, odd).collect()
    assert any(r["parcel_no"] for r in got)
    for r in got:
        assert r["address_key"] in keys[r["ticket_id"]]
        answers = roll.get(r["address_key"], [(None, None)])
        point = None if r["x"] is None else pytest.approx((r["x"], r["y"]), abs=1e-3)
        assert any(number == r["parcel_no"] and at == point for number, at in answers)


def test_mart_tables(spark, tmp_path):
    target = str(tmp_path / "mart")
    roll = spark.createDataFrame([("01.", "1 OAK", "ANN"), ("01.", "1 OAK", "BO"), ("02.", "2 OAK", None), (None, "3 OAK", "CY"), (None, "3 OAK", "CY")],
                                 "parcel_no string, address string, owner_name string")
    fined = spark.createDataFrame([(1, "0-1"), (2, "01."), (3, "9"), (4, None), (5, "02")], "ticket_id long, parcel_no string")
    steps = spark.createDataFrame([(1, "02.0"), (2, "77")], "action_id long, parcel_dirty string")
    out = parcels.build_mart(spark, roll, fined, steps, target)
    assert sorted(map(tuple, out.collect()), key=str) == [
        ("01.", "1 OAK", "ANN", 2, 0), ("02.", "2 OAK", None, 1, 1), (None, "3 OAK", "CY", 0, 0), (None, "3 OAK", "CY", 0, 0)]

    def ids(name, match):
        return sorted(r[0] for r in parcels.child_rows(spark, target, name, match).collect())
    assert [ids("tickets", m) for m in ("known", "unknown", "none")] == [[1, 2, 5], [3], [4]]
    assert [ids("case_actions", m) for m in ("known", "unknown", "none")] == [[1], [2], []]
    assert [tuple(r) for r in spark.read.parquet(f"{target}/parcel_numbers").where("rows > 1").select("parcel_no", "rows").collect()] == [("01.", 2)]
