"""Written outputs and the remaining located jobs, against brute-force statements."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math

from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.plans import cases, crime, dispatch, parcels, service_requests
from civicflow.sinks import files
from geometry_brute import centroid, contains


def _clean(p):
    if p is None:
        return None
    s = "".join(ch for ch in p if not ch.isspace() and ch != "-").upper()
    if s.endswith(".0"):
        s = s[:-1]
    return s if "." in s else s + "."


def test_rental_compliance_brute_force(spark, odd):
    got = {r.case_no: r for r in cases.rental_compliance(spark, odd).collect()}
    actions = read_table(spark, odd, "case_actions").collect()
    par = read_table(spark, odd, "parcels").collect()
    known = {_clean(p.parcel_no) for p in par if p.parcel_no is not None}
    start, end = dt.datetime(2025, 7, 1), dt.datetime(2026, 7, 1)
    by_case = {}
    for a in actions:
        if a.case_type in ("RENTAL REGISTRATION", "RENTAL CERTIFICATE"):
            by_case.setdefault(a.case_no, []).append(a)
    active = {c for c, rows in by_case.items() if any(r.created_at and start <= r.created_at < end for r in rows)}
    assert set(got) == active
    cents = {}
    for p in par:
        if p.shape is not None and p.parcel_no is not None:
            cents.setdefault(_clean(p.parcel_no), []).append(
                centroid([[[v.asDict() for v in r] for r in part] for part in p.shape]))
    for c in active:
        r = got[c]
        if r.parcel_no is not None:
            assert r.parcel_no in known
        if r.parcel_no in cents:
            assert any(math.isclose(r.x, x, abs_tol=1e-6) and math.isclose(r.y, y, abs_tol=1e-6)
                       for x, y in cents[r.parcel_no])


def test_parcel_roll_stamps(spark, odd):
    regions = read_table(spark, odd, "map_regions").dropDuplicates(["layer", "region_id"]).collect()
    polys = [(g.layer, g.region_id, g.name, [[[v.asDict() for v in r] for r in p] for p in g.geom]) for g in regions]
    expected = []
    for p in read_table(spark, odd, "parcels").collect():
        d = n = None
        if p.shape is not None:
            cx, cy = centroid([[[v.asDict() for v in r] for r in part] for part in p.shape])
            ds = sorted(rid for lay, rid, _, poly in polys if lay == "council_district" and contains(poly, cx, cy))
            ns = sorted((rid, nm) for lay, rid, nm, poly in polys if lay == "neighborhood" and contains(poly, cx, cy))
            d = int(ds[0]) if ds else None
            n = ns[0][1] if ns else None
        years = [y for y in (p.res_year, p.com_year) if y is not None]
        expected.append((p.parcel_no or "", max(years) if years else None, d, n))
    got = [(r.parcel_no or "", r.year_built, r.council_district, r.neighborhood)
           for r in parcels.parcel_roll(spark, odd).collect()]
    key = lambda t: tuple("" if v is None else str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_geojson_features_keep_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, "A", -83.0, 42.3), (2, None, -83.1, 42.4)],
                               "id long, title string, longitude double, latitude double")
    out = str(tmp_path / "features")
    files.geojson_export(df, "longitude", "latitude", df.columns, out)
    feats = [json.loads(line) for f in glob.glob(f"{out}/part-*") for line in open(f)]
    assert len(feats) == 2 and all(f["geometry"]["type"] == "Point" for f in feats)
    assert all(set(f["properties"]) == {"id", "title", "longitude", "latitude"} for f in feats)
    assert any(f["properties"]["title"] is None for f in feats)


def test_partner_call_csv_and_mark(spark, sf0001, tmp_path):
    folder = str(tmp_path / "partner")
    calls, regions = read_table(spark, sf0001, "cad_calls"), read_table(spark, sf0001, "map_regions")
    first = dispatch.export_partner_calls(spark, calls, regions, folder).count()
    again = dispatch.export_partner_calls(spark, calls, regions, folder).count()
    assert first > 0 and again == 0
    text = spark.read.option("header", True).csv(f"{folder}/csv")
    assert text.count() == first and text.columns[0] == "incident_id"


def test_recent_crime_window(spark, sf001):
    rows = crime.crime_incident_recent(spark, sf001).collect()
    assert rows
    for r in rows:
        day = dt.date.fromisoformat(r.incident_timestamp[:10]) if r.incident_timestamp else None
        if day:
            assert dt.date(2026, 4, 2) <= day < dt.date(2026, 7, 1)


def test_map_features_only_located_public_rows(spark, sf0001):
    feats = service_requests.issue_map_features(spark, sf0001)
    assert feats.where(F.col("latitude").isNull() | F.isnan("latitude")).count() == 0
    titles = {r.title for r in feats.select("title").distinct().collect()}
    assert not titles & set(service_requests.SENSITIVE_TITLES)


def test_polygon_features_round_trip(spark, sf0001, tmp_path):
    from civicflow.sources.files import geojson_scan
    shapes = read_table(spark, sf0001, "parcels", ["parcel_no", "address", "shape"]).where("shape is not null")
    feats = files.polygon_features(shapes, "shape", ["parcel_no", "address"])
    docs = feats.select(F.concat(F.lit('{"type":"FeatureCollection","features":['), F.col("value"),
                                 F.lit("]}")).alias("value"))
    out = str(tmp_path / "layer")
    docs.write.text(out)
    back = geojson_scan(spark, out)
    assert back.count() == shapes.count()
    vertices = back.select(F.size(F.flatten(F.flatten("polygon"))).alias("n")).agg(F.sum("n")).first()[0]
    assert vertices == shapes.select(F.size(F.flatten(F.flatten("shape"))).alias("n")).agg(F.sum("n")).first()[0]


def test_dated_drop_prefers_today(spark, tmp_path):
    import pytest
    from civicflow.sources.files import dated_csv_scan, stamp
    folder = str(tmp_path / "drops")
    today = dt.date(2026, 3, 2)
    for day, value in ((today - dt.timedelta(days=1), "yesterday"), (today, "today")):
        spark.createDataFrame([(value,)], "v string").write.option("header", True).csv(
            f"{folder}/payments_{stamp(day)}.csv")
    got = dated_csv_scan(spark, folder, "payments", today).collect()
    assert [r.v for r in got] == ["today"] and got[0].drop_date == today
    later = dated_csv_scan(spark, folder, "payments", today + dt.timedelta(days=1)).collect()
    assert [r.v for r in later] == ["today"]
    with pytest.raises(FileNotFoundError):
        dated_csv_scan(spark, folder, "payments", today + dt.timedelta(days=5))


def test_partner_positions_append_once(spark, sf0001, tmp_path):
    from civicflow.plans import vehicles
    folder = str(tmp_path / "veh")
    log = read_table(spark, sf0001, "vehicle_log")
    first = vehicles.export_partner_positions(spark, log, folder).count()
    again = vehicles.export_partner_positions(spark, log, folder).count()
    assert first == vehicles.partner_positions(log).count() and again == 0
    assert spark.read.option("header", True).csv(f"{folder}/csv").count() == first
