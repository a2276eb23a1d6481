"""Further jobs: SQL statements, brute-force projection and tiles, numbering, header names, NUL scrubbing."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.plans import crime, directory, dispatch, parcels, service_requests, vehicles
from projection_brute import to_lonlat

SQL_JOBS = {
    "crime_new_incidents": crime.crime_new_incidents,
    "report_number_dedupe": crime.report_number_dedupe,
    "partner_incident_extract": lambda s, r: crime.partner_incidents(read_table(s, r, "crime_reports")),
    "partner_vehicle_extract": lambda s, r: vehicles.partner_positions(read_table(s, r, "vehicle_log")),
    "call_duration_parse": dispatch.call_duration_parse,
    "call_high_water_extract": dispatch.call_high_water_extract,
    "parcel_timeline": parcels.parcel_timeline,
    "call_address_cleanup": dispatch.call_address_cleanup,
    "address_generalization": dispatch.address_generalization,
    "header_normalization": dispatch.header_normalization,
    "place_rule_chain_resolution": dispatch.place_rule_chain_resolution,
    "text_nul_scrub": dispatch.text_nul_scrub,
    "place_rule_lookup": dispatch.place_rule_lookup,
    "redaction_keyword_lookup": dispatch.redaction_keyword_lookup,
    "issue_flatten": service_requests.issue_flatten,
    "incident_serial_numbers": crime.incident_serial_numbers,
    "issue_map_features": service_requests.issue_map_features,
}


def test_points_against_iterative_inverse(spark, sf001):
    rows = dispatch.call_points_wgs84(spark, sf001).limit(2000).collect()
    calls = {}
    for c in read_table(spark, sf001, "cad_calls", ["incident_id", "geox", "geoy"]).collect():
        calls.setdefault(c.incident_id, set()).add((c.geox, c.geoy))
    checked = 0
    for r in rows:
        if r.longitude is None:
            continue
        best = min(math.hypot(*(a - b for a, b in zip(to_lonlat(x, y), (r.longitude, r.latitude))))
                   for x, y in calls[r.incident_id] if x and y and x > 0 and y > 0)
        assert best < 1e-9
        checked += 1
        assert re.fullmatch(r"location \(-?\d+\.\d{5},-?\d+\.\d{5}\)", r.location)
    assert checked > 100


def _tile(lon, lat, z):
    n = 2 ** z
    x = math.floor((lon + 180) / 360 * n)
    y = math.floor((1 - math.log(math.tan(math.radians(lat)) + 1 / math.cos(math.radians(lat))) / math.pi) / 2 * n)
    return x, y


def test_tiles_match_brute_force(spark, odd):
    from collections import Counter
    expected = Counter()
    for p in read_table(spark, odd, "parcels").where("shape is not null").collect():
        vs = [v for part in p.shape for ring in part for v in ring]
        lons, lats = zip(*[to_lonlat(v.x, v.y) for v in vs])
        w, s, e, n = min(lons), min(lats), max(lons), max(lats)
        for z in range(13, 20):
            x0, y0 = _tile(w, n, z)
            x1, y1 = _tile(e, s, z)
            for x in range(x0, x1 + 1):
                for y in range(y0, y1 + 1):
                    expected[(z, x, y)] += 1
    got = {(r.z, r.x, r.y): r.features for r in parcels.parcel_tiles(spark, odd).collect()}
    assert got == dict(expected)


def test_serial_numbers(spark, odd):
    rows = crime.incident_serial_numbers(spark, odd).collect()
    assert sorted(r.uniq for r in rows) == list(range(1, len(rows) + 1))
    key = lambda r: (r.crime_id is not None, r.crime_id or 0, r.reported_at is not None, r.reported_at or 0,
                     r.report_number is not None, r.report_number or "")
    by_uniq = sorted(rows, key=lambda r: r.uniq)
    assert [key(r) for r in by_uniq] == sorted(key(r) for r in rows)


def test_header_names(spark, sf001):
    rows = dispatch.header_normalization(spark, sf001).collect()
    strict = {}
    for r in rows:
        s = re.sub(r"[().?&'#]", "", r.header)
        s = re.sub(r"[/\s]", "_", s)
        s = re.sub("_+", "_", s).strip("_").lower()
        assert r.strict == s
        assert r.light == re.sub("[:#]", "", r.header).replace(" ", "_").lower()
        strict.setdefault(s, 0)
        strict[s] += 1
    assert all(r.collides == (strict[r.strict] > 1) for r in rows)


@pytest.mark.parametrize("header,strict,light", [("Owner's Name (Last/First)?", "owners_name_last_first", None),
                                                 ("Item #", None, "item_")])
def test_header_examples(spark, header, strict, light):
    from civicflow.functions.text import header_light, header_strict
    row = spark.createDataFrame([(header,)], "h string").select(header_strict("h"), header_light("h")).first()
    assert strict is None or row[0] == strict
    assert light is None or row[1] == light


def test_nul_scrub(spark, odd):
    src = read_table(spark, odd, "cad_calls")
    out = dispatch.text_nul_scrub(spark, odd)
    assert out.columns == src.columns
    assert out.where(F.col("notes").contains("\u0000")).count() == 0
    again = out.select([F.regexp_replace(c, "\u0000", "").alias(c) if t == "string" else F.col(c)
                        for c, t in out.dtypes])
    assert again.exceptAll(out).count() == 0 and out.count() == src.count()


def test_service_master_latest_rows(spark, odd):
    issues = read_table(spark, odd, "service_issues")
    master = service_requests.master_rows(issues, read_table(spark, odd, "map_regions")).collect()
    assert len({r.id for r in master}) == len(master) == issues.select("id").distinct().count()
    latest = {}
    for r in issues.collect():
        if r.id not in latest or r.fetched_at > latest[r.id]:
            latest[r.id] = r.fetched_at
    by_id = {}
    for r in issues.collect():
        if r.fetched_at == latest[r.id]:
            by_id.setdefault(r.id, []).append(r)
    for m in master:
        cands = by_id[m.id]
        assert any(c.updated_at == m.updated_at and c.status == m.status for c in cands)


def test_public_view_redacts(spark, odd):
    pub = service_requests.service_request_public(spark, odd)
    bad = pub.where(F.col("request_type_title").isin(service_requests.SENSITIVE_TITLES) &
                    (F.col("lat").isNotNull() | F.col("location").isNotNull() | (F.col("address") != "Redacted")))
    assert bad.count() == 0
    assert pub.where(F.col("description") == "NaN").count() == 0


def test_header_rows_of_every_survey_sheet_are_dropped(spark, sf0001):
    sheets = {"a": spark.createDataFrame([("Case #", "Property Address"), ("1", "12 Main St"), ("2", "Location")],
                                         "case string, property_address string"),
              "b": spark.createDataFrame([("Vacant Case", " Location ", None), ("3", "14 Main St", "x")],
                                         "vacant_case string, location string, visit string")}
    mappings = {"a": {"case": "case_no", "property_address": "address"},
                "b": {"vacant_case": "case_no", "location": "address", "visit": "action"}}
    out = directory.consolidate_sheets(sheets, mappings, read_table(spark, sf0001, "parcels"))
    assert sorted(r["case_no"] for r in out.select("case_no").collect()) == ["1", "2", "3"]
