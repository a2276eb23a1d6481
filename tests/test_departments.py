"""Departmental publications, reports and stop-safe tables, by rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.operators import tables
from civicflow.plans import dispatch, finance, food, geocoding, parcels, permits, service_requests, vehicles


def test_issue_groups(spark):
    rows = [(1, 2), (2, 3), (3, 1), (5, 99), (6, 99), (7, 7), (8, None), (1, None), (9, 8), (1, 2)]
    got = service_requests.duplicate_groups(spark.createDataFrame(rows, "id long, canonical_issue_id long")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (6, 5, 2), (7, 7, 1), (8, 8, 2), (9, 8, 2)]


def test_owner_portfolios(spark):
    roll = [("Ann, Co.", "01000001."), ("ANN CO", "01-000001"), ("Bo", "01000001."), ("Bo", None), ("Cy", None), ("", "02000002."), (None, "02000002.")]
    fined = [("01000001", 0, 10), ("01000001.", 0, None), ("01000001.", 1, 99), ("03000003.", 0, 5)]
    open_ = [("c1", "Open", "01000001"), ("c1", "Open", "01000001."), ("c2", "Closed", "01000001")]
    got = parcels.portfolios(
        spark.createDataFrame(roll, "owner_name string, parcel_no string"),
        spark.createDataFrame(fined, "parcel_no string, is_void int, fine_amount int").withColumn("issued_at", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")),
        spark.createDataFrame(open_, "case_no string, case_status string, parcel_dirty string")).collect()
    assert {r["owner"]: (r["parcel_count"], r["ticket_count"], int(r["fine_total"]), r["open_case_count"]) for r in got} == {
        "ANN CO": (1, 2, 10, 1), "BO": (1, 2, 10, 1), "CY": (0, 0, 0, 0)}


def test_response_times(spark, sf0001):
    rows = [(i, "2025-03-02", "1", t, 0.0, 0.0) for i, t in enumerate(["1.0", "2.0", "3.0", "1,004.0", None])] + [(0, "2025-03-02", "1", "1.0", 0.0, 0.0), (9, None, "1", "5", 0.0, 0.0)]
    calls = spark.createDataFrame(rows, "incident_id long, call_date string, priority string, total_response_time string, geox double, geoy double")
    got = dispatch.response_times(calls, read_table(spark, sf0001, "map_regions")).collect()
    assert [tuple(r) for r in got] == [("2025-03", None, "1", 5, 4, 2.0, 1004.0)]


def test_escrow_file_is_loaded_once(spark, sf0001, tmp_path):
    balances = finance.escrow_balances(spark, sf0001)
    once = finance.load_balances(spark, str(tmp_path / "b"), balances).count()
    assert once == finance.load_balances(spark, str(tmp_path / "b"), balances).count() == balances.count() > 0


def test_food_findings_have_one_row_each(spark, sf001):
    found = food.food_findings(spark, sf001)
    assert found.count() == found.select("finding_id").distinct().count() > 0
    counts = food.food_inspections(spark, sf001).where("in_compliance = 'Yes' and critical_count > corrected_critical_count").count()
    assert counts == 0


def test_permit_views(spark, sf001):
    views = Counter(r["view"] for r in permits.permit_case_views(spark, sf001).collect())
    records = read_table(spark, sf001, "building_records", ["permit_cases"]).where("permit_cases is not null")
    assert views["right_of_way"] == records.where("permit_cases.case_type = 'ENG'").count()
    assert set(views) == {"plan_review", "dismantle", "building", "right_of_way"}


@pytest.mark.parametrize("split", ["pmod(hash(id), 2) = 0", "id < 0", "fetched_at < timestamp_ntz'2026-01-01'"])
def test_polls_split_over_batches_lose_nothing(spark, sf0001, tmp_path, split):
    issues, regions = read_table(spark, sf0001, "service_issues"), read_table(spark, sf0001, "map_regions")
    master = str(tmp_path / "m")
    expected = sorted(map(str, service_requests.master_rows(issues, regions).collect()))
    service_requests.upsert_polls(spark, issues.where(f"not ({split})"), regions, master)
    for _ in range(2):
        got = service_requests.upsert_polls(spark, issues.where(split), regions, master)
    assert sorted(map(str, got.collect())) == expected


def test_appends_after_a_half_finished_write(spark, sf0001, tmp_path):
    log, folder = read_table(spark, sf0001, "vehicle_log"), str(tmp_path / "v")
    (tmp_path / "v/master/gen=000001/_temporary").mkdir(parents=True)
    rows = vehicles.partner_positions(log)
    half = rows.agg(F.expr("percentile(log_id, 0.5)")).first()[0]
    tables.append_batch(spark, f"{folder}/master", rows.where(F.col("log_id") <= half))  # stopped before its CSV was written
    vehicles.export_partner_positions(spark, log, folder)
    assert tables.read_batches(spark, f"{folder}/master").count() == rows.count()
    assert spark.read.option("header", True).csv(f"{folder}/csv").count() == rows.count()


def test_house_numbers_along_all_parts_of_a_street(spark):
    street = spark.sql("""select 1L gid, 'A' street_name, 0 from_address, 300 to_address, array(
        array(named_struct('x', 0D, 'y', 0D), named_struct('x', 100D, 'y', 0D)),
        array(named_struct('x', 200D, 'y', 0D), named_struct('x', 400D, 'y', 0D))) geom""")
    wanted = spark.createDataFrame([(0, "A"), (50, "A"), (200, "A"), (300, "A"), (301, "A")], "house_number int, street string")
    got = {r["house_number"]: r["x"] for r in geocoding.locate_on_ranges(wanted, street).collect()}
    assert got == {0: 0.0, 50: 50.0, 200: 300.0, 300: 400.0, 301: None}


def test_mask_salt_stays_out_of_plans(spark, sf0001):
    path = dispatch.mask_salt(spark)
    masked = dispatch.point_masking(spark, sf0001)
    assert masked.count() > 0
    assert spark.read.text(path).first()[0] not in masked._jdf.queryExecution().toString()
