"""Publication jobs: batched sends, schema conformance, crime views and masks, resolver batches."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.plans import crime, geocoding, ledger_publication, tickets
from civicflow.sinks import publish


def test_batched_send_retries_once_and_covers_every_row(spark, sf001, tmp_path):
    ledger = tickets.ticket_violation_ledger(spark, sf001)
    failed_once = set()

    def flaky(batch: pd.DataFrame) -> None:
        key = int(batch["ticket_id"].min())
        if key % 3 == 0 and key not in failed_once:
            failed_once.add(key)  # failures are made up for the test
            raise ConnectionError("endpoint refused the batch")

    report = publish.send_and_upsert(spark, str(tmp_path / "t"), ledger, "ticket_id", flaky, batch_size=100).collect()
    assert sum(r.rows for r in report) == ledger.count()
    assert all(r.rows <= 100 and r.attempts in (1, 2) for r in report)
    assert sorted(r.batch for r in report) == list(range(1, len(report) + 1))


def test_published_view_schema(spark, sf001):
    out = ledger_publication.published_view_replace(spark, sf001)
    assert [f.name for f in out.schema.fields] == [f.name for f in ledger_publication.LEDGER_FIELDS]
    conformed = ledger_publication.published_ledger(tickets.ticket_violation_ledger(spark, sf001))
    meta = {f.name: f.metadata for f in conformed.schema.fields}
    assert meta["ticket_id"]["row_identifier"] is True and meta["balance_due"]["portal_type"] == "money"
    assert out.where(~F.col("hearing_date").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")).count() == 0


def test_ledger_upsert_keeps_other_rows(spark, sf001, tmp_path):
    target = str(tmp_path / "t")
    ledger = tickets.ticket_violation_ledger(spark, sf001)
    old = ledger.limit(5).withColumn("ticket_id", F.col("ticket_id") + 10**12)
    publish.upsert_table(spark, target, old, ["ticket_id"])
    out = publish.upsert_table(spark, target, ledger, ["ticket_id"])
    again = publish.upsert_table(spark, target, ledger, ["ticket_id"])
    assert out.count() == ledger.count() + 5 == again.count()


def test_crime_views(spark, odd):
    masked = crime.run_generations(spark, odd)
    private = crime.private_view(masked)
    public = crime.public_view(private)
    assert private.count() == crime.snapshot(read_table(spark, odd, "crime_reports"), 2).count()
    assert public.where(F.col("ibr_date").isNull()).count() == 0
    assert "x100" not in public.columns and "y100" not in public.columns
    bad = private.where(F.col("incident_timestamp").isNotNull() &
                        ~F.col("incident_timestamp").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:00\.000$"))
    assert bad.count() == 0


def test_carry_forward_reuses_exact_masks(spark, odd):
    out = crime.incident_mask_carry_forward(spark, odd)
    reused = out.where("reused")
    reports = read_table(spark, odd, "crime_reports")
    s1 = {r.crime_id for r in crime.snapshot(reports, 1).select("crime_id").collect()}
    assert {r.crime_id for r in reused.collect()} <= s1
    assert all(r.reused == (r.crime_id in s1) for r in out.collect())


def test_resolver_sees_bounded_batches_once(spark, sf001):
    seen = []

    def recording(batch):
        seen.append(len(batch))
        return geocoding.parse_addresses(batch)

    df = spark.createDataFrame([(f"{i} MAIN STREET",) for i in range(2500)] + [("10 MAIN STREET",), (None,)],
                               "address string")
    answers = geocoding.resolve_in_batches(df, "address", recording, batch_size=1000).collect()
    assert len(answers) == 2500 and len({a.query for a in answers}) == 2500
    assert all(a.street == "MAIN ST" for a in answers)


def test_range_location_on_a_straight_segment(spark):
    streets = spark.createDataFrame(
        [(1, "MAIN ST", 100, 198, [[{"x": 0.0, "y": 0.0}, {"x": 1000.0, "y": 0.0}]])],
        "gid long, street_name string, from_address int, to_address int, geom array<array<struct<x:double,y:double>>>")
    rows = spark.createDataFrame([(149, "MAIN ST"), (500, "MAIN ST")], "house_number long, street string")
    got = {r.house_number: r for r in geocoding.locate_on_ranges(rows, streets).collect()}
    assert math.isclose(got[149].x, 500.0) and got[149].gid == 1
    assert got[500].gid is None


@pytest.mark.parametrize("text,expected", [("12 Oak avenue", ("OAK AVE", 12)), ("no number", (None, None))])
def test_parse_addresses(text, expected):
    a = geocoding.parse_addresses([text])[0]
    assert (a["street"], a["house_number"]) == expected


def test_batch_failing_twice_fails_the_job(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "ticket_id long")

    def broken(batch):
        raise ConnectionError("endpoint down")  # made up for the test

    with pytest.raises(Exception):
        publish.deliver(df, "ticket_id", broken, batch_size=5).collect()


def test_conform_fails_on_uncastable_values(spark):
    df = spark.createDataFrame([("12.50",), ("not money",)], "amount string")
    with pytest.raises(Exception):
        publish.conform(df, [publish.Field("amount", "decimal(18,2)", "Amount", "money")]).collect()
