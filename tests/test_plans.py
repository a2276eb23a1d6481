"""Plan shape: filters and column lists reach the Parquet scan, spatial joins are equi-joins, and no row
runs through a Python function except in the two batched sends."""

from __future__ import annotations

import pytest

from civicflow.plans import cases, crime, dispatch, parcels, service_requests, tickets


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [tickets.ticket_violation_ledger, cases.case_milestones, cases.rental_compliance, parcels.parcel_roll,
        parcels.parcel_zip_join, dispatch.call_region_stamp, dispatch.point_masking, dispatch.redaction_keyword_lookup,
        crime.crime_new_incidents, crime.report_number_dedupe, service_requests.service_request_public]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_pushdown_and_pruning(spark, sf0001):
    plan = plan_of(crime.crime_new_incidents(spark, sf0001))
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot,2)]" in plan or "EqualTo(snapshot,2)" in plan
    roll = plan_of(tickets.ticket_plausible_dates(spark, sf0001))
    assert "ReadSchema: struct<ticket_id:bigint,issued_at:timestamp_ntz,court_date:timestamp_ntz>" in roll


def test_spatial_join_is_broadcast_equi_join(spark, sf0001):
    plan = plan_of(dispatch.call_region_stamp(spark, sf0001))
    assert "BroadcastHashJoin" in plan
