"""Ticket jobs against their independent SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from civicflow.plans import reference_sql, tickets
from compare import assert_same

JOBS = {
    "ticket_hearing_dates": tickets.ticket_hearing_dates,
    "ticket_payment_rollup": tickets.ticket_payment_rollup,
    "ticket_disposition": tickets.ticket_disposition,
    "violation_ledger": tickets.ticket_violation_ledger,
    "violator_mailing_split": tickets.violator_mailing_split,
    "violator_org_names": tickets.violator_org_names,
    "ticket_plausible_dates": tickets.ticket_plausible_dates,
    "ticket_parcel_match": tickets.ticket_parcel_match,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, root), root, reference_sql(name))


def test_ledger_worked_example(spark):
    """Responsible, past hearing; fine 100, admin 20, state 10; paid 50 -> judgment 130, balance 80."""
    import datetime as dt
    from decimal import Decimal as D
    t = spark.createDataFrame(
        [(1, "T1", "1", "MAIN ST", [], dt.datetime(2026, 1, 1), 1.0, [], D("100.00"), None, None, D("20.00"),
          D("10.00"), None, 0),
         (2, "T2", "2", "MAIN ST", [], dt.datetime(2026, 1, 1), 1.0, [], D("100.00"), None, None, D("20.00"),
          D("10.00"), None, 0)],
        "ticket_id long, ticket_number string, street_number string, street_name string, "
        "reschedule_dates array<timestamp_ntz>, court_date timestamp_ntz, court_time double, "
        "service_costs array<struct<service_type:int,cost:decimal(18,2)>>, fine_amount decimal(18,2), "
        "new_fine_amount decimal(18,2), late_fee decimal(18,2), admin_fee decimal(18,2), state_fee decimal(18,2), "
        "discount_amount decimal(18,2), is_void int")
    p = spark.createDataFrame(
        [(10, 1, D("50.00"), D("20.00"), D("10.00"), 1, 1, 0, dt.datetime(2026, 2, 1)),
         (11, 2, D("130.00"), D("20.00"), D("10.00"), 1, 1, 0, dt.datetime(2026, 2, 1))],
        "payment_id long, ticket_id long, amount decimal(18,2), admin_fee decimal(18,2), state_fee decimal(18,2), "
        "action int, kind int, is_void int, paid_at timestamp_ntz")
    r = spark.createDataFrame(
        [(20, 1, dt.datetime(2026, 1, 1), "Responsible", "Default", None, None),
         (21, 2, dt.datetime(2026, 1, 1), "Responsible", "Default", None, None)],
        "ruling_id long, ticket_id long, entered_at timestamp_ntz, responsibility string, disposition string, "
        "set_aside double, collection_flag double")
    rows = {row.ticket_id: row for row in tickets.violation_ledger(t, p, r).collect()}
    assert rows[1].judgment_amount == D("130.00") and rows[1].balance_due == D("80.00")
    assert rows[1].payment_status == "PARTIAL PAYMENT APPLIED"
    assert rows[2].balance_due == D("0.00") and rows[2].payment_status is None
