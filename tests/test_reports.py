"""Reports against independent SQL statements or plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import pytest

from civicflow.catalog import read_table
from civicflow.operators import tables
from civicflow.plans import finance, reference_sql, reports
from compare import assert_same
from geometry_brute import contains


@pytest.mark.parametrize("root", ["sf001", "odd"])
@pytest.mark.parametrize("job", [reports.unit_workload_report, reports.request_backlog_report, reports.near_repeat_pattern,
                                 finance.supplier_commitments])
def test_report_equals_its_statement(spark, request, job, root):
    folder = request.getfixturevalue(root)
    assert_same(job(spark, folder), folder, reference_sql(job.__name__), digits=5)


def test_near_repeats_count_every_pair_once(spark):
    """Repeated and missing ids, one incident at several places, crowded places, cell borders and distances on a band's edge."""
    day, kinds = dt.date(2025, 1, 1), ["A", "B"]
    rows = [(i % 50, kinds[i % 2], day + dt.timedelta(i * 5 % 41), 1600.0 + 400 * (i % 9), 3200.0 + 300 * (i % 7)) for i in range(160)]
    rows += [(100 + i, "A", day + dt.timedelta(i % 3), 1600.0, 3200.0) for i in range(30)] + rows[:20]
    rows += [(None, "B", day, 1600.0, 3200.0), (None, "B", day, 1601.0, 3200.0), (8, "B", day, 5.0, math.nan), (1, "alone", day, 1.0, 1.0)]
    both, near, soon, everything = Counter(), Counter(), Counter(), Counter()
    for i, kind, at, x, y in set(rows):
        for j, other, then, u, v in set(rows):
            if kind == other and (i != j or i is None):
                d, t = math.hypot(x - u, y - v), abs((at - then).days)
                d, t = (max(1, math.ceil(d / 400)) if d <= 1600 else None), (max(1, math.ceil(t / 7)) if t <= 28 else None)
                both[kind, d, t] += 1
                near[kind, d] += 1
                soon[kind, t] += 1
                everything[kind] += 1
    expected = {(k, 400 * d, 7 * t): (both[k, d, t] // 2, (near[k, d] // 2) * (soon[k, t] // 2) / (everything[k] // 2))
                for k in kinds for d in range(1, 5) for t in range(1, 5)}
    table = spark.createDataFrame(rows, "crime_id long, category string, day date, x double, y double")
    got = {tuple(r)[:3]: (r["observed"], r["expected"]) for r in reports.near_repeats(table).collect()}
    assert got == expected and reports.near_repeats(table.where("false")).count() == 0


def test_near_repeats_pair_incidents_in_one_join(spark, sf0001):
    """One join finds the pairs nearby and one the rows of the same incident, whatever number of counts is taken from them."""
    plan = reports.near_repeat_pattern(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin \w+", plan)) == 2


def test_scorecard_counts_ids_once_a_neighborhood_and_month(spark, sf0001):
    regions = read_table(spark, sf0001, "map_regions")
    shapes = {r["name"]: r["geom"] for r in regions.where("layer = 'neighborhood'").collect()}
    places = [(13_441_000.0 + 3_900 * i, 291_000.0 + 3_700 * i) for i in range(15)]
    days = [dt.datetime(2025, 1, 31), dt.datetime(2025, 2, 1), None]
    rows = [(i % 7, days[i % 3], *places[i % 15]) for i in range(90)] + [(1, days[0], None, 1.0), (2, days[0], 0.0, 0.0)]
    table = spark.createDataFrame(rows, "id long, at timestamp_ntz, x double, y double")
    got = {(r["neighborhood"], r["month"]): (r["calls"], r["tickets"]) for r in reports.scorecard(
        {"calls": table, "tickets": table.where("id = 1")}, regions).collect()}
    ids: dict[tuple, set] = {}
    for i, day, x, y in rows:
        for name, shape in shapes.items():
            if day and x is not None and contains(shape, x, y):
                ids.setdefault((name, day.strftime("%Y-%m")), set()).add(i)
    assert len(ids) > 5 and got == {k: (len(v), int(1 in v)) for k, v in ids.items()}


def test_finance_tables_are_created_without_rows(spark, odd, tmp_path):
    records = {name: rows.where("false") for name, rows in finance.typed_records(spark, odd).items()}
    for name, table in finance.write_records(records, str(tmp_path)).items():
        assert table.count() == 0 and spark.read.parquet(str(tmp_path / name)).schema == table.schema
    made = tables.create_table(spark, str(tmp_path / "t"), "a long, b date", spark.createDataFrame([("7", 1)], "a string, c int"))
    assert [tuple(r) for r in made.collect()] == [(7, None)]
    assert tables.create_table(spark, str(tmp_path / "u"), "a long").count() == 0


def test_finance_cleanup_holds_all_kinds(spark, sf001):
    kinds = {r["kind"]: r["count"] for r in finance.finance_cleanup(spark, sf001).groupBy("kind").count().collect()}
    raw = read_table(spark, sf001, "finance_records")
    assert kinds["contracts"] == raw.where("supplier_contracts is not null").select("supplier_contracts").distinct().count()
    assert kinds["purchase_agreements"] == raw.where("purchase_agreements is not null").select("purchase_agreements").distinct().count()
    assert kinds["escrow_balances"] == finance.escrow_balances(spark, sf001).count() > 0
