"""Tables kept by key range: what is rewritten, what a failed check leaves, and what an endpoint took."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicflow.operators import quality, tables
from civicflow.plans import finance
from civicflow.sinks import publish

COLUMNS = "id long, value string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _files(df):
    return {r[0] for r in df.select("_metadata.file_path").distinct().collect()}


def test_upsert_rewrites_only_touched_ranges(spark, tmp_path):
    target = str(tmp_path / "t")
    first = publish.upsert_table(spark, target, spark.createDataFrame([(i, "a") for i in range(40)] + [(-3, "a")], COLUMNS), ["id"], width=10)
    before = _files(first)
    out = publish.upsert_table(spark, target, spark.createDataFrame([(12, "b"), (75, "b")], COLUMNS), ["id"], width=10)
    expected = {i: "a" for i in [-3, *range(40)]} | {12: "b", 75: "b"}
    assert _rows(out) == sorted(expected.items(), key=str)
    assert {f for f in before if "key_range=1/" not in f} == before & _files(out)


def test_upsert_of_nothing(spark, tmp_path):
    target, none = str(tmp_path / "t"), spark.createDataFrame([], COLUMNS)
    assert publish.upsert_table(spark, target, none, ["id"]).columns == ["id", "value"]
    publish.upsert_table(spark, target, spark.createDataFrame([(1, "a")], COLUMNS), ["id"])
    assert _rows(publish.upsert_table(spark, target, none, ["id"])) == [(1, "a")]


def test_missing_values_leave_the_table_as_it_was(spark, tmp_path):
    def merge(rows):
        return tables.merge_ranges(spark, str(tmp_path / "t"), spark.createDataFrame(rows, COLUMNS), "id",
                                   lambda old, new: tables.upsert_by_key(old, new, ["id"]), required=["id", "value"])
    merge([(1, "a"), (2, "a")])
    with pytest.raises(ValueError, match="'value': 2"):
        merge([(1, None), (3, None), (4, "b")])
    assert _rows(tables.read_ranges(spark, str(tmp_path / "t"))) == [(1, "a"), (2, "a")]
    assert _rows(merge([])) == [(1, "a"), (2, "a")]


def test_nulls_are_counted_during_the_write(spark, tmp_path):
    rows, nulls = quality.observe_nulls(spark.createDataFrame([(1, None), (None, None), (3, "x")], COLUMNS), ["id", "value"])
    rows.write.parquet(str(tmp_path / "t"))
    assert nulls() == {"id": 1, "value": 2}


def test_target_holds_what_the_endpoint_took(spark, tmp_path):
    big = 2**60
    df = spark.createDataFrame([(big + i, None if i % 2 else big + 1, Decimal("1.10")) for i in range(25)],
                               "ticket_id long, other long, amount decimal(18,2)")

    def sender(batch):
        assert len(batch) <= 10 and all(v is None or v == big + 1 for v in batch["other"])

    report = publish.send_and_upsert(spark, str(tmp_path / "t"), df, "ticket_id", sender, batch_size=10)
    assert sum(r.rows for r in report.collect()) == 25 and {r.attempts for r in report.collect()} == {1}
    assert _rows(tables.read_ranges(spark, str(tmp_path / "t"))) == _rows(df)


def test_balances_are_appended(spark, tmp_path):
    table, columns = str(tmp_path / "b"), "item_num long, group_name string"
    before = _files(finance.load_balances(spark, table, spark.createDataFrame([(1, "a"), (None, "n")], columns)))
    out = finance.load_balances(spark, table, spark.createDataFrame([(1, "z"), (2, "b"), (None, "n")], columns))
    assert _rows(out) == sorted([(1, "a"), (None, "n"), (2, "b")], key=str)
    assert before < _files(out.where(F.lit(True)))
