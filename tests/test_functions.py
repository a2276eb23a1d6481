"""Column functions on hand-made rows, including the documented worked examples and dialect traps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicflow.functions import geo, text, values
from civicflow.operators import relational, tables


def one(spark, col, value, ddl="a string"):
    return spark.createDataFrame([(value,)], ddl).select(col).first()[0]


@pytest.mark.parametrize("line,expected", [("Lansing, MI 48933", ("Lansing", "MI", "48933")),
                                           ("NOCOMMA 1", (None, None, "MMA 1")), (None, (None, None, None))])
def test_city_state_zip(spark, line, expected):
    assert tuple(one(spark, text.split_city_state_zip("a"), line)) == expected


def test_org_and_amounts(spark):
    assert one(spark, text.standardize_org("a"), "  Acme, Inc.  ") == "ACME INC"
    assert one(spark, values.parse_amount("a"), "1,234.50") == Decimal("1234.50")
    assert one(spark, values.round_whole(values.parse_amount("a")), "1,234.50") == 1235
    assert one(spark, values.parse_amount("a"), "$12.50") == Decimal("12.50")
    assert one(spark, values.parse_amount("a"), "n/a") is None


def test_parcel_numbers(spark):
    cases = {"01-00000000.": "0100000000.", " 0100000000.0 ": "0100000000.", "0100000000": "0100000000.",
             "ab12": "AB12.", "12.05": "12.05"}
    for raw, want in cases.items():
        assert one(spark, text.clean_parcel_number("a"), raw) == want, raw


def test_iso_text_and_location(spark):
    ts = dt.datetime(2018, 5, 1, 10, 0)
    assert one(spark, values.iso_text("a"), ts, "a timestamp_ntz") == "2018-05-01T10:00:00"
    frac = dt.datetime(2018, 5, 1, 10, 0, 0, 400000)
    assert one(spark, values.iso_text("a"), frac, "a timestamp_ntz") == "2018-05-01T10:00:00.4"
    df = spark.createDataFrame([(42.3, -83.05), (None, -83.0), (float("nan"), 1.0)], "lat double, lon double")
    got = [r[0] for r in df.select(geo.location_text(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["location (42.30000,-83.05000)", None, None]


def test_initcap_after_punctuation(spark):
    assert one(spark, text.initcap_words("a"), "o'neil-smith CAFE") == "O'Neil-Smith Cafe"


def test_trim_decode_and_windows(spark):
    # A character-set trim: every trailing '.' or '0' goes, the zip's own final 0 included.
    assert one(spark, text.trim_chars("a", ".0", "trailing"), "48210.00") == "4821"
    assert one(spark, text.trim_chars("a", "-", "both"), "--48201-") == "48201"
    assert one(spark, text.decode_values("a", {"P": "Priority", "C": "Core"}), "C") == "Core"
    assert one(spark, text.decode_values("a", {"P": "Priority"}, F.col("a")), "X") == "X"
    d = "a timestamp_ntz"
    assert one(spark, values.closed_months("a", dt.datetime(2020, 1, 1), dt.date(2026, 7, 15)),
               dt.datetime(2026, 6, 30), d) is True
    assert one(spark, values.closed_months("a", dt.datetime(2020, 1, 1), dt.date(2026, 7, 15)),
               dt.datetime(2026, 6, 30, 1), d) is False
    assert one(spark, values.rolling_window("a", dt.datetime(2026, 7, 1), days=90), dt.datetime(2026, 4, 2), d)
    assert one(spark, values.assemble_timestamp("a", F.lit("0905")), "03/16/2025") == dt.datetime(2025, 3, 16, 9, 5)


def test_update_and_delete_keep_null_conditions(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 1)], "id int, v int")
    kept = {r.id for r in tables.delete_where(df, F.col("v") > 2).collect()}
    assert kept == {1, 3}
    upd = {r.id: r.v for r in tables.update_where(df, F.col("v") > 2, {"v": F.lit(0)}).collect()}
    assert upd == {1: None, 2: 0, 3: 1}


def test_upserts_and_first_seen(spark):
    master = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    delta = spark.createDataFrame([(2, "B"), (2, "B2"), (3, "c"), (None, "n")], "k int, v string")
    up = sorted(tuple(r) for r in tables.upsert_by_key(master, delta.where("k is not null"), ["k"]).collect())
    assert up == [(1, "a"), (2, "B"), (2, "B2"), (3, "c")]
    first = sorted(tuple(r) for r in tables.insert_new_only(master, delta, ["k"]).collect())
    assert first == [(1, "a"), (2, "b"), (3, "c")]


def test_generations_keep_the_old_table(spark, tmp_path):
    name = str(tmp_path / "t")
    tables.rotate_snapshot(spark, name, spark.range(3))
    tables.rotate_snapshot(spark, name, spark.range(5))
    assert tables.read_current(spark, name).count() == 5
    assert tables.read_current(spark, name, back=1).count() == 3


def test_surrogate_key_dense_and_stable(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b")).repartition(13)
    out = relational.surrogate_key(df, [F.col("a"), F.col("b")], "n").collect()
    assert sorted(r.n for r in out) == list(range(1, 1001))
    assert [(r.a, r.b) for r in sorted(out, key=lambda r: r.n)] == sorted((r.a, r.b) for r in out)


def test_surrogate_key_splits_a_hot_repeat(spark):
    hot = spark.range(0, 3000).select(F.lit(7).alias("a"))
    other = spark.range(0, 1000).select((F.col("id") % 5).alias("a"))
    out = relational.surrogate_key(hot.unionByName(other), [F.col("a")], "n")
    rows = out.collect()
    assert sorted(r.n for r in rows) == list(range(1, 4001))
    assert [r.a for r in sorted(rows, key=lambda r: r.n)] == sorted(r.a for r in rows)
    sizes = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 3000


def test_normalized_names_collide_fail(spark):
    from civicflow.sources.schema import normalize_columns
    ok = normalize_columns(spark.createDataFrame([(1, 2)], "`Owner's Name (Last/First)?` int, `Item #` int"))
    assert ok.columns == ["owners_name_last_first", "item"]
    light = normalize_columns(spark.createDataFrame([(1,)], "`Item #` int"), "light")
    assert light.columns == ["item_"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`A B` int, `a/b` int"))


def test_flatten_nested_nulls(spark):
    from civicflow.sources.schema import flatten_nested
    df = spark.createDataFrame([(1, {"id": 5, "name": "x"}), (2, None)], "id int, r struct<id:int,name:string>")
    rows = {r.id: r for r in flatten_nested(df).collect()}
    assert flatten_nested(df).columns == ["id", "r_id", "r_name"]
    assert rows[2].r_id is None and rows[1].r_name == "x"


def test_relational_helpers(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k int, v string")
    b = spark.createDataFrame([(1, "p"), (1, "q"), (3, "r"), (None, "s")], "k int, w string")
    flags = {r.k: r.hit for r in relational.exists_flag(a, b, "k", "hit").collect()}
    assert flags == {1: True, 2: False, 3: True}
    single = spark.createDataFrame([(1, "p"), (3, "r")], "k int, w string")
    looked = {r.k: r.w for r in relational.scalar_lookup(a, single, "k", "w", "w").collect()}
    assert looked == {1: "p", 2: None, 3: "r"}
    with pytest.raises(Exception):
        relational.scalar_lookup(a, b, "k", "w", "w").collect()
    src = spark.createDataFrame([(1, "new")], "k int, nv string")
    upd = {r.k: r.v for r in relational.update_from(a, src, "k", {"v": F.col("nv")}).collect()}
    assert upd == {1: "new", 2: "y", 3: None}


def test_latest_per_key_prefers_undated(spark):
    df = spark.createDataFrame([("c", dt.datetime(2018, 1, 1), 1), ("c", None, 2), ("d", dt.datetime(2019, 1, 1), 3)],
                               "k string, ts timestamp_ntz, id int")
    got = {r.k: r.id for r in relational.latest_per_key(df, ["k"], "ts", [F.col("id").desc()]).collect()}
    assert got == {"c": 2, "d": 3}
    agg = {r.k: r.id for r in df.groupBy("k").agg(relational.newest_by(F.col("id"), "ts", "id").alias("id")).collect()}
    assert agg == {"c": 2, "d": 3}


def test_value_helpers(spark):
    assert one(spark, values.local_wall_clock("a"), "2025-01-01T05:14:17-04:00") == dt.datetime(2025, 1, 1, 5, 14, 17)
    assert one(spark, values.local_wall_clock("a"), "NaN") is None
    days = spark.createDataFrame([("2025-01-01T00:00:00-04:00", "2025-01-02T12:00:00-05:00")], "a string, b string")
    assert days.select(values.elapsed_days(values.local_wall_clock("a"), values.local_wall_clock("b"))).first()[0] == 1.5
    assert one(spark, values.sentinel_to_null("a"), "NaN") is None
    assert one(spark, values.sentinel_to_null("a", default=F.lit("Unknown")), "NaN") == "Unknown"
    assert one(spark, values.nan_to_null("a"), float("nan"), "a double") is None
    utc = one(spark, values.at_fixed_offset("a"), dt.datetime(2020, 10, 31, 20, 0), "a timestamp_ntz")
    assert utc == dt.datetime(2020, 11, 1, 0, 0)


def test_text_helpers(spark):
    assert one(spark, text.replace_first("a", "X", "Y"), "aXbXc") == "aYbXc"
    assert one(spark, text.like_any("a", ["%PARK%", "CITY%"]), "CITY HALL") is True
    assert one(spark, text.contains_any("a", ["01", "13"]), "105,213") is True
    assert one(spark, text.contains_any("a", ["99"]), "105,213") is False
    assert one(spark, text.collapse_ws("a"), "  a \t b  ") == "a b"


def test_alter_and_unions(spark):
    df = spark.createDataFrame([(1, "2.5")], "id int, amt string")
    out = tables.alter_columns(df, add={"flag": F.lit(False), "id": F.lit(9)}, rename={"amt": "amount"},
                               retype={"amount": F.col("amount").cast("double")}, drop=["missing"])
    assert out.columns == ["id", "amount", "flag"] and out.first().amount == 2.5 and out.first().id == 1
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "b")], "x int, y string")
    tagged = relational.union_tagged({"first": a, "second": b}).collect()
    assert {(r.x, r.y, r.source) for r in tagged} == {(1, None, "first"), (2, "b", "second")}
    assert tables.union_all([a, b]).count() == 2
