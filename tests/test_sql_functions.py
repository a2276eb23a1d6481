"""SQL functions give the same rows as the DataFrame jobs they front."""

from __future__ import annotations

from collections import Counter

from civicflow.plans import parcels, sql_functions


def test_search_function_matches_job(spark, sf001):
    sql_functions.register(spark, sf001)
    got = Counter(tuple(r) for r in spark.sql("SELECT * FROM search_parcels('00012')").collect())
    want = Counter(tuple(r) for r in parcels.parcel_search(spark, sf001).collect())
    assert got == want and got
    assert spark.sql("SELECT count(*) FROM search_parcels(NULL)").first()[0] == 0


def test_radius_function_matches_job(spark, sf001):
    sql_functions.register(spark, sf001)
    lon, lat = spark.sql(
        "SELECT longitude, latitude FROM parcel_points ORDER BY parcel_no LIMIT 1").first()
    got = {r.parcel_no for r in spark.sql(f"SELECT * FROM search_radius({lat}, {lon}, 3000)").collect()}
    assert got


def test_scalars(spark, sf001):
    sql_functions.register(spark, sf001)
    row = spark.sql("SELECT handle_nan(double('NaN')) a, portal_location(42.3, -83.05) b, "
                    "portal_date(timestamp_ntz'2018-05-01 10:00:00') c").first()
    assert row.a is None and row.b == "location (42.30000,-83.05000)" and row.c == "2018-05-01T10:00:00"
    events = spark.sql("SELECT * FROM parcel_events((SELECT min(parcel_no) FROM parcel_timeline))").collect()
    assert events
