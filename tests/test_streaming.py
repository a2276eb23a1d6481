"""Streaming jobs equal their batch forms, whatever the batch sizes, and survive a stop and restart."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.plans import reference_sql
from compare import assert_same
from civicflow.plans import dispatch, service_requests
from civicflow.streaming import jobs


def _land(df, ts, folder, pieces):
    """Write rows as consecutive files ordered by ``ts``; returns the per-file frames for staged landing."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(ts)))
    for i in range(1, pieces + 1):
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_vehicle_append_restart_exactly_once(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "vehicle_log")
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    half = rows.where(F.col("received_at") < F.lit("2025-09-01").cast("timestamp_ntz"))
    rest = rows.where(~(F.col("received_at") < F.lit("2025-09-01").cast("timestamp_ntz")))
    _land(half, "received_at", landing, 2)
    jobs.append_stream(spark, landing, rows.schema, target, ckpt)
    jobs.append_stream(spark, landing, rows.schema, target, ckpt)  # a rerun with nothing new
    _land(rest, "received_at", landing, 3)
    out = jobs.append_stream(spark, landing, rows.schema, target, ckpt, max_files=2)
    assert _rows(out.select(*rows.columns)) == _rows(jobs.vehicle_positions(rows))


def test_issue_upsert_stream_equals_batch(spark, sf0001, tmp_path):
    issues = read_table(spark, sf0001, "service_issues")
    regions = read_table(spark, sf0001, "map_regions")
    landing = str(tmp_path / "in")
    _land(issues, "fetched_at", landing, 4)
    out = jobs.upsert_issues_stream(spark, landing, issues.schema, regions, str(tmp_path / "m"), str(tmp_path / "c"),
                                    max_files=1)
    batch = service_requests.master_rows(issues, regions)
    assert _rows(out) == _rows(batch.select(*out.columns))


def test_issue_upsert_replay_is_noop(spark, sf0001, tmp_path):
    issues = read_table(spark, sf0001, "service_issues")
    regions = read_table(spark, sf0001, "map_regions")
    master = str(tmp_path / "m")
    once = service_requests.upsert_polls(spark, issues, regions, master)
    first = _rows(once)
    twice = service_requests.upsert_polls(spark, issues, regions, master)
    assert _rows(twice) == first


def test_first_seen_stream(spark, sf0001, tmp_path):
    issues = read_table(spark, sf0001, "service_issues")
    landing = str(tmp_path / "in")
    _land(issues, "fetched_at", landing, 3)
    out = jobs.first_seen_stream(spark, landing, issues.schema, str(tmp_path / "t"), str(tmp_path / "c"))
    got = {r.id: (r.first_seen_at, r.first_status) for r in out.collect()}
    assert len(got) == out.count()
    first = {}
    for r in issues.collect():
        if r.id not in first or r.fetched_at < first[r.id][0]:
            first[r.id] = (r.fetched_at, {r.status})
        elif r.fetched_at == first[r.id][0]:
            first[r.id][1].add(r.status)
    assert set(got) == set(first)
    assert all(got[k][0] == first[k][0] and got[k][1] in first[k][1] for k in got)


def test_streams_match_sql(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "vehicle_log")
    _land(rows, "received_at", str(tmp_path / "v"), 3)
    out = jobs.append_stream(spark, str(tmp_path / "v"), rows.schema, str(tmp_path / "vt"), str(tmp_path / "vc"))
    assert_same(out.select(*rows.columns), sf001, reference_sql("vehicle_log_stream_append"))
    issues = read_table(spark, sf001, "service_issues")
    _land(issues, "fetched_at", str(tmp_path / "i"), 3)
    seen = jobs.first_seen_stream(spark, str(tmp_path / "i"), issues.schema, str(tmp_path / "it"), str(tmp_path / "ic"))
    assert_same(seen, sf001, reference_sql("issue_first_seen_stream"))


def test_call_stream_publishes_every_call_once(spark, sf0001, tmp_path):
    calls, *layers = [read_table(spark, sf0001, t) for t in ("cad_calls", "address_rules", "map_regions", "street_segments")]
    landing, target, progress = (str(tmp_path / name) for name in ("in", "out", "ck"))
    _land(calls, "extracted_at", landing, 2)
    out = jobs.publish_calls_stream(spark, landing, calls.schema, *layers, target, progress)
    wanted = dispatch.new_calls(calls, None).select("incident_id")
    assert _rows(out.select("incident_id")) == _rows(wanted)
    earliest = dispatch.first_row_per_id(calls.where(~dispatch.too_recent(dispatch.AS_OF)), latest=False)
    assert _rows(out.select("incident_id", "category")) == _rows(earliest.select("incident_id", "category"))
