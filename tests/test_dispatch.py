"""Dispatch-call jobs against brute-force statements of their rules."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.operators.tables import read_batches
from civicflow.operators import privacy
from civicflow.plans import dispatch
from geometry_brute import closest_on_line, contains
from text_brute import apply_sequential, clean, generalize, like_contains


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _rules(spark, root):
    rows = read_table(spark, root, "address_rules").distinct().orderBy("rule_order").collect()
    street = [(r.match_value, r.street_address) for r in rows if r.rule_set == "place" and r.street_address is not None]
    public = [(r.match_value, r.public_name) for r in rows if r.rule_set == "place" and r.public_name is not None]
    redact = [(r.match_value, r.replacement) for r in rows if r.rule_set == "redact" and r.replacement is not None]
    return street, public, redact


def test_cleanup_and_generalization(spark, root):
    rows = dispatch.call_address_cleanup(spark, root).collect()
    assert rows and all(r.cleaned_address == clean(r.incident_address) for r in rows)
    gen = dispatch.address_generalization(spark, root).collect()
    bad = [(r.incident_address, r.generalized) for r in gen if r.generalized != generalize(r.incident_address)]
    assert not bad, bad[:5]


@pytest.mark.parametrize("text,expected", [
    ("1234 MAIN ST", "1200 block of MAIN ST"), ("42 OAK AVE", "100 block of OAK AVE"),
    ("250 ELM ST #4", "200 block of ELM ST"), ("3RD AVE", "100 block of RD AVE"),
    ("12 MAIN/OAK/ELM", "Corner of MAIN and OAK"), ("MAIN AT OAK", "Corner of MAIN and OAK"),
    ("MAIN & OAK", "Corner of MAIN and  OAK"), ("CITY PARK", None), (None, None)])
def test_generalization_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "a string")
    assert df.select(privacy.generalize_address("a")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("10 OAK ST APT 4 ALDN", "10 OAK ST"), ("10 OUTER DRIVE", "10 OUTER DRIVE"), ("  5  ELM   ST  ", "5 ELM ST"),
    ("7 APTON RD", "7 APTON RD"), ("9 MAIN ST FRMD", "9 MAIN ST"), ("ALDN", "ALDN")])
def test_cleanup_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "a string")
    assert df.select(privacy.clean_call_address("a")).first()[0] == expected


def test_rule_chains_and_lookups(spark, root):
    street, public, redact = _rules(spark, root)
    chains = {r.match_value: r.resolved for r in dispatch.place_rule_chain_resolution(spark, root).collect()}
    assert chains == {m: apply_sequential(m, street) for m, _ in street}
    expected, got_lookup = {}, {}
    for r in dispatch.call_address_cleanup(spark, root).collect():
        v = apply_sequential(r.cleaned_address, street)
        w = apply_sequential(v, public)
        expected.setdefault(r.incident_id, []).append((w, v is not None and any(v == m for m, _ in public)))
    looked = dispatch.place_rule_lookup(spark, root).collect()
    for r in looked:
        got_lookup.setdefault(r.incident_id, []).append((r.address, r.is_anon))
    assert {k: sorted(v, key=str) for k, v in got_lookup.items()} == {k: sorted(v, key=str) for k, v in expected.items()}
    red = {}
    for r in looked:
        v, f = r.address, r.is_anon
        if v is not None:
            for kw, rep in redact:
                if like_contains(v, kw):
                    v, f = rep, True
        red.setdefault(r.incident_id, []).append((v, f))
    got = {}
    for r in dispatch.redaction_keyword_lookup(spark, root).collect():
        got.setdefault(r.incident_id, []).append((r.address, r.is_anon))
    assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted(v, key=str) for k, v in red.items()}


def test_chain_order_matters(spark):
    rules = spark.createDataFrame([("place", 1, "A", "B", None, None), ("place", 2, "B", "C", None, None),
                                   ("place", 3, "Y", "Z", None, None), ("place", 4, "X", "Y", None, None)],
                                  "rule_set string, rule_order int, match_value string, street_address string, "
                                  "public_name string, replacement string")
    got = {r.match_value: r.resolved for r in privacy.resolve_rule_chains(rules).collect()}
    assert got == {"A": "C", "B": "C", "X": "Y", "Y": "Z"}


def test_long_rule_tables(spark, monkeypatch):
    """Chains of hundreds of steps and rules beyond one expression give what applying every rule in turn gives."""
    pick = random.Random(4)
    rules = [(i, f"p{i}", f"p{i + 1}") for i in range(600)]
    rules += [(600 + i, f"q{pick.randrange(40)}", f"q{pick.randrange(40)}") for i in range(300)] + [(950, "same", "same")]
    monkeypatch.setattr(privacy, "MAX_INLINE_RULES", 50)
    table = spark.createDataFrame(rules, "rule_order int, match_value string, street_address string")
    got = {r.match_value: r.resolved for r in privacy.resolve_rule_chains(table).collect()}
    assert got == {m: apply_sequential(m, [(a, b) for _, a, b in rules]) for _, m, _ in rules}

    words = [(i, f"w{i:03}", f"blk {(i * 7) % 150:03} w{i + 30:03}") for i in range(120)]
    keywords = privacy.keyword_rules(spark.createDataFrame(words, "rule_order int, match_value string, replacement string"))
    assert len(keywords) == 120
    values = [f"x w{i:03} y" for i in range(0, 130, 9)] + ["plain", None]
    rows = spark.createDataFrame([(v, v, False) for v in values], "was string, value string, hit boolean")
    for r in privacy.apply_keyword_rules(rows, "value", "hit", keywords).collect():
        value, hit = r.was, False
        for _, word, replacement in words:
            if value is not None and word in value:
                value, hit = replacement, True
        assert (r.value, r.hit) == (value, hit)


def test_masks_without_an_accepted_draw(spark, sf0001, monkeypatch):
    """With a single draw for each point most fail, and the points still lie near their streets."""
    monkeypatch.setattr(privacy, "MASK_ROUNDS", 1)
    monkeypatch.setattr(privacy, "MASK_DRAWS_PER_ROUND", 1)
    lines = {s.gid: [[v.asDict() for v in p] for p in s.geom] for s in read_table(spark, sf0001, "street_segments").collect()}
    masked = [m for m in dispatch.point_masking(spark, sf0001).collect() if m.gid is not None]
    assert masked and all(closest_on_line(lines[m.gid], m.mx, m.my)[0] <= 30.0 for m in masked)


def test_region_stamps_match_brute_force(spark, odd):
    regions = read_table(spark, odd, "map_regions").dropDuplicates(["layer", "region_id"]).collect()
    polys = [(g.layer, g.region_id, g.name, [[[v.asDict() for v in r] for r in p] for p in g.geom]) for g in regions]
    calls = read_table(spark, odd, "cad_calls", ["incident_id", "geox", "geoy"]).collect()
    expected = []
    for c in calls:
        out = {}
        if c.geox is not None and c.geoy is not None and c.geox > 0 and c.geoy > 0:
            for layer in ("block", "neighborhood", "council_district", "zip_code"):
                hits = sorted((rid, name) for lay, rid, name, poly in polys if lay == layer and contains(poly, c.geox, c.geoy))
                out[layer] = hits[0] if hits else (None, None)
        else:
            out = {k: (None, None) for k in ("block", "neighborhood", "council_district", "zip_code")}
        d = out["council_district"][0]
        expected.append((c.incident_id, out["block"][0], out["neighborhood"][1], int(d) if d else None, out["zip_code"][0]))
    got = [tuple(r) for r in dispatch.call_region_stamp(spark, odd).collect()]
    key = lambda t: tuple("" if v is None else str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_nearest_segment_and_mask_bounds(spark, odd):
    streets = read_table(spark, odd, "street_segments").collect()
    lines = [(s.gid, [[v.asDict() for v in p] for p in s.geom]) for s in streets]
    near = dispatch.nearest_street_segment(spark, odd).collect()
    calls = {}
    for c in read_table(spark, odd, "cad_calls", ["incident_id", "geox", "geoy"]).collect():
        if c.geox and c.geoy and c.geox > 0 and c.geoy > 0:
            calls.setdefault(c.incident_id, set()).add((c.geox, c.geoy))
    sample = near[:: max(1, len(near) // 300)]
    for r in sample:
        pts = calls[r.incident_id]
        ok = False
        for px, py in pts:
            cands = sorted((closest_on_line(g, px, py)[0], gid) for gid, g in lines)
            best = cands[0]
            if best[0] > 250:
                ok = ok or r.gid is None
            else:
                ok = ok or (r.gid == best[1] and math.isclose(r.distance, best[0], abs_tol=1e-6))
        assert ok, r
    geoms = dict(lines)
    masked = dispatch.point_masking(spark, odd).collect()
    assert len({r.incident_id for r in masked}) == len(masked)
    nearest = {}
    for r in near:
        nearest.setdefault(r.incident_id, []).append(r)
    for m in masked:
        if m.gid is None:
            assert m.mx is None and m.my is None
            continue
        d_line = closest_on_line(geoms[m.gid], m.mx, m.my)[0]
        assert d_line <= 30.0
        cands = [n for n in nearest[m.incident_id] if n.gid == m.gid]
        assert any(math.hypot(m.mx - n.cx, m.my - n.cy) <= 150.0 for n in cands)


def test_mask_is_stable_under_repartition(spark, sf001):
    a = {r.incident_id: (r.mx, r.my) for r in dispatch.point_masking(spark, sf001).collect()}
    calls = read_table(spark, sf001, "cad_calls", ["incident_id", "geox", "geoy", "extracted_at"]).repartition(7, F.rand(5))
    calls = calls.where((F.col("geox") > 0) & (F.col("geoy") > 0))
    first = dispatch.first_row_per_id(calls, latest=False)
    b = dispatch.masked_points(first, read_table(spark, sf001, "street_segments"), "incident_id", dispatch.mask_salt(spark))
    b = {r.incident_id: (r["_mask"]["x"] if r["_mask"] else None, r["_mask"]["y"] if r["_mask"] else None)
         for r in b.select("incident_id", "_mask").collect()}
    assert a == b


def test_publication_is_incremental_and_idempotent(spark, sf0001, tmp_path):
    master = str(tmp_path / "master")
    args = [read_table(spark, sf0001, t) for t in ("cad_calls", "address_rules", "map_regions", "street_segments")]
    first = dispatch.publish_new_calls(spark, *args, master).count()
    again = dispatch.publish_new_calls(spark, *args, master).count()
    assert first == again > 0
    pub = read_batches(spark, master)
    assert pub.select("incident_id").distinct().count() == pub.count()
    assert "geox" not in pub.columns and "notes" not in pub.columns


def test_undated_calls_are_published_and_recent_ones_wait(spark):
    rows = [(1, None, "a", 1), (2, "2026-06-29", "b", 1), (3, "2026-06-30", "c", 1), (2, "2026-06-29", "later", 2)]
    calls = spark.createDataFrame(rows, "incident_id long, call_date string, notes string, extracted_at int")
    got = dispatch.new_calls(calls, None)
    assert "notes" not in got.columns
    assert sorted((r["incident_id"], r["extracted_at"]) for r in got.collect()) == [(1, 1), (2, 2)]
    assert [r["incident_id"] for r in dispatch.new_calls(calls, 1).collect()] == [2]


def test_withheld_calls_below_the_mark_are_published_later(spark, sf0001, tmp_path):
    calls = read_table(spark, sf0001, "cad_calls").where("incident_id is not null").dropDuplicates(["incident_id"])
    low, mid, high = [r["incident_id"] for r in calls.select("incident_id").orderBy("incident_id").limit(3).collect()]
    calls = calls.where(F.col("incident_id").isin(low, mid, high)).withColumn(
        "call_date", F.when(F.col("incident_id") == low, "2026-06-30").when(F.col("incident_id") == mid, "2026-07-02"))
    layers = [read_table(spark, sf0001, t) for t in ("address_rules", "map_regions", "street_segments")]

    def published(day: int) -> list[int]:
        out = dispatch.publish_new_calls(spark, calls, *layers, str(tmp_path / "master"), as_of=dt.datetime(2026, 7, day))
        return sorted(r["incident_id"] for r in out.select("incident_id").collect())

    assert [published(day) for day in (1, 2, 2, 4, 5)] == [[high], [low, high], [low, high], [low, mid, high], [low, mid, high]]


def test_many_keyword_rules_equal_rule_by_rule_matching(spark):
    pick = random.Random(4)
    def word(letters: str, n: int) -> str:
        return "".join(pick.choice(letters) for _ in range(n))
    rules = [(word("ABC%_", pick.randint(1, 4)), word("ABCD", 5)) for _ in range(300)] + [("A.C", "dot"), ("\\", "slash"), ("D\nE", "line")]
    values = [word("ABCDE", pick.randint(0, 6)) for _ in range(300)] + ["AxC", "A.C", "\\", "D\nE", "DD", None]
    for some in (rules[:3], rules[290:], rules, []):
        got = privacy.apply_keyword_rules(spark.createDataFrame([(v, False) for v in values], "value string, hit boolean")
                                          .withColumn("raw", F.col("value")), "value", "hit", some).collect()
        assert len(got) == len(values)
        for r in got:
            value, hit = r["raw"], False
            for keyword, replacement in some:
                pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in keyword)
                if value is not None and re.search(pattern, value, re.DOTALL):
                    value, hit = replacement, True
            assert (r["value"], r["hit"]) == (value, hit), r
