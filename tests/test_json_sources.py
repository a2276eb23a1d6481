"""JSON exports by value: what types columns get, and where missing, mixed and nested values end."""

from __future__ import annotations

import json

from pyspark.sql.types import StructType

from civicflow.sources import files


def _land(folder, docs):
    folder.mkdir()
    for i, doc in enumerate(docs):
        (folder / f"{i}.json").write_text(json.dumps(doc) + "\n")
    return str(folder)


def test_pages(spark, tmp_path):
    pages = [{"issues": [{"id": 2**60 + 1, "lat": 42.5, "type": {"title": "Pothole", "id": 1}, "mixed": 1},
                         {"id": 2, "lat": None, "type": None, "mixed": "two"}], "page": 1},
             {"issues": [], "page": 2}, {"page": 3}, {"issues": [{"id": 3, "lat": 42, "secret": "x"}]}]
    fields = ["id", "lat", "type_title", "mixed", "absent"]
    path = _land(tmp_path / "p", pages)
    out = files.paged_json_scan(spark, path, "issues", fields)
    assert dict(out.dtypes) == {"id": "bigint", "lat": "double", "type_title": "string", "mixed": "string", "absent": "string"}
    expected = [(2, None, None, "two", None), (3, 42.0, None, None, None), (2**60 + 1, 42.5, "Pothole", "1", None)]
    assert sorted(map(tuple, out.collect())) == expected
    declared = StructType.fromDDL("id long, lat double, type struct<title: string>, mixed string")
    assert sorted(map(tuple, files.paged_json_scan(spark, path, "issues", fields, declared).collect())) == expected


def test_pages_without_records(spark, tmp_path):
    for name, docs in {"none": [{"page": 1}], "empty": [{"issues": []}]}.items():
        out = files.paged_json_scan(spark, _land(tmp_path / name, docs), "issues", ["id"])
        assert out.columns == ["id"] and out.collect() == []


def test_sheets(spark, tmp_path):
    columns = {"data": [{"id": 7, "title": "Case #"}, {"id": 9, "title": "Amount (USD)"}]}
    sheets = [{"columns": columns, "rows": [
        {"rowNumber": 1, "cells": [{"displayValue": "A-1", "value": "a1"}, {"displayValue": "", "value": 12.50}]},
        {"rowNumber": 2, "cells": [{"value": "B-2"}]}]}, {"columns": columns, "rows": []}]
    out = files.sheet_scan(spark, _land(tmp_path / "s", sheets))
    assert out.columns == ["row_number", "case", "amount_usd"]
    assert sorted(map(tuple, out.collect())) == [(1, "A-1", "12.5"), (2, "B-2", None)]


def test_records(spark, tmp_path):
    records = [{"id": "r1", "fields": {"Zip Code": 48201, "Owner's Name": "Ann"}}, {"id": "r2", "fields": {"Visited?": True}}, {"id": "r3"}]
    out = files.record_scan(spark, _land(tmp_path / "r", records))
    rows = {r["id"]: r.asDict() for r in out.collect()}
    assert set(out.columns) == {"id", "zip_code", "owners_name", "visited"}
    assert rows["r1"] == {"id": "r1", "zip_code": 48201, "owners_name": "Ann", "visited": None}
    assert rows["r2"]["visited"] is True and rows["r3"]["zip_code"] is None


def test_geojson_properties(spark, tmp_path):
    def feature(kind, coordinates, **properties):
        return {"type": "Feature", "properties": properties, "geometry": {"type": kind, "coordinates": coordinates}}
    path = _land(tmp_path / "g", [{"type": "FeatureCollection", "features": [
        feature("Point", [1.5, 2], name="a", size=3), feature("LineString", [[0, 0], [1, 1]], name="b")]}])
    out = files.geojson_scan(spark, path)
    rows = {r["name"]: r for r in out.collect()}
    assert rows["a"]["size"] == "3" and tuple(rows["a"]["point"]) == (1.5, 2.0) and rows["b"]["size"] is None
    assert [[tuple(v) for v in part] for part in rows["b"]["line"]] == [[(0.0, 0.0), (1.0, 1.0)]]
    assert files.geojson_scan(spark, path, properties=["name"]).columns == ["name", "geometry_type", "point", "line", "polygon"]
