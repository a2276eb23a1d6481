"""Points in polygons through the cell index, against a test of every polygon."""

from __future__ import annotations

import random

import pytest

from civicflow.catalog import read_table
from civicflow.operators import spatial
from geometry_brute import contains


@pytest.mark.parametrize("cell", [300.0, 2_000.0, 9_000.0])
def test_cells_inside_a_region_need_no_geometry(spark, sf0001, cell):
    regions = read_table(spark, sf0001, "map_regions").where("layer in ('neighborhood', 'zip_code')")
    shapes = {(r["layer"], r["region_id"]): r["geom"] for r in regions.collect()}
    index = spatial.polygon_cell_index(regions, "geom", ["layer", "region_id"], cell)
    listed = index.selectExpr("explode(_cands) c").selectExpr("c.geom is null whole").groupBy("whole").count().collect()
    assert {r["whole"]: r["count"] for r in listed}.get(True, 0) > (100 if cell < 9_000 else -1)
    pick = random.Random(3)
    corners = [(v["x"], v["y"]) for s in shapes.values() for part in s for ring in part for v in ring]
    rows = [(float(pick.randrange(13_440_000, 13_500_000)), float(pick.randrange(290_000, 350_000))) for _ in range(250)]
    rows += [pick.choice(corners) for _ in range(20)] + [(cell * (13_460_000 // cell), cell * (310_000 // cell)), (None, 300_000.0), (13_460_000.0, None)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(rows)], "i int, px double, py double")
    got = {r["i"]: {(h["layer"], h["region_id"]) for h in r["_hits"]} for r in spatial.containing_polygons(table, "px", "py", index, cell).collect()}
    for i, (x, y) in enumerate(rows):
        inside = {k for k, s in shapes.items() if x is not None and y is not None and contains(s, x, y)}
        assert got[i] == inside, (x, y)


def test_a_cell_lists_only_edges_that_its_points_need(spark):
    corners = [(100.0, 100.0), (5_900.0, 100.0), (5_900.0, 5_900.0), (100.0, 5_900.0)]
    shape = spark.createDataFrame([(1, [[[{"x": x, "y": y} for x, y in corners]]])], "region_id int, geom array<array<array<struct<x:double,y:double>>>>")
    cells = spatial.polygon_cell_index(shape, "geom", ["region_id"], 2_000.0)
    kept = {(r["_cx"], r["_cy"]): r["n"] for r in cells.selectExpr("_cx", "_cy", "size(_cands[0].geom[0][0]) n").collect()}
    assert (kept[0, 1], kept[2, 1], kept[0, 0]) == (2, 1, 3)
