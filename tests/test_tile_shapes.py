"""Shapes cut to map tiles: their areas, their places and how far outlines move."""

from __future__ import annotations

import math
import random

import pytest

from civicflow.catalog import read_table
from civicflow.operators import tile_shapes
from civicflow.plans import parcels


def test_areas_of_all_tiles_add_up(spark, odd):
    got = parcels.parcel_tile_shapes(spark, odd).cache()
    assert got.columns == ["parcel_no", "z", "x", "y", "area", "tile_shape"]
    whole: dict[int, float] = dict.fromkeys(range(13, 20), 0.0)
    rows = parcels.shape_wgs84(read_table(spark, odd, "parcels")).collect()
    for r in rows:
        for part in r["shape_wgs84"] or []:
            for i, ring in enumerate(part):
                points = [tile_shapes.mercator(p["x"], p["y"]) for p in ring[:-1]]
                o = points[0]
                for z in whole:
                    scale = 4_096 * 2**z
                    whole[z] += (-1 if i else 1) * tile_shapes.area([((u - o[0]) * scale, (v - o[1]) * scale) for u, v in points])
    sums = {r["z"]: r["a"] for r in got.groupBy("z").agg({"area": "sum"}).withColumnRenamed("sum(area)", "a").collect()}
    assert sums == pytest.approx(whole, rel=1e-6)
    corners = got.selectExpr("explode(flatten(flatten(tile_shape))) p").selectExpr("min(p.x)", "max(p.x)", "min(p.y)", "max(p.y)").first()
    assert min(corners) >= -1e-6 and max(corners) <= 4_096 + 1e-6
    shapes = sum(r["shape_wgs84"] is not None for r in rows)
    assert got.where("z = 13").count() >= shapes and got.where("area <= 0").count() == 0


def test_a_square_with_a_hole_over_four_tiles():
    square = [(0.25, 0.25), (0.75, 0.25), (0.75, 0.75), (0.25, 0.75)]
    hole = [(0.4, 0.4), (0.6, 0.4), (0.6, 0.6), (0.4, 0.6)]
    tiles = {(x, y): parts for x, y, parts in tile_shapes.tiles_of([[square, hole]], 1)}
    assert sorted(tiles) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    for ((outer, inner),) in tiles.values():
        assert tile_shapes.area(outer) == pytest.approx(2_048**2) and tile_shapes.area(inner) == pytest.approx((0.2 * 4_096) ** 2)


def test_outlines_move_by_one_unit_at_most():
    pick = random.Random(1)
    ring = [((900 + pick.uniform(-2, 2)) * math.cos(i / 50), (700 + pick.uniform(-2, 2)) * math.sin(i / 50)) for i in range(314)]
    thin = tile_shapes.simplify(ring)
    assert 10 < len(thin) < 250
    sides = list(zip(thin, thin[1:] + thin[:1]))
    assert max(min(tile_shapes._off(p, a, b) for a, b in sides) for p in ring) <= 1
    assert tile_shapes.simplify([(0, 0), (0.4, 0), (0.4, 0.4)]) in ([], [(0, 0), (0.4, 0.4)]) and tile_shapes.simplify([(0, 0), (1, 1)]) == []
