"""Cutting polygons to the web-Mercator tiles they lie in, and simplifying them for each zoom.

A shape is cut into one strip for each column of tiles, and each strip into tiles, so that the work grows with the tiles it
really covers. Coordinates inside a tile run from 0 to ``EXTENT`` eastward and southward from its north-west corner.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import geo

EXTENT = 4_096
TOLERANCE = 1.0        # units that an outline may move by
LEAST_AREA = 1e-6      # of a part inside a tile, in square units
BATCH_TILES = 2_000

Ring = list[tuple[float, float]]

SHAPE = pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))


def mercator(lon: float, lat: float) -> tuple[float, float]:
    """Place on the square world map, from 0 to 1 eastward and southward."""
    return (lon + 180) / 360, (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2


def cut(ring: Ring, axis: int, low: float, high: float) -> Ring:
    """The part of a ring (without a repeated last point) between two bounds of one coordinate."""
    for bound, side in ((low, 1), (high, -1)):
        out: Ring = []
        for a, b in zip(ring[-1:] + ring[:-1], ring):
            inside = side * (b[axis] - bound) >= 0
            if inside != (side * (a[axis] - bound) >= 0):
                share = (bound - a[axis]) / (b[axis] - a[axis])
                other = a[1 - axis] + share * (b[1 - axis] - a[1 - axis])
                out.append((bound, other) if axis == 0 else (other, bound))
            if inside:
                out.append(b)
        ring = out
    return ring


def area(ring: Ring) -> float:
    """Area inside a ring."""
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring[-1:] + ring[:-1], ring))) / 2


def _off(p: tuple[float, float], a: tuple[float, float], b: tuple[float, float]) -> float:
    """Distance of a point from the stretch between two others."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def simplify(ring: Ring, tolerance: float = TOLERANCE) -> Ring:
    """Leaves out points while none of them is farther than ``tolerance`` from the outline that stays; empty if no area does."""
    if len(ring) < 3:
        return []
    far = max(range(len(ring)), key=lambda i: math.dist(ring[0], ring[i]))
    ring, kept = ring + ring[:1], {0, far}
    todo = [(0, far), (far, len(ring) - 1)]
    while todo:
        a, b = todo.pop()
        if b - a > 1:
            at = max(range(a + 1, b), key=lambda i: _off(ring[i], ring[a], ring[b]))
            if _off(ring[at], ring[a], ring[b]) > tolerance:
                kept.add(at)
                todo += [(a, at), (at, b)]
    out = [ring[i] for i in sorted(kept)]
    return out if len(out) > 2 and area(out) > LEAST_AREA else []


def tiles_of(shape: list[list[Ring]], zoom: int) -> Iterator[tuple[int, int, list[list[Ring]]]]:
    """``(x, y, parts)`` of every tile that a shape on the world map may reach into, ``parts`` being what lies inside in tile units."""
    scaled = [[[(u * 2**zoom, v * 2**zoom) for u, v in ring] for ring in part] for part in shape]
    def span(parts: list[list[Ring]], axis: int) -> range:
        at = [p[axis] for part in parts for ring in part for p in ring]
        return range(math.floor(min(at)), math.floor(max(at)) + 1) if at else range(0)
    for x in span(scaled, 0):
        strip = [[cut(ring, 0, x, x + 1) for ring in part] for part in scaled]
        for y in span(strip, 1):
            yield x, y, [[[((u - x) * EXTENT, (v - y) * EXTENT) for u, v in cut(ring, 1, y, y + 1)] for ring in part] for part in strip]


def tile_shapes(df: DataFrame, geom: str, zooms: range, keep: str) -> DataFrame:
    """``(keep, z, x, y, area, tile_shape)``: every row's polygon (state-plane feet) cut to the tiles that hold some of its area.

    ``area``, holes taken off, is in square tile units and is measured before the cut shape is simplified; ``tile_shape`` is null where
    simplifying leaves nothing. Rows without a shape give none; repeated rows each count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [keep, "z", "x", "y", "area", "tile_shape"]
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int32(), pa.int32(), pa.int32(), pa.float64(), SHAPE]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for batch in batches:
            kind, rows = batch.schema.field(0).type, []
            for key, polygon in zip(batch.column(0), batch.column(1)):
                shape = [[[mercator(p["x"], p["y"]) for p in ring[:-1] if p["x"] is not None] for ring in part] for part in polygon.as_py()]
                for z in zooms:
                    for x, y, parts in tiles_of(shape, z):
                        size = sum(area(part[0]) - sum(map(area, part[1:])) for part in parts if part)
                        if size > LEAST_AREA:
                            thin = [[r for r in map(simplify, part) if r] for part in parts if part and simplify(part[0])]
                            rows.append((key.as_py(), z, x, y, size, [[[{"x": u, "y": v} for u, v in r + r[:1]] for r in part] for part in thin] or None))
                if len(rows) >= BATCH_TILES:
                    yield packed(rows)
                    rows = []
            if rows:
                yield packed(rows)

    shapes = df.where(F.col(geom).isNotNull()).select(keep, F.expr(geo.polygon_to_wgs84_sql(f"`{geom}`")).alias("shape"))
    return shapes.mapInArrow(run, f"`{keep}` {df.schema[keep].dataType.simpleString()}, z int, x int, y int, area double, "
                                  "tile_shape array<array<array<struct<x:double,y:double>>>>")
