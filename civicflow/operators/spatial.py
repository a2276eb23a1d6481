"""Spatial joins as grid-cell equi-joins.

Spark has no spatial index, and a bare geometric predicate plans as a nested loop. Each job here gives every
point one grid cell and registers every polygon or line in all cells its bounding box (grown by the search
radius) covers, grouped to one row per cell. The fact side then meets its candidates through an ordinary
equi-join on the cell — broadcast when the reference layer is proven small, otherwise shuffled with adaptive
skew splitting — and the exact test runs as higher-order functions inside the same task, with no shuffle of
the fact rows for the test itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators import geometry_sql as G

# Reference layers above these sizes are joined by shuffle instead of broadcast.
BROADCAST_MAX_CELLS = 2_000_000
BROADCAST_MAX_VERTICES = 4_000_000


def bounded_broadcast(index: DataFrame, vertex_col: str = "_vertices") -> DataFrame:
    """Broadcast a cell index only after measuring it; beyond the bounds the join falls back to a shuffle.

    The measured index is kept cached when it is within the bounds, so every later job of the run (each
    micro-batch, each generation) reuses it instead of rebuilding it from the reference layer."""
    index = index.cache()
    stats = index.agg(F.count(F.lit(1)).alias("n"), F.sum(vertex_col).alias("v")).first()
    n, v = stats["n"], stats["v"] or 0
    if n <= BROADCAST_MAX_CELLS and v <= BROADCAST_MAX_VERTICES:
        return F.broadcast(index.drop(vertex_col))
    index.unpersist()
    return index.drop(vertex_col)


def _cells(minx: str, miny: str, maxx: str, maxy: str, cell: float) -> Column:
    return F.explode(F.expr(
        f"flatten(transform(sequence(cast(floor({minx} / {cell}) as bigint), cast(floor({maxx} / {cell}) as bigint)), cx -> "
        f"transform(sequence(cast(floor({miny} / {cell}) as bigint), cast(floor({maxy} / {cell}) as bigint)), "
        f"cy -> named_struct('cx', cx, 'cy', cy))))"))


def polygon_cell_index(polygons: DataFrame, geom: str, payload: list[str], cell: float) -> DataFrame:
    """One row per grid cell with the array of polygons that may contain a point of it.

    A polygon that covers the whole cell is listed without its geometry: its points need no further test. One that only its
    bounding box brings near is not listed. Others are listed with the edges that a test of the cell's points needs. Columns:
    ``_cx, _cy, _cands`` (array of struct of ``payload`` columns, ``geom``, which holds those edges, and ``bbox``), ``_vertices``.
    """
    with_box = (polygons.where(F.col(geom).isNotNull())
                .withColumn("_bbox", F.expr(G.bbox_sql(G.polygon_vertices_sql(f"`{geom}`"))))
                .withColumn("_nv", F.size(F.expr(G.polygon_vertices_sql(f"`{geom}`")))))
    exploded = with_box.select(
        _cells("_bbox.minx", "_bbox.miny", "_bbox.maxx", "_bbox.maxy", cell).alias("_cell"),
        *payload, F.col(geom).alias("_geom"), "_bbox", "_nv")
    cut = G.edge_near_box_sql("_geom", f"_cell.cx * {cell}D", f"_cell.cy * {cell}D", f"(_cell.cx + 1) * {cell}D", f"(_cell.cy + 1) * {cell}D")
    middle = G.polygon_contains_sql("_geom", f"((_cell.cx + 0.5D) * {cell}D)", f"((_cell.cy + 0.5D) * {cell}D)")
    slack = cell / 1000  # a point on a cell's border may be rounded into the next cell
    edges = G.cell_edges_sql("_geom", f"_cell.cx * {cell}D - {slack}D", f"_cell.cy * {cell}D - {slack}D", f"(_cell.cy + 1) * {cell}D + {slack}D")
    near = exploded.withColumn("_cut", F.expr(cut)).where(F.expr(f"_cut OR {middle}")).select(
        "_cell", F.struct(*payload, F.when(F.col("_cut"), F.expr(edges)).alias("geom"), F.col("_bbox").alias("bbox")).alias("_cand"),
        F.when(F.col("_cut"), F.col("_nv")).otherwise(0).alias("_nv"))
    return (near.groupBy(F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy"))
            .agg(F.collect_list("_cand").alias("_cands"), F.sum("_nv").alias("_vertices")))


def _point_cell(df: DataFrame, x: str, y: str, cell: float) -> DataFrame:
    return (df.withColumn("_cx", F.floor(F.col(x) / cell).cast("bigint"))
              .withColumn("_cy", F.floor(F.col(y) / cell).cast("bigint")))


def _contains_filter(cands: str, x: str, y: str) -> str:
    c = G._v("c")
    px, py = f"`{x}`", f"`{y}`"
    return (f"filter({cands}, {c} -> {c}.geom IS NULL OR {px} > {c}.bbox.minx AND {px} < {c}.bbox.maxx AND "
            f"{py} > {c}.bbox.miny AND {py} < {c}.bbox.maxy AND {G.edges_contain_sql(f'{c}.geom', px, py)})")


def containing_polygons(points: DataFrame, x: str, y: str, index: DataFrame, cell: float,
                        out: str = "_hits") -> DataFrame:
    """Adds ``out``: the array of candidate structs whose polygon strictly contains ``(x, y)``.

    Row count is unchanged (a left join against one index row per cell); points with a null coordinate
    get an empty array.
    """
    joined = _point_cell(points, x, y, cell).join(index, on=["_cx", "_cy"], how="left")
    return (joined.withColumn(out, F.expr(f"coalesce({_contains_filter('_cands', x, y)}, array())"))
            .drop("_cx", "_cy", "_cands"))


def region_layer_index(regions: DataFrame, cell: float = 2000.0, layer: str = "layer", region_id: str = "region_id",
                       name: str = "name", geom: str = "geom") -> DataFrame:
    """Cell index over a tagged union of region layers (block, neighborhood, district, zip, ...)."""
    src = regions.select(F.col(layer).alias("layer"), F.col(region_id).alias("region_id"),
                         F.col(name).alias("name"), F.col(geom).alias("geom")).dropDuplicates(["layer", "region_id"])
    return bounded_broadcast(polygon_cell_index(src, "geom", ["layer", "region_id", "name"], cell))


def pick_region(hits: str, layer: str, field: str = "region_id") -> Column:
    """From containing regions, the lowest region_id of ``layer``; returns its ``field`` (region_id or name)."""
    h = G._v("h")
    best = (f"array_min(transform(filter({hits}, {h} -> {h}.layer = '{layer}'), "
            f"{h} -> named_struct('region_id', {h}.region_id, 'name', {h}.name)))")
    return F.expr(f"{best}.{field}")


def stamp_regions(points: DataFrame, x: str, y: str, index: DataFrame, stamps: dict[str, tuple[str, str]],
                  cell: float = 2000.0) -> DataFrame:
    """Adds one column per stamp: ``{out_col: (layer, 'region_id' | 'name')}``, from the region of that layer
    strictly containing the point, lowest region_id on overlap; null outside every region or without a point."""
    hits = containing_polygons(points, x, y, index, cell, "_hits")
    return hits.withColumns({out: pick_region("_hits", layer, field) for out, (layer, field) in stamps.items()}).drop("_hits")


def contains_join(points: DataFrame, x: str, y: str, index: DataFrame, cell: float,
                  keep: list[str]) -> DataFrame:
    """Left spatial join: one row per (point, containing polygon); a point in none keeps one row with nulls.

    ``keep`` names candidate fields to return as columns.
    """
    hits = containing_polygons(points, x, y, index, cell, "_hits")
    out = hits.withColumn("_hit", F.explode_outer("_hits")).drop("_hits")
    return out.withColumns({k: F.col(f"_hit.{k}") for k in keep}).drop("_hit")


def line_cell_index(lines: DataFrame, radius: float, cell: float, gid: str = "gid", geom: str = "geom") -> DataFrame:
    """Cell index of lines, each registered in every cell its bounding box grown by ``radius`` covers."""
    with_box = (lines.where(F.col(geom).isNotNull())
                .withColumn("_bbox", F.expr(G.bbox_sql(G.line_vertices_sql(f"`{geom}`"))))
                .withColumn("_nv", F.size(F.expr(G.line_vertices_sql(f"`{geom}`")))))
    exploded = with_box.select(
        _cells(f"(_bbox.minx - {radius})", f"(_bbox.miny - {radius})", f"(_bbox.maxx + {radius})",
               f"(_bbox.maxy + {radius})", cell).alias("_cell"),
        F.struct(F.col(gid).alias("gid"), F.col(geom).alias("geom"), F.col("_bbox").alias("bbox")).alias("_cand"),
        "_nv")
    index = (exploded.groupBy(F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy"))
             .agg(F.collect_list("_cand").alias("_cands"), F.sum("_nv").alias("_vertices")))
    return bounded_broadcast(index)


def nearest_line(points: DataFrame, x: str, y: str, index: DataFrame, radius: float, cell: float,
                 out: str = "_near") -> DataFrame:
    """Adds ``out = struct(d, gid, cx, cy, geom)``: the nearest line within ``radius`` (inclusive), ties to the
    smallest gid, with the closest point on it; null when none is that close or the point is null.

    Only lines whose bounding box is about that close are measured; the box is taken a foot wider, so rounding loses none."""
    joined = _point_cell(points, x, y, cell).join(index, on=["_cx", "_cy"], how="left")
    px, py = f"`{x}`", f"`{y}`"
    b, c, m = G._v("b"), G._v("c"), G._v("m")
    reach = radius + 1
    close = (f"filter(_cands, {b} -> {px} >= {b}.bbox.minx - {reach} AND {px} <= {b}.bbox.maxx + {reach} AND "
             f"{py} >= {b}.bbox.miny - {reach} AND {py} <= {b}.bbox.maxy + {reach})")
    per_line = (f"transform({close}, {c} -> named_struct('near', {G.line_closest_sql(f'{c}.geom', px, py)}, "
                f"'gid', {c}.gid, 'geom', {c}.geom))")
    flat = (f"transform({per_line}, {m} -> named_struct('d', {m}.near.d, 'gid', {m}.gid, 'cx', {m}.near.cx, "
            f"'cy', {m}.near.cy, 'geom', {m}.geom))")
    k = G._v("k")
    best = f"array_min(filter({flat}, {k} -> {k}.d <= {radius}))"
    return joined.withColumn(out, F.expr(best)).drop("_cx", "_cy", "_cands")


def polygon_centroid(geom: str) -> Column:
    """``struct(x, y)`` area-weighted centroid of a polygon column."""
    return F.expr(G.polygon_centroid_sql(f"`{geom}`"))


def polygon_bbox(geom: str) -> Column:
    """Bounding box of a polygon column."""
    return F.expr(G.bbox_sql(G.polygon_vertices_sql(f"`{geom}`")))


def within_distance(df: DataFrame, x: str, y: str, cx: float, cy: float, radius: float,
                    out: str = "distance") -> DataFrame:
    """Rows whose point lies within ``radius`` (inclusive) of ``(cx, cy)``; a box test first, then ``hypot``."""
    box = ((F.col(x) >= cx - radius) & (F.col(x) <= cx + radius) &
           (F.col(y) >= cy - radius) & (F.col(y) <= cy + radius))
    dist = F.hypot(F.col(x) - F.lit(cx), F.col(y) - F.lit(cy))
    return df.where(box).withColumn(out, dist).where(F.col(out) <= radius)
