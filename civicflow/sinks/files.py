"""File sinks: CSV extracts, GeoJSON feature files and web-map tile assignment."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import geo
from civicflow.operators import geometry_sql as G
from civicflow.operators import tables


def csv_export(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Comma-separated files with a header row; values keep their white space."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def export_batches(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Add ``rows`` to the extract in ``folder`` and write them as CSV; returns them.

    The rows are first kept as a numbered batch under ``master``, and the CSV files of a batch are made from it. If a run
    stops in between, the next one writes the CSV files that are missing, so both hold every row once."""
    master = f"{folder}/master"
    batch = tables.append_batch(spark, master, rows)
    written = {n for n, done in tables.generations(spark, f"{folder}/csv") if done}
    for n, done in tables.generations(spark, master):
        if done and n not in written:
            csv_export(spark.read.parquet(tables.generation_path(master, n)), tables.generation_path(f"{folder}/csv", n))
    return batch


def point_features(df: DataFrame, lon: str, lat: str, properties: list[str]) -> DataFrame:
    """One GeoJSON point feature per row as text; null properties are written as JSON nulls."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates")).alias("geometry"),
        F.struct(*[F.col(p) for p in properties]).alias("properties"))
    return df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def geojson_export(df: DataFrame, lon: str, lat: str, properties: list[str], path: str) -> None:
    """Write newline-delimited GeoJSON features (one per line), in WGS84 longitude/latitude."""
    point_features(df, lon, lat, properties).write.mode("overwrite").text(path)


def _tile_x(lon: Column, z: int) -> Column:
    n = float(2 ** z)
    return F.floor((lon + 180.0) / 360.0 * n).cast("int")


def _tile_y(lat: Column, z: int) -> Column:
    n = float(2 ** z)
    rad = F.radians(lat)
    return F.floor((1.0 - F.log(F.tan(rad) + 1.0 / F.cos(rad)) / math.pi) / 2.0 * n).cast("int")


def tile_assignment(df: DataFrame, geom: str, min_zoom: int, max_zoom: int, keep: list[str] | None = None
                    ) -> DataFrame:
    """Assign each polygon (state-plane feet) to every web-Mercator tile ``(z, x, y)`` its bounding box
    overlaps at each zoom: one row per (tile, feature) with the ``keep`` columns.

    The box is that of all vertices converted to WGS84; tile ranges are exploded per zoom with ``sequence``, so the
    work is proportional to the tiles touched.
    """
    keep = keep or []
    vertices = df.where(F.col(geom).isNotNull()).select(
        *keep, F.expr(G.polygon_vertices_sql(geo.polygon_to_wgs84_sql(f"`{geom}`"))).alias("_vertices"))
    box = vertices.select(*keep, F.expr(G.bbox_sql("_vertices")).alias("b")).select(
        *keep, F.col("b.minx").alias("west"), F.col("b.miny").alias("south"),
        F.col("b.maxx").alias("east"), F.col("b.maxy").alias("north"))
    per_zoom = []
    for z in range(min_zoom, max_zoom + 1):
        per_zoom.append(F.struct(F.lit(z).alias("z"),
                                 _tile_x(F.col("west"), z).alias("x0"), _tile_x(F.col("east"), z).alias("x1"),
                                 _tile_y(F.col("north"), z).alias("y0"), _tile_y(F.col("south"), z).alias("y1")))
    zooms = box.select(*keep, F.explode(F.array(*per_zoom)).alias("t")).select(*keep, "t.*")
    return zooms.select(*keep, "z", F.explode(F.sequence("x0", "x1")).alias("x"), "y0", "y1").select(
        "z", "x", F.explode(F.sequence("y0", "y1")).alias("y"), *keep)


def write_tiles(assigned: DataFrame, path: str) -> DataFrame:
    """Write tile assignments grouped by tile, one folder per zoom, and return them as read back.

    Rows are ordered by tile and then by the other columns, so a tile with very many features is spread over several
    tasks and files that follow each other."""
    order = ["z", "x", "y", *[c for c in assigned.columns if c not in ("z", "x", "y")]]
    assigned.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("z").parquet(path)
    return assigned.sparkSession.read.schema(assigned.schema).parquet(path)


def tile_features(assigned: DataFrame) -> DataFrame:
    """Features per web-Mercator tile (partial counts are combined before the shuffle)."""
    return assigned.groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("features"))


def polygon_features(df: DataFrame, geom: str, properties: list[str]) -> DataFrame:
    """One GeoJSON MultiPolygon feature per row from a state-plane polygon, converted vertex by vertex to
    WGS84; null properties are written as JSON nulls and a null shape as a null geometry."""
    ll = F.expr(geo.polygon_to_wgs84_sql(f"`{geom}`"))
    coords = F.transform(ll, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.array(v["x"], v["y"]))))
    geometry = F.when(F.col(geom).isNotNull(),
                      F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")))
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                       F.struct(*[F.col(p) for p in properties]).alias("properties"))
    return df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def polygon_geojson_export(df: DataFrame, geom: str, properties: list[str], path: str) -> None:
    """Write newline-delimited GeoJSON polygon features."""
    polygon_features(df, geom, properties).write.mode("overwrite").text(path)
