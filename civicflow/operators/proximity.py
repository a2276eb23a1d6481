"""Places near many probes at once, by grid joins instead of a comparison of all pairs.

With cells as wide as the search radius, everything within the radius lies in the probe's cell or one of the eight around it.
For the nearest places no radius is known, so the search starts with cells that hold a few places each. A probe is done
once its last wanted place is no farther away than a cell is wide, as nothing outside of the nine cells can then be nearer; the
others go on with cells twice as wide.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import pinned


def places_within(probes: DataFrame, places: DataFrame, radius: float) -> DataFrame:
    """``(probe, place, distance)``: every place of ``places(place, x, y)`` at most ``radius`` away from a probe of
    ``probes(probe, x, y)``. Keys may have several points, whose smallest distance counts. Points with a null coordinate are
    never near."""
    def cell(axis: str) -> F.Column:
        return F.floor(F.col(axis) / radius)
    around = F.explode(F.expr("flatten(transform(array(-1, 0, 1), i -> transform(array(-1, 0, 1), j -> struct(i, j))))"))
    asked = probes.select("probe", F.col("x").alias("_x"), F.col("y").alias("_y"), around.alias("_step")).select(
        "probe", "_x", "_y", (cell("_x") + F.col("_step.i")).alias("_cx"), (cell("_y") + F.col("_step.j")).alias("_cy"))
    met = places.select("place", "x", "y", cell("x").alias("_cx"), cell("y").alias("_cy")).join(asked, ["_cx", "_cy"])
    return (met.select("probe", "place", F.hypot(F.col("x") - F.col("_x"), F.col("y") - F.col("_y")).alias("distance"))
            .where(F.col("distance") <= radius).groupBy("probe", "place").agg(F.min("distance").alias("distance")))


def nearest_places(probes: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """``(probe, place, distance, rank)``: for every probe of ``probes(probe, x, y)`` the ``k`` nearest of ``places(place, x, y)``,
    however far away, and all that tie with the last one; equal distances share a rank. A place with the probe's own key is
    left out. Probes and places may have several points; those with a null or non-finite coordinate don't count."""
    there = "abs(x) < double('infinity') and abs(y) < double('infinity')"
    places = pinned(places.where(there).where("place is not null").distinct())
    left = pinned(probes.where(there).where("probe is not null").distinct())
    count, inner, *ends = places.agg(
        F.count("*"), F.array(*[F.percentile_approx(c, [0.05, 0.95]) for c in "xy"]), *[f(c) for f in (F.min, F.max) for c in "xy"]).first()
    schema = f"probe {left.schema['probe'].dataType.simpleString()}, place {places.schema['place'].dataType.simpleString()}, distance double, rank int"
    found = places.sparkSession.createDataFrame([], schema)
    if not count:
        return found
    area = math.prod(max(high - low, 1.0) for low, high in inner)
    radius = 1.5 * math.sqrt(k * area / count / math.pi)
    while lows := left.agg(*[f(c) for f in (F.min, F.max) for c in "xy"]).first():
        if lows[0] is None:
            break
        span = max(max(ends[2] - lows[0], lows[2] - ends[0]), max(ends[3] - lows[1], lows[3] - ends[1]))
        last = radius > 2 * span
        order = Window.partitionBy("probe").orderBy("distance")
        near = pinned(places_within(left, places, radius).where("not probe <=> place").withColumn("rank", F.rank().over(order))
                      .where(F.col("rank") <= k).withColumn("_n", F.count("*").over(Window.partitionBy("probe"))))
        done = near if last else near.where(F.col("_n") >= k)
        found = found.unionByName(done.drop("_n"))
        if last:
            break
        left = pinned(left.join(done.select("probe").distinct(), "probe", "left_anti"))
        radius *= 2
    return found
