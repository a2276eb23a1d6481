"""Coordinate conversion and point text as Column expressions.

Local coordinates are EPSG:2898, the Michigan South state-plane zone in international feet: a Lambert conformal
conic projection with two standard parallels on the GRS80 ellipsoid. The forward and inverse equations are the
closed forms in Snyder, *Map Projections: A Working Manual* (USGS 1987), with the series for latitude from the
isometric colatitude, accurate to about 1e-11 radians. The NAD83 to WGS84 datum shift (about a metre) is ignored.

Every function builds a plain SQL expression, so conversions run inside generated code and can be nested in
higher-order functions over polygon vertices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:2898 parameters: GRS80 ellipsoid; standard parallels 43°40' N and 42°06' N; origin 41°30' N, 84°22' W;
# false easting 4,000,000 m, false northing 0; unit the international foot (0.3048 m).
SEMI_MAJOR_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
PARALLEL_1_DEG = 43.0 + 40.0 / 60.0
PARALLEL_2_DEG = 42.0 + 6.0 / 60.0
ORIGIN_LAT_DEG = 41.5
ORIGIN_LON_DEG = -(84.0 + 22.0 / 60.0)
FALSE_EASTING_M = 4_000_000.0
FALSE_NORTHING_M = 0.0
FOOT_M = 0.3048

_f = 1.0 / INVERSE_FLATTENING
_E2 = 2 * _f - _f * _f
_E = math.sqrt(_E2)


def _m(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)


def _t(phi: float) -> float:
    return math.tan(math.pi / 4 - phi / 2) / ((1 - _E * math.sin(phi)) / (1 + _E * math.sin(phi))) ** (_E / 2)


_P1, _P2, _P0 = (math.radians(v) for v in (PARALLEL_1_DEG, PARALLEL_2_DEG, ORIGIN_LAT_DEG))
_N = (math.log(_m(_P1)) - math.log(_m(_P2))) / (math.log(_t(_P1)) - math.log(_t(_P2)))
_AF = SEMI_MAJOR_M * _m(_P1) / (_N * _t(_P1) ** _N)
_RHO0 = _AF * _t(_P0) ** _N
_LON0 = math.radians(ORIGIN_LON_DEG)
# Series coefficients for latitude from the isometric colatitude chi.
_C2 = _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360
_C4 = 7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520
_C6 = 7 * _E2**3 / 120 + 81 * _E2**4 / 1120
_C8 = 4279 * _E2**4 / 161280


def _r(v: float) -> str:
    return repr(float(v))


def wgs84_sql(x_ft: str, y_ft: str) -> tuple[str, str]:
    """SQL for (longitude, latitude) in degrees of a state-plane point given as SQL expressions in feet."""
    dx = f"(({x_ft}) * {_r(FOOT_M)} - {_r(FALSE_EASTING_M)})"
    dy = f"({_r(_RHO0)} - (({y_ft}) * {_r(FOOT_M)} - {_r(FALSE_NORTHING_M)}))"
    rho = f"sqrt({dx} * {dx} + {dy} * {dy})"
    t = f"power({rho} / {_r(_AF)}, {_r(1.0 / _N)})"
    chi = f"(pi() / 2 - 2 * atan({t}))"
    phi = (f"({chi} + {_r(_C2)} * sin(2 * {chi}) + {_r(_C4)} * sin(4 * {chi})"
           f" + {_r(_C6)} * sin(6 * {chi}) + {_r(_C8)} * sin(8 * {chi}))")
    lon = f"degrees(atan2({dx}, {dy}) / {_r(_N)} + {_r(_LON0)})"
    return lon, f"degrees({phi})"


def state_plane_sql(lon_deg: str, lat_deg: str) -> tuple[str, str]:
    """SQL for state-plane (x, y) in feet of a point given as SQL expressions in degrees."""
    phi = f"radians({lat_deg})"
    esin = f"({_r(_E)} * sin({phi}))"
    t = f"(tan(pi() / 4 - {phi} / 2) / power((1 - {esin}) / (1 + {esin}), {_r(_E / 2)}))"
    rho = f"({_r(_AF)} * power({t}, {_r(_N)}))"
    theta = f"({_r(_N)} * (radians({lon_deg}) - {_r(_LON0)}))"
    x = f"(({_r(FALSE_EASTING_M)} + {rho} * sin({theta})) / {_r(FOOT_M)})"
    y = f"(({_r(FALSE_NORTHING_M)} + {_r(_RHO0)} - {rho} * cos({theta})) / {_r(FOOT_M)})"
    return x, y


def _sql(col: Column | str) -> str:
    if isinstance(col, str):
        return f"`{col}`"
    raise TypeError("pass column names; use the *_sql helpers for expressions")


def to_wgs84(x_col: str, y_col: str) -> Column:
    """``struct(lon, lat)`` in degrees of state-plane feet columns."""
    lon, lat = wgs84_sql(_sql(x_col), _sql(y_col))
    return F.struct(F.expr(lon).alias("lon"), F.expr(lat).alias("lat"))


def to_state_plane(lon_col: str, lat_col: str) -> Column:
    """``struct(x, y)`` in state-plane feet of longitude and latitude columns."""
    x, y = state_plane_sql(_sql(lon_col), _sql(lat_col))
    return F.struct(F.expr(x).alias("x"), F.expr(y).alias("y"))


def polygon_to_wgs84_sql(geom: str) -> str:
    """SQL converting every vertex of a polygon (parts, rings, vertices) to (lon, lat), keeping the structure."""
    lon, lat = wgs84_sql("v.x", "v.y")
    return (f"transform({geom}, p -> transform(p, r -> transform(r, v -> "
            f"named_struct('x', {lon}, 'y', {lat}))))")


def location_text(lat: Column, lon: Column, space: bool = False) -> Column:
    """Portal location text ``location (LAT,LON)`` with five decimals, trailing zeros kept.

    Null when either coordinate is null or NaN.
    """
    sep = ", " if space else ","
    ok = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return F.when(ok, F.concat(F.lit("location ("), lat.cast("decimal(9,5)").cast("string"), F.lit(sep),
                               lon.cast("decimal(9,5)").cast("string"), F.lit(")")))
