"""An independent inverse of the Michigan South (EPSG:2898) Lambert conformal conic, by fixed-point iteration
for latitude rather than the series used in the library."""

from __future__ import annotations

import math

A = 6378137.0
F_ = 1 / 298.257222101
E2 = 2 * F_ - F_ * F_
E = math.sqrt(E2)
P1, P2, P0 = math.radians(43 + 40 / 60), math.radians(42.1), math.radians(41.5)
L0 = math.radians(-(84 + 22 / 60))
FE = 4_000_000.0
FT = 0.3048


def _m(p):
    return math.cos(p) / math.sqrt(1 - E2 * math.sin(p) ** 2)


def _t(p):
    return math.tan(math.pi / 4 - p / 2) / ((1 - E * math.sin(p)) / (1 + E * math.sin(p))) ** (E / 2)


N = (math.log(_m(P1)) - math.log(_m(P2))) / (math.log(_t(P1)) - math.log(_t(P2)))
FF = _m(P1) / (N * _t(P1) ** N)
RHO0 = A * FF * _t(P0) ** N


def to_lonlat(x_ft: float, y_ft: float) -> tuple[float, float]:
    x, y = x_ft * FT - FE, RHO0 - y_ft * FT
    rho = math.hypot(x, y)
    t = (rho / (A * FF)) ** (1 / N)
    lon = math.atan2(x, y) / N + L0
    phi = math.pi / 2 - 2 * math.atan(t)
    for _ in range(30):
        phi = math.pi / 2 - 2 * math.atan(t * ((1 - E * math.sin(phi)) / (1 + E * math.sin(phi))) ** (E / 2))
    return math.degrees(lon), math.degrees(phi)
