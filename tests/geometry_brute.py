"""Plain-Python geometry used as a brute-force check of the Spark spatial jobs."""

from __future__ import annotations

import math


def _ring_inside(ring, px, py):
    inside = False
    n = len(ring)
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        if (a["y"] > py) != (b["y"] > py):
            if px < (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]:
                inside = not inside
    return inside


def _ring_touches(ring, px, py):
    n = len(ring)
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
        if cross == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"]) and \
                min(a["y"], b["y"]) <= py <= max(a["y"], b["y"]):
            return True
    return False


def contains(poly, px, py) -> bool:
    """Strict containment of a point in a (parts, rings, vertices) polygon."""
    if any(_ring_touches(r, px, py) for part in poly for r in part):
        return False
    return any(_ring_inside(part[0], px, py) and not any(_ring_inside(h, px, py) for h in part[1:])
               for part in poly)


def centroid(poly):
    o = poly[0][0][0]
    total_a = mx = my = 0.0
    for part in poly:
        for j, ring in enumerate(part):
            s = 1.0 if j == 0 else -1.0
            a = sx = sy = 0.0
            n = len(ring)
            for i in range(n):
                x0, y0 = ring[i]["x"] - o["x"], ring[i]["y"] - o["y"]
                x1, y1 = ring[(i + 1) % n]["x"] - o["x"], ring[(i + 1) % n]["y"] - o["y"]
                c = x0 * y1 - x1 * y0
                a += c
                sx += (x0 + x1) * c
                sy += (y0 + y1) * c
            sign = math.copysign(1.0, a) if a else 0.0
            total_a += s * abs(a)
            mx += s * sign * sx
            my += s * sign * sy
    if total_a == 0:
        return None
    return o["x"] + mx / (3 * total_a), o["y"] + my / (3 * total_a)


def closest_on_line(line, px, py):
    """(distance, cx, cy) from a point to a (parts, vertices) line."""
    best = None
    for part in line:
        segs = [(part[i], part[i + 1]) for i in range(len(part) - 1)] or [(part[0], part[0])]
        for a, b in segs:
            dx, dy = b["x"] - a["x"], b["y"] - a["y"]
            l2 = dx * dx + dy * dy
            t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - a["x"]) * dx + (py - a["y"]) * dy) / l2))
            cx, cy = a["x"] + t * dx, a["y"] + t * dy
            d = math.hypot(px - cx, py - cy)
            if best is None or d < best[0]:
                best = (d, cx, cy)
    return best
