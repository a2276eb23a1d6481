"""SQL expression builders for planar geometry over array-encoded shapes.

Shapes are plain Spark values: ``point = struct<x, y>``, ``line = array<array<point>>`` (parts, vertices) and
``polygon = array<array<array<point>>>`` (parts, rings, vertices; ring 0 outer). The builders return SQL text
for higher-order functions (``transform``, ``aggregate``, ``exists``), so geometry runs inside Spark tasks
without Python. Each builder takes SQL expressions and gives lambda variables unique names so they nest.
"""

from __future__ import annotations

import itertools

_ids = itertools.count()


def _v(stem: str) -> str:
    return f"{stem}_{next(_ids)}"


def bbox_sql(points_array: str) -> str:
    """``struct(minx, miny, maxx, maxy)`` of an array of points."""
    v = _v("v")
    return (f"named_struct('minx', array_min(transform({points_array}, {v} -> {v}.x)), "
            f"'miny', array_min(transform({points_array}, {v} -> {v}.y)), "
            f"'maxx', array_max(transform({points_array}, {v} -> {v}.x)), "
            f"'maxy', array_max(transform({points_array}, {v} -> {v}.y)))")


def polygon_vertices_sql(geom: str) -> str:
    """All vertices of a polygon as one array."""
    return f"flatten(flatten({geom}))"


def line_vertices_sql(geom: str) -> str:
    """All vertices of a line as one array."""
    return f"flatten({geom})"


def _edge(ring: str, i: str, which: int) -> str:
    """Vertex ``i`` (which=0) or its successor, wrapping to close the ring (which=1)."""
    idx = i if which == 0 else f"(({i}) % size({ring})) + 1"
    return f"element_at({ring}, {idx})"


def ring_inside_sql(ring: str, px: str, py: str) -> str:
    """Even-odd ray test of a point against one ring (boundary handling is separate)."""
    acc, i = _v("acc"), _v("i")
    a, b = _edge(ring, i, 0), _edge(ring, i, 1)
    crosses = (f"(({a}.y > {py}) != ({b}.y > {py}) AND "
               f"{px} < ({b}.x - {a}.x) * ({py} - {a}.y) / ({b}.y - {a}.y) + {a}.x)")
    return (f"aggregate(sequence(1, size({ring})), false, ({acc}, {i}) -> "
            f"CASE WHEN {crosses} THEN NOT {acc} ELSE {acc} END)")


def ring_touches_sql(ring: str, px: str, py: str) -> str:
    """True when the point lies exactly on an edge of the ring."""
    i = _v("i")
    a, b = _edge(ring, i, 0), _edge(ring, i, 1)
    return (f"exists(sequence(1, size({ring})), {i} -> "
            f"{py} BETWEEN least({a}.y, {b}.y) AND greatest({a}.y, {b}.y) AND "
            f"{px} BETWEEN least({a}.x, {b}.x) AND greatest({a}.x, {b}.x) AND "
            f"({b}.x - {a}.x) * ({py} - {a}.y) - ({b}.y - {a}.y) * ({px} - {a}.x) = 0)")


def polygon_contains_sql(geom: str, px: str, py: str) -> str:
    """Strict containment: inside the outer ring of some part, in none of that part's holes, on no boundary."""
    p, r, h, j = _v("p"), _v("r"), _v("h"), _v("j")
    on_boundary = f"exists({geom}, {p} -> exists({p}, {r} -> {ring_touches_sql(r, px, py)}))"
    p2 = _v("p")
    in_part = (f"exists({geom}, {p2} -> {ring_inside_sql(f'element_at({p2}, 1)', px, py)} AND NOT "
               f"exists(filter({p2}, ({h}, {j}) -> {j} > 0), {h} -> {ring_inside_sql(h, px, py)}))")
    return f"(NOT {on_boundary} AND {in_part})"


def cell_edges_sql(geom: str, x0: str, y0: str, y1: str) -> str:
    """The edges ``struct(ax, ay, bx, by)`` of a polygon, by part and ring, that decide whether it contains a point of a cell:
    a ray to the right of the point meets no edge that lies above, below or to the left of the cell."""
    p, r, i, e = _v("p"), _v("r"), _v("i"), _v("e")
    a, b = _edge(r, i, 0), _edge(r, i, 1)
    return (f"transform({geom}, {p} -> transform({p}, {r} -> filter(transform(sequence(1, size({r})), {i} -> "
            f"named_struct('ax', {a}.x, 'ay', {a}.y, 'bx', {b}.x, 'by', {b}.y)), {e} -> greatest({e}.ax, {e}.bx) >= {x0} AND "
            f"greatest({e}.ay, {e}.by) >= {y0} AND least({e}.ay, {e}.by) <= {y1})))")


def edges_contain_sql(edges: str, px: str, py: str) -> str:
    """``polygon_contains_sql`` for a point of the cell that ``edges`` were kept for."""
    p, r, e, p2, h, j = (_v(n) for n in ("p", "r", "e", "p", "h", "j"))
    touches = (f"exists({edges}, {p} -> exists({p}, {r} -> exists({r}, {e} -> "
               f"{py} BETWEEN least({e}.ay, {e}.by) AND greatest({e}.ay, {e}.by) AND "
               f"{px} BETWEEN least({e}.ax, {e}.bx) AND greatest({e}.ax, {e}.bx) AND "
               f"({e}.bx - {e}.ax) * ({py} - {e}.ay) - ({e}.by - {e}.ay) * ({px} - {e}.ax) = 0)))")

    def inside(ring: str) -> str:
        acc, s = _v("acc"), _v("s")
        return (f"aggregate({ring}, false, ({acc}, {s}) -> CASE WHEN ({s}.ay > {py}) != ({s}.by > {py}) AND "
                f"{px} < ({s}.bx - {s}.ax) * ({py} - {s}.ay) / ({s}.by - {s}.ay) + {s}.ax THEN NOT {acc} ELSE {acc} END)")
    return (f"(exists({edges}, {p2} -> {inside(f'element_at({p2}, 1)')} AND NOT "
            f"exists(filter({p2}, ({h}, {j}) -> {j} > 0), {h} -> {inside(h)})) AND NOT {touches})")


def edge_near_box_sql(geom: str, x0: str, y0: str, x1: str, y1: str) -> str:
    """True when the bounding box of some edge of a polygon meets a box; if none does, the box lies wholly inside or outside."""
    p, r, i = _v("p"), _v("r"), _v("i")
    a, b = _edge(r, i, 0), _edge(r, i, 1)
    return (f"exists({geom}, {p} -> exists({p}, {r} -> exists(sequence(1, size({r})), {i} -> "
            f"least({a}.x, {b}.x) <= {x1} AND greatest({a}.x, {b}.x) >= {x0} AND "
            f"least({a}.y, {b}.y) <= {y1} AND greatest({a}.y, {b}.y) >= {y0})))")


def polygon_centroid_sql(geom: str) -> str:
    """Area-weighted centroid ``struct(x, y)`` over all parts; holes subtract. Null for a null or zero-area shape.

    Sums are taken relative to the first vertex so large state-plane coordinates keep their precision.
    """
    o = f"element_at(element_at(element_at({geom}, 1), 1), 1)"
    p, r, j, i, e, acc, s = (_v(n) for n in ("p", "r", "j", "i", "e", "acc", "s"))
    a, b = _edge(r, i, 0), _edge(r, i, 1)
    edges = (f"transform(sequence(1, size({r})), {i} -> named_struct("
             f"'x0', {a}.x - {o}.x, 'y0', {a}.y - {o}.y, 'x1', {b}.x - {o}.x, 'y1', {b}.y - {o}.y))")
    sums = (f"aggregate({edges}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), ({acc}, {e}) -> named_struct("
            f"'a', {acc}.a + ({e}.x0 * {e}.y1 - {e}.x1 * {e}.y0), "
            f"'mx', {acc}.mx + ({e}.x0 + {e}.x1) * ({e}.x0 * {e}.y1 - {e}.x1 * {e}.y0), "
            f"'my', {acc}.my + ({e}.y0 + {e}.y1) * ({e}.x0 * {e}.y1 - {e}.x1 * {e}.y0)))")
    rings = (f"flatten(transform({geom}, {p} -> transform({p}, ({r}, {j}) -> named_struct("
             f"'sign', CASE WHEN {j} = 0 THEN 1D ELSE -1D END, 'sums', {sums}))))")
    acc2 = _v("acc")
    total = (f"aggregate({rings}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), ({acc2}, {s}) -> named_struct("
             f"'a', {acc2}.a + {s}.sign * abs({s}.sums.a), "
             f"'mx', {acc2}.mx + {s}.sign * signum({s}.sums.a) * {s}.sums.mx, "
             f"'my', {acc2}.my + {s}.sign * signum({s}.sums.a) * {s}.sums.my))")
    t = _v("t")
    return (f"CASE WHEN {geom} IS NULL OR size({geom}) = 0 THEN NULL ELSE "
            f"element_at(transform(array({total}), {t} -> CASE WHEN {t}.a = 0 THEN NULL ELSE named_struct("
            f"'x', {o}.x + {t}.mx / (3 * {t}.a), 'y', {o}.y + {t}.my / (3 * {t}.a)) END), 1) END")


def line_closest_sql(geom: str, px: str, py: str) -> str:
    """``struct(d, cx, cy)``: planar distance from a point to a line (all parts) and the closest point on it.

    A one-vertex or zero-length segment counts as its single point.
    """
    p, i, s, u, w = (_v(n) for n in ("p", "i", "s", "u", "w"))
    segs = (f"flatten(transform({geom}, {p} -> transform(sequence(1, greatest(size({p}) - 1, 1)), {i} -> "
            f"named_struct('ax', try_element_at({p}, {i}).x, 'ay', try_element_at({p}, {i}).y, "
            f"'bx', try_element_at({p}, least({i} + 1, size({p}))).x, "
            f"'by', try_element_at({p}, least({i} + 1, size({p}))).y))))")
    with_t = (f"transform({segs}, {s} -> named_struct('s', {s}, 't', CASE "
              f"WHEN ({s}.bx - {s}.ax) * ({s}.bx - {s}.ax) + ({s}.by - {s}.ay) * ({s}.by - {s}.ay) = 0 THEN 0D "
              f"ELSE greatest(0D, least(1D, (({px} - {s}.ax) * ({s}.bx - {s}.ax) + ({py} - {s}.ay) * ({s}.by - {s}.ay))"
              f" / (({s}.bx - {s}.ax) * ({s}.bx - {s}.ax) + ({s}.by - {s}.ay) * ({s}.by - {s}.ay)))) END))")
    closest = (f"transform({with_t}, {u} -> named_struct('cx', {u}.s.ax + {u}.t * ({u}.s.bx - {u}.s.ax), "
               f"'cy', {u}.s.ay + {u}.t * ({u}.s.by - {u}.s.ay)))")
    dist = (f"transform({closest}, {w} -> named_struct('d', hypot({px} - {w}.cx, {py} - {w}.cy), "
            f"'cx', {w}.cx, 'cy', {w}.cy))")
    return f"array_min({dist})"
