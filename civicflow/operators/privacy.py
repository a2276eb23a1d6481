"""Cleaning and masking typed addresses and points before publication.

* ``clean_call_address`` strips trailing municipality codes and apartment tails.
* ``resolve_rule_chains`` / ``apply_place_rules`` replace known place names by ordered exact-match rules.
* ``apply_keyword_rules`` replaces a whole value that contains a crime keyword.
* ``generalize_address`` turns an address into its hundred block or an intersection into a corner.
* ``mask_points`` moves a point to a random spot near its street (geographic masking), reproducibly per key.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.text import ColumnOrName, collapse_ws, strip_ws
from civicflow.operators import geometry_sql as G

# Trailing municipality codes typed after call addresses, stripped in this order.
MUNICIPALITY_CODES = ["ALDN", "BRKF", "CLVR", "DSTN", "EVRT", "FRMD"]

# Separators that make an address an intersection.
INTERSECTION_SEPARATORS = r"/|&|@| AND | AT "

REDACTED_LABEL = "Location Redacted"

# Place rules up to this number are resolved at once.
MAX_INLINE_RULES = 5000


def clean_call_address(col: ColumnOrName, codes: list[str] | None = None) -> Column:
    """Strip, drop each trailing municipality code in order (whole word, case-sensitive), drop a trailing
    ``APT`` tail, and collapse white space runs to one blank.

    One pattern takes all codes: the first in order stands last, after those that are dropped later. What stands before
    them is never empty, so an address that is only a code stays."""
    last = "".join(rf"(?:\s+{code})?" for code in reversed(codes or MUNICIPALITY_CODES))
    v = F.regexp_replace(strip_ws(col), rf"(?<=\S)(?=\s){last}\s*$", "")
    return collapse_ws(F.regexp_replace(v, r"(?<![A-Za-z0-9])APT[\s#][\s#A-Za-z0-9]*$", ""))


def generalize_address(col: ColumnOrName) -> Column:
    """Hundred block (``'1200 block of MAIN ST'``) or corner (``'Corner of MAIN and OAK'``); null otherwise.

    The body is the first run of letters, digits, white space and ``/&'()*+,-.@``. An intersection splits
    the body at its first separator; part one loses a leading house number, part two keeps its leading space.
    An address starting with digits is rounded down to its hundred (0 becomes 100).
    """
    value = strip_ws(col)
    run = F.regexp_extract(value, r"[A-Za-z0-9\s/&'()*+,\-.@]+", 0)
    body = strip_ws(F.when(run == "", value).otherwise(run))
    parts = F.split(body, INTERSECTION_SEPARATORS, -1)
    first = strip_ws(F.regexp_replace(F.get(parts, 0), r"^[0-9]+\s", ""))
    corner = strip_ws(F.concat(F.lit("Corner of "), first, F.lit(" and "), F.get(parts, 1)))
    digits = F.regexp_extract(value, r"^([0-9]+)", 1)
    significant = F.regexp_replace(digits, "^0+", "")
    block = F.when(F.length(significant) <= 2, F.lit("100")).otherwise(
        F.concat(significant.substr(F.lit(1), F.length(significant) - 2), F.lit("00")))
    rest = strip_ws(F.regexp_replace(body, r"^[0-9]+", ""))
    hundred = F.concat(block, F.lit(" block of "), rest)
    return (F.when(value.isNull(), F.lit(None))
            .when(F.size(parts) > 1, corner)
            .when(digits != "", hundred))


def resolve_rule_chains(rules: DataFrame, order: str = "rule_order", match: str = "match_value",
                        replacement: str = "street_address") -> DataFrame:
    """For each distinct ``match`` value m: start at v = m and apply every rule once in ascending ``order``
    (v equal to the rule's match becomes its replacement). Returns ``match_value, resolved``.

    Rules with a null replacement do not apply. A configuration-sized rule table (at most
    ``MAX_INLINE_RULES``, checked) is resolved in one pass on the driver; a larger one by joins, with the same result.
    """
    r = rules.where(F.col(replacement).isNotNull()).select(
        F.col(order).cast("long").alias("_o"), F.col(match).alias("_m"), F.col(replacement).alias("_r")).distinct()
    small = r.orderBy("_o", "_m", "_r").limit(MAX_INLINE_RULES + 1).collect()
    if len(small) <= MAX_INLINE_RULES:
        ordered = [(row["_m"], row["_r"]) for row in small]
        resolved = []
        for m in dict.fromkeys(m for m, _ in ordered):
            v = m
            for mv, rv in ordered:
                if v == mv:
                    v = rv
            resolved.append((m, v))
        # Bounded by MAX_INLINE_RULES, so safe to broadcast.
        return F.broadcast(rules.sparkSession.createDataFrame(resolved, "match_value string, resolved string"))
    return _resolve_by_joins(r)


def _resolve_by_joins(r: DataFrame) -> DataFrame:
    """Every rule points at the first later rule that matches its replacement. Following two pointers at once doubles
    the steps taken in each round, so chains of any length end after a few rounds."""
    rules = r.select("_m", "_r", F.struct("_o", "_m", "_r").alias("at"))
    asked = rules.select(F.col("_r").alias("v"), "at", F.lit(True).alias("asks"))
    found = rules.select(F.col("_m").alias("v"), "at", F.lit(False).alias("asks"))
    later = Window.partitionBy("v").orderBy("at", "asks").rowsBetween(1, Window.unboundedFollowing)
    jumps = (asked.union(found).withColumn("to", F.first(F.when(~F.col("asks"), F.col("at")), ignorenulls=True).over(later))
             .where("asks").select("at", "to").checkpoint())
    while True:
        onward = jumps.select(F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = jumps.join(onward, "to", "left").select("at", F.coalesce("further", "to").alias("to"), "further").checkpoint()
        if jumps.where("further is not null").isEmpty():
            break
        jumps = jumps.drop("further")
    first = rules.groupBy(F.col("_m").alias("match_value")).agg(F.min("at").alias("at"))
    return first.join(jumps, "at").select("match_value", F.coalesce("to._r", "at._r").alias("resolved"))


def apply_place_rules(df: DataFrame, value: str, resolved: DataFrame, out: str, flag: str | None = None) -> DataFrame:
    """Replace ``value`` by its resolved replacement where one exists (exact match); optionally set ``flag``
    true for replaced rows. ``resolved`` has one row per match value; it arrives broadcast-marked when its
    size is bounded, and is otherwise joined by shuffle."""
    res = resolved.select(F.col("match_value").alias("_pm"), F.col("resolved").alias("_pr"))
    joined = df.join(res, F.col(value) == F.col("_pm"), "left")
    cols = {out: F.when(F.col("_pm").isNotNull(), F.col("_pr")).otherwise(F.col(value))}
    if flag:
        cols[flag] = F.col("_pm").isNotNull() | F.coalesce(F.col(flag), F.lit(False))
    return joined.withColumns(cols).drop("_pm", "_pr")


def _keyword_pattern(keyword: str) -> str:
    """Where a keyword occurs: ``%`` stands for any run of characters and ``_`` for any one."""
    return "(?s)" + re.escape(keyword).replace("%", ".*").replace("_", ".")


def _any_of(words: list[str]) -> str:
    """One pattern for the longest of ``words`` at a position. Words share what they begin with, as in a tree of letters, so a text is
    read the same way however many there are."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def pattern(node: dict) -> str:
        ways = [re.escape(letter) + pattern(below) for letter, below in node.items() if letter]
        return f"(?:{'|'.join(ways)}){'?' if '' in node else ''}" if ways else ""
    return pattern(tree)


def _settled(rules: list[tuple[str, str]]) -> list[str]:
    """What a value becomes if each rule is the first to apply: its replacement, and what the later rules make of that."""
    finals, applying = [replacement for _, replacement in rules], {}
    patterns = [re.compile(_keyword_pattern(keyword)) for keyword, _ in rules]
    for i in reversed(range(len(rules))):
        text = finals[i]
        if text not in applying:
            applying[text] = [j for j, pattern in enumerate(patterns) if pattern.search(text)]
        later = next((j for j in applying[text] if j > i), None)
        finals[i] = text if later is None else finals[later]
    return finals


def keyword_rules(rules: DataFrame, order: str = "rule_order", keyword: str = "match_value",
                  replacement: str = "replacement") -> list[tuple[str, str]]:
    """The ``(keyword, replacement)`` rules of a table that people write, in order; rules without a replacement don't apply."""
    rows = rules.where(F.col(replacement).isNotNull() & F.col(keyword).isNotNull()).select(order, keyword, replacement).distinct()
    return [(r[keyword], r[replacement]) for r in rows.orderBy(order, keyword, replacement).collect()]


def apply_keyword_rules(df: DataFrame, value: str, flag: str, rules: list[tuple[str, str]]) -> DataFrame:
    """Apply ordered contains-rules: a value that contains a keyword (case-sensitive) becomes the rule's replacement and
    ``flag`` turns true; later rules see the new value. Nulls stay null."""
    if not rules:
        return df
    first: dict[str, int] = {}
    for i, (keyword, _) in enumerate(rules):
        first.setdefault(keyword, i)
    plain = {k: i for k, i in first.items() if k and not set(k) & set("%_")}
    # Where a keyword is found, so are the keywords it begins with.
    rank = {k: min(plain[k[:n]] for n in range(1, len(k) + 1) if k[:n] in plain) for k in plain}
    found = F.regexp_extract_all(value, F.lit(f"(?=({_any_of(list(plain))}))"), F.lit(1)) if plain else F.array().cast("array<string>")
    ranks = F.from_json(F.lit(json.dumps(rank)), "map<string,int>")
    hits = [F.array_min(F.transform(found, lambda k: F.try_element_at(ranks, k))), F.lit(None).cast("int")]
    hits += [F.when(F.col(value).rlike(_keyword_pattern(k)), F.lit(i)) for k, i in first.items() if k not in plain]
    final = F.get(F.from_json(F.lit(json.dumps(_settled(rules))), "array<string>"), F.least(*hits))
    return df.withColumn("_found", final).withColumns({
        value: F.coalesce("_found", value), flag: F.col("_found").isNotNull() | F.col(flag)}).drop("_found")


# Masking: a point within MASK_LINE_FT of its street's line and MASK_SPREAD_FT of the closest point on it.
MASK_SEARCH_FT = 250.0
MASK_LINE_FT = 30.0
MASK_SPREAD_FT = 150.0
# Draws are taken in rounds; the first accepted draw wins, so the result does not depend on these sizes.
MASK_ROUNDS = 32
MASK_DRAWS_PER_ROUND = 32
# Accepted draws keep this much inside both bounds so that independent distance arithmetic agrees.
MASK_MARGIN_FT = 1e-6


def mask_points(df: DataFrame, key: str, near: str, salt: str, out: str = "_mask",
                line_ft: float = MASK_LINE_FT, spread_ft: float = MASK_SPREAD_FT) -> DataFrame:
    """Adds ``out = struct(x, y)``: a point drawn uniformly from the region within ``line_ft`` of the line
    in ``near`` (from ``nearest_line``) and within ``spread_ft`` of its closest point; null where ``near`` is
    null, so an unmatched exact point is never published.

    Draws are rejection samples from the box where those two regions' bounding boxes overlap. Draw ``i`` of
    key ``k`` comes from ``sha2(salt:k:i)``, so the result depends only on salt and key and survives retries
    and repartitioning. ``salt`` is the path of a text file, read while the job runs, so that neither plans nor logs show
    it; the salt must stay secret so that repeated releases cannot be averaged out. The
    region always holds the disc of radius ``line_ft`` around the closest point, so each draw succeeds with
    probability at least (line_ft / 2 spread_ft)^2 * pi ~ 3%. Should all draws fail (below 1e-13), the point is drawn
    from that disc.
    """
    n, k = G._v("n"), G._v("k")
    c = f"`{near}`"
    box = (f"named_struct('x0', greatest({c}.cx - {spread_ft}, array_min(transform(flatten({c}.geom), {n} -> {n}.x)) - {line_ft}), "
           f"'x1', least({c}.cx + {spread_ft}, array_max(transform(flatten({c}.geom), {n} -> {n}.x)) + {line_ft}), "
           f"'y0', greatest({c}.cy - {spread_ft}, array_min(transform(flatten({c}.geom), {n} -> {n}.y)) - {line_ft}), "
           f"'y1', least({c}.cy + {spread_ft}, array_max(transform(flatten({c}.geom), {n} -> {n}.y)) + {line_ft}))")
    h, q, b = G._v("h"), G._v("q"), G._v("b")
    df = df.withColumn("_salt", F.expr(f"(select first(value) from text.`{salt}`)"))

    def draw(i: str, x: str, y: str) -> str:
        digest = f"sha2(concat_ws(':', _salt, cast(`{key}` as string), cast({i} as string)), 256)"
        u1 = f"(cast(conv(substr({h}, 1, 13), 16, 10) as double) / 4503599627370496D)"
        u2 = f"(cast(conv(substr({h}, 14, 13), 16, 10) as double) / 4503599627370496D)"
        point = f"named_struct('x', {x}, 'y', {y})".replace("$1", u1).replace("$2", u2)
        return f"element_at(transform(array({digest}), {h} -> {point}), 1)"

    in_box = f"{b}.x0 + $1 * ({b}.x1 - {b}.x0)", f"{b}.y0 + $2 * ({b}.y1 - {b}.y0)"
    reach = f"{line_ft - MASK_MARGIN_FT} * sqrt($1)"
    in_disc = f"{c}.cx + {reach} * cos(2 * pi() * $2)", f"{c}.cy + {reach} * sin(2 * pi() * $2)"

    accept = (f"hypot({q}.x - {c}.cx, {q}.y - {c}.cy) <= {spread_ft - MASK_MARGIN_FT} AND "
              f"{G.line_closest_sql(f'{c}.geom', f'{q}.x', f'{q}.y')}.d <= {line_ft - MASK_MARGIN_FT}")
    a1, a2, r = G._v("a"), G._v("a"), G._v("r")
    null_pt = "cast(null as struct<x:double,y:double>)"
    inner = (f"aggregate(sequence(0, {MASK_DRAWS_PER_ROUND - 1}), {null_pt}, ({a2}, {k}) -> CASE WHEN {a2} IS NOT NULL "
             f"THEN {a2} ELSE try_element_at(filter(array({draw(f'({r} * {MASK_DRAWS_PER_ROUND} + {k})', *in_box)}), "
             f"{q} -> {accept}), 1) END)")
    outer = (f"aggregate(sequence(0, {MASK_ROUNDS - 1}), {null_pt}, ({a1}, {r}) -> CASE WHEN {a1} IS NOT NULL "
             f"THEN {a1} ELSE {inner} END)")
    sampled = f"element_at(transform(array({box}), {b} -> {outer}), 1)"
    guarded = f"CASE WHEN {c} IS NULL THEN {null_pt} ELSE coalesce({sampled}, {draw('-1', *in_disc)}) END"
    return df.withColumn(out, F.expr(guarded).cast("struct<x:double,y:double>")).drop("_salt")


def redact_unflagged(value: Column, flag: Column, label: str = REDACTED_LABEL) -> Column:
    """Keep values that were approved for publication (flag true); everything else becomes ``label``."""
    return F.when(F.coalesce(flag, F.lit(False)), value).otherwise(F.lit(label))
