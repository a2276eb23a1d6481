"""Text cleaning as Column expressions (JVM-side, inside whole-stage code generation)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: ColumnOrName) -> Column:
    """Remove white space (not only blanks) from both ends."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def rstrip_ws(col: ColumnOrName) -> Column:
    """Remove trailing white space, e.g. blank padding of fixed-width source fields."""
    return F.regexp_replace(_c(col), r"\s+$", "")


def collapse_ws(col: ColumnOrName) -> Column:
    """Strip, then turn every inner run of white space into one blank."""
    return strip_ws(F.regexp_replace(_c(col), r"\s+", " "))


def strip_nul(col: ColumnOrName) -> Column:
    """Remove U+0000, which text databases reject."""
    return F.regexp_replace(_c(col), "\u0000", "")


def join_text(sep: str, *cols: ColumnOrName) -> Column:
    """Join parts with ``sep``, skipping nulls (the null-tolerant concatenation used for addresses and names)."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def replace_first(col: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Regex replace of the first match only; ``replacement`` may use ``$1``-style groups shifted by one."""
    return F.regexp_replace(_c(col), r"(?s)\A(.*?)" + pattern, "$1" + replacement)


def clean_parcel_number(col: ColumnOrName) -> Column:
    """Canonical parcel number: no white space or hyphens, upper case, a final ``.0`` reduced to ``.``,
    and a ``.`` appended when there is none."""
    s = F.upper(F.regexp_replace(_c(col), r"[\s\-]", ""))
    s = F.when(s.endswith(".0"), F.regexp_replace(s, "0$", "")).otherwise(s)
    return F.when(s.contains("."), s).otherwise(F.concat(s, F.lit(".")))


def address_key(col: ColumnOrName) -> Column:
    """Matching key for street addresses: trimmed, upper case, inner white space collapsed."""
    return F.upper(collapse_ws(col))


def plain_name(col: ColumnOrName) -> Column:
    """Name for comparison: upper case, only letters, digits and single blanks between them."""
    return F.upper(collapse_ws(F.regexp_replace(_c(col), r"[^\p{L}\p{Nd}\s]", "")))


def standardize_org(col: ColumnOrName) -> Column:
    """Organization name for matching: trimmed, commas removed, trailing dots removed, upper case."""
    s = F.regexp_replace(strip_ws(col), ",", "")
    s = F.regexp_replace(s, r"\.+$", "")
    return F.upper(s)


def split_city_state_zip(col: ColumnOrName) -> Column:
    """Split ``'CITY, ST 12345'`` into ``struct(city, state, zip)``.

    City is the text before the first comma and state the two characters starting two after it (both null
    without a comma); zip is the last five characters, or the whole line when shorter.
    """
    c = _c(col)
    pos = F.instr(c, ",")
    has_comma = pos > 0
    city = F.when(has_comma, F.substring_index(c, ",", 1))
    state = F.when(has_comma, c.substr(pos + 2, F.lit(2)))
    zip_code = F.when(F.length(c) <= 5, c).otherwise(c.substr(F.length(c) - 4, F.lit(5)))
    return F.struct(city.alias("city"), state.alias("state"), zip_code.alias("zip"))


def like_any(col: ColumnOrName, patterns: list[str]) -> Column:
    """True when any SQL LIKE pattern matches (case-sensitive); null input gives null."""
    c = _c(col)
    out = None
    for p in patterns:
        term = c.like(p)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def contains_any(col: ColumnOrName, needles: list[str]) -> Column:
    """Plain, case-sensitive substring test against a list of literals."""
    c = _c(col)
    out = None
    for n in needles:
        term = F.instr(c, n) > 0
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def header_strict(col: ColumnOrName) -> Column:
    """Strict safe column name: delete ``( ) . ? & ' #``, slashes and white space to ``_``,
    runs of ``_`` collapsed, ``_`` stripped from both ends, lower case."""
    s = F.regexp_replace(_c(col), r"[().?&'#]", "")
    s = F.regexp_replace(s, r"[/\s]", "_")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.lower(s)


def header_light(col: ColumnOrName) -> Column:
    """Light safe column name: delete ``:`` and ``#``, blanks to ``_``, lower case; a trailing ``_`` stays."""
    s = F.regexp_replace(_c(col), "[:#]", "")
    s = F.regexp_replace(s, " ", "_")
    return F.lower(s)


def initcap_words(col: ColumnOrName) -> Column:
    """Capitalize the first letter after any non-alphanumeric character and lower the rest."""
    marked = F.regexp_replace(_c(col), r"([^A-Za-z0-9\s])", "$1\u0001 ")
    return F.regexp_replace(F.initcap(marked), "\u0001 ", "")


def trim_chars(col: ColumnOrName, chars: str, side: str = "both") -> Column:
    """Trim any of ``chars`` from ``both`` ends, the ``leading`` end or the ``trailing`` end."""
    fn = {"both": F.btrim, "leading": F.ltrim, "trailing": F.rtrim}[side]
    return fn(_c(col), F.lit(chars))


def decode_values(col: ColumnOrName, mapping: dict, default: Column | None = None) -> Column:
    """Code-to-label decoding; codes not in ``mapping`` give ``default`` (null unless given)."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    label = F.try_element_at(F.create_map(*pairs), _c(col))
    return F.coalesce(label, default) if default is not None else label
