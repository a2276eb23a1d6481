"""Plain-Python statements of the address rules, used as brute-force checks."""

from __future__ import annotations

import re

CODES = ["ALDN", "BRKF", "CLVR", "DSTN", "EVRT", "FRMD"]
WS = " \t\n\x0b\x0c\r"


def clean(v):
    if v is None:
        return None
    v = v.strip(WS)
    for code in CODES:
        v = re.sub(r"[ \t\n\x0b\x0c\r]" + code + r"\Z", "", v).strip(WS)
    v = re.sub(r"(?<![A-Za-z0-9])APT[ \t\n\x0b\x0c\r#][ \t\n\x0b\x0c\r#A-Za-z0-9]*\Z", "", v).strip(WS)
    return re.sub(r"[ \t\n\x0b\x0c\r]+", " ", v).strip(WS)


def generalize(v):
    if v is None:
        return None
    s = v.strip(WS)
    m = re.search(r"[A-Za-z0-9 \t\n\x0b\x0c\r/&'()*+,\-.@]+", s)
    body = (m.group(0) if m else s).strip(WS)
    parts = re.split(r"/|&|@| AND | AT ", body)
    if len(parts) > 1:
        one = re.sub(r"\A[0-9]+[ \t\n\x0b\x0c\r]", "", parts[0]).strip(WS)
        return f"Corner of {one} and {parts[1]}".strip(WS)
    d = re.match(r"[0-9]+", s)
    if d:
        n = int(d.group(0)) // 100 * 100 or 100
        rest = re.sub(r"\A[0-9]+", "", body).strip(WS)
        return f"{n} block of {rest}"
    return None


def apply_sequential(v, rules):
    """rules: ordered (match, replacement) pairs; each applied once in order."""
    for m, r in rules:
        if v == m:
            v = r
    return v


def like_contains(v, keyword):
    pat = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in keyword)
    return re.search(pat, v, re.S) is not None
