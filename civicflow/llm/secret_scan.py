"""Finding secrets in text: known forms by pattern, and random-looking strings by their entropy.

A string that people wrote repeats few letters often; a generated key uses its alphabet evenly. So every long string
of one character class is passed by a window whose Shannon entropy is kept up to date from character counts as it
moves, and the whole string is reported if it exceeds the bound of the class in any window that an allow-list does not
explain.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from string import ascii_lowercase

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.llm.texts import look_at_texts

#: Known forms. A match counts if its last group (or all of it, without groups) is long enough.
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "entropy"]

WINDOW = 24
#: Candidate strings of each character class, and the bits a character above which a window looks random. Random strings
#: of one letter case (base32 too) reach no more than joined words do, so they need digits between their letters.
CLASSES = [(re.compile(r"(?<![0-9a-fA-F])[0-9a-fA-F]{%d,}" % WINDOW), 3.0),
           (re.compile(r"(?<![A-Za-z0-9])(?=[0-9]*[A-Za-z]+[0-9]+[A-Za-z])(?:[a-z0-9]{%d,}|[A-Z0-9]{%d,})(?![A-Za-z0-9])"
                       % (WINDOW, WINDOW)), 3.3),
           (re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW), 4.0)]
#: What makes a window harmless though it looks random: eight letters in order, numbers in order, and placeholders. Found
#: at every position, matches that overlap included.
ALLOWED = re.compile(r"(?=(%s|123456789|example|placeholder|x{6}|your[_-]))"
                     % "|".join(ascii_lowercase[i:i + 8] for i in range(19)), re.IGNORECASE)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def random_parts(text: str, window: int, bound: float) -> list[tuple[int, int]]:
    """Start and end of the parts of ``text`` covered by windows whose entropy exceeds ``bound`` bits a character."""
    gain = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: Counter[str] = Counter()
    repeated, parts = 0.0, []
    for end, char in enumerate(text, 1):
        counts[char] += 1
        repeated += gain[counts[char]] - gain[counts[char] - 1]
        if end >= window:
            start = end - window
            if math.log2(window) - repeated / window > bound:
                if parts and parts[-1][1] >= start:
                    parts[-1] = parts[-1][0], end
                else:
                    parts.append((start, end))
            counts[text[start]] -= 1
            repeated += gain[counts[text[start]]] - gain[counts[text[start]] + 1]
    return parts


def looks_random(text: str, bound: float) -> bool:
    """Whether any window of ``text`` that holds no allowed string exceeds ``bound`` bits a character."""
    allowed = [m.span(1) for m in ALLOWED.finditer(text)]
    between = zip([0] + [start + 1 for start, _ in allowed], [end - 1 for _, end in allowed] + [len(text)])
    return any(b - a >= WINDOW and random_parts(text[a:b], WINDOW, bound) for a, b in between)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` of ``text`` by start, then kind as listed in ``KINDS``; positions count
    characters."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    entropy = {m.span() for pattern, bound in CLASSES for m in pattern.finditer(text)
               if looks_random(m[0], bound)}
    found += [("entropy", a, b) for a, b in entropy]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """``text`` with every span, overlapping ones together, replaced by ``mark``."""
    out, done = [], 0
    for _, start, end in spans:
        if end > done:
            out += [text[done:start], mark] if start >= done and not (out and start == done) else []
            done = end
    return "".join(out) + text[done:]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``(id, spans)`` of every row of ``docs(id, text)``; null and empty texts hold none."""
    def spans(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"spans": [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] if isinstance(t, str) else []
                                       for t in texts]})
    return look_at_texts(docs, spans, f"spans {SPANS}")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a mark, and ``n_chars``, if there is one, counted anew for the
    texts that changed."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, find_secrets(t)), na_action="ignore")

    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: how many of each known form, a digest of their places, and all places."""
    found = scan_secrets(read_table(spark, root, "documents", ["doc_id", "text"]).toDF("id", "text"))
    place = "concat_ws(':', s.kind, s.start, s.end)"
    base = f"s -> s.kind in ({', '.join(map(repr, BASE_KINDS))})"
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.expr(f"sha2(array_join(transform(filter(spans, {base}), s -> {place}), ','), 256)").alias("base_sha256"),
        F.expr(f"array_join(transform(spans, s -> {place}), ',')").alias("spans"))
