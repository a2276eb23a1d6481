"""Counts over whole texts from which quality rules are learned, and a labelled sample of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.sampling import drawn
from civicflow.llm.texts import look_at_texts
from civicflow.llm.words import chunks, windows, word_hashes

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]

#: What rules may test: shares and means that don't depend on a text's length, and the length itself.
FEATURES = {
    "words": "cast(n_words as double)",
    "mean_word_chars": "coalesce(try_divide(word_chars, n_words), 0)",
    "symbol_share": "coalesce(try_divide(n_symbols, word_chars), 0)",
    "capital_share": "coalesce(try_divide(n_capitals, word_chars), 0)",
    "repeated_line_share": "coalesce(try_divide(n_dup_lines, n_lines), 0)",
    "repeated_word_share": "coalesce(try_divide(n_repeat_words, n_words), 0)",
}


def _repeated_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per text its number of words, and of those in a three-word window that the text holds more than once."""
    totals, repeated = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for part in chunks(texts):
        words, counts = word_hashes(texts[part])
        runs, at = windows(words, counts, 3)
        owner = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((runs, owner[at]))
        runs, at = runs[order], at[order]
        same = (runs[1:] == runs[:-1]) & (owner[at[1:]] == owner[at[:-1]])
        twice = at[np.append(same, False) | np.insert(same, 0, False)] if len(at) else at
        covered = np.zeros(len(words), bool)
        for j in range(3):
            covered[twice + j] = True
        totals.append(counts)
        repeated.append(np.bincount(owner[covered], minlength=len(counts)))
    return np.concatenate(totals), np.concatenate(repeated)


def _line_counts(text: str) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def count_texts(texts: pd.Series) -> pd.DataFrame:
    """``COUNTS`` of every text, as ``text_statistics`` describes them."""
    capital = {ord(c): None for c in map(chr, range(0x250)) if c.isupper()}
    texts = [t if isinstance(t, str) else "" for t in texts]
    words, repeated = _repeated_words([t.encode() for t in texts])
    lines = [_line_counts(t) for t in texts]
    return pd.DataFrame({
        "n_words": words, "word_chars": [len(t) - sum(map(t.count, WHITE_SPACE)) for t in texts],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_lines": [n for n, _ in lines], "n_dup_lines": [n for _, n in lines], "n_repeat_words": repeated,
        "n_capitals": [len(t) - len(t.translate(capital)) for t in texts]})


def text_statistics(docs: DataFrame) -> DataFrame:
    """``(id, *COUNTS)`` of every row of ``docs(id, text)``; all counts of a null text are 0.

    Words are runs of anything but ASCII white space. ``word_chars`` counts code points in words, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_capitals`` the letters A-Z and other upper-case Latin letters, ``n_lines`` lines
    with a word, ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` the words within three-word
    windows that occur twice or more in the text, first occurrences included.
    """
    return look_at_texts(docs, count_texts, ", ".join(f"{c} long" for c in COUNTS))


def with_features(stats: DataFrame) -> DataFrame:
    """Adds the columns of ``FEATURES``."""
    return stats.withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})


def sampled_labels(labels: DataFrame, bound: int) -> DataFrame:
    """About ``bound`` rows of ``labels(id, label)`` at most, chosen by a hash of the id.

    Rows with a null id or label are left out; an id counts once, with the lowest of its labels.
    """
    known = labels.where("id is not null and label is not null").groupBy("id").agg(F.min("label").alias("label"))
    return known.where(drawn(bound / max(1, known.count()), "id"))


def labelled_sample(stats: DataFrame, labels: DataFrame, bound: int) -> DataFrame:
    """Features and label of the ids that ``sampled_labels`` chooses, one row for an id however many it has."""
    return with_label(stats, sampled_labels(labels, bound))


def with_label(stats: DataFrame, chosen: DataFrame) -> DataFrame:
    """Features and label of the ids of ``chosen(id, label)``, one row for an id however many it has."""
    return (with_features(stats).join(F.broadcast(chosen), "id")
            .groupBy("id", F.col("label").cast("double").alias("label")).agg(F.min(F.struct(*FEATURES)).alias("one"))
            .select("id", "label", "one.*"))
