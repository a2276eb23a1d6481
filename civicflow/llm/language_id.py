"""Language identification by filters that answer for all languages at once.

The letter sequences that mark each language, frequent there and not much more frequent elsewhere, are put into Bloom filters of equal size and hash functions,
stored bit-sliced: one slot holds a bit for every language. The slots of a sequence, combined with AND, are the mask
of the languages that have it. A text's languages are compared by the share of its sequences they have, less what
each filter answers by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.llm.sampling import drawn
from civicflow.llm.texts import look_at_texts
from civicflow.llm.words import chunks, mix

TRAINING_ROWS = 3_000  # per language
GRAMS = 4_000          # per language
SLOTS = 1 << 17
HASHES = 3
RIVAL = 3              # times a sequence may be more frequent in another language
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all three-letter sequences of lower-cased words, where a word's ends count as letters, and the number
    of them in each text."""
    texts = [t.lower() for t in texts]
    points = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[:-1] |= letter[1:]
    at = np.flatnonzero(kept)
    code = np.where(letter[at], points[at], 32).astype(np.uint64)
    middle = np.flatnonzero(letter[at])
    grams = mix((code[middle - 1] << np.uint64(42)) | (code[middle] << np.uint64(21)) | code[middle + 1])
    return grams, np.diff(np.searchsorted(at[middle], bounds))


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filters of ``languages``: ``slots[i]`` has one bit for each of them."""
    languages: list[str]
    slots: np.ndarray

    @staticmethod
    def places(grams: np.ndarray) -> list[np.ndarray]:
        return [(mix(grams + np.uint64(i)) % np.uint64(SLOTS)).astype(np.int64) for i in range(HASHES)]

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        bits = np.zeros((SLOTS, len(grams)), bool)
        for i, have in enumerate(grams.values()):
            for place in cls.places(have):
                bits[place, i] = True
        return cls(list(grams), np.packbits(bits, axis=1))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its part of all languages' evidence."""
        n = len(self.languages)
        mistaken = np.unpackbits(self.slots, axis=1, count=n).mean(0) ** HASHES if n else np.empty(0)
        names, scores = [], []
        for part in chunks(texts, 1 << 20):
            grams, counts = letter_grams(texts[part])
            mask = np.bitwise_and.reduce([self.slots[p] for p in self.places(grams)])
            hits = np.concatenate([np.zeros((1, n)), np.cumsum(np.unpackbits(mask, axis=1, count=n), axis=0, dtype=float)])
            ends = np.cumsum(counts)
            share = (hits[ends] - hits[ends - counts]) / np.maximum(counts, 1)[:, None]
            share = np.clip((share - mistaken) / (1 - mistaken), 0, 1)
            best = share.argmax(1) if n else np.zeros(len(counts), int)
            names += [self.languages[b] if c and n else UNKNOWN for b, c in zip(best, counts)]
            scores.append(share.max(1, initial=0) / np.maximum(share.sum(1), 1e-9))
        return names, np.concatenate(scores) if scores else np.empty(0)


def fit_language_filter(samples: DataFrame, rows: int = TRAINING_ROWS, grams: int = GRAMS) -> LanguageFilter:
    """Learns every language of ``samples(id, text, lang)`` from about ``rows`` of its texts at most, chosen by a hash
    of id and text. Keeps its ``grams`` most frequent letter sequences, without those that another language uses more than
    ``RIVAL`` times as often. Null languages are ignored."""
    known = samples.where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter([], np.zeros((SLOTS, 0), np.uint8))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, rows / n)])
    chosen = known.where(drawn(share[F.col("lang")], "id", "text")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.dropna().groupby("lang")["text"]:
                for part in chunks(list(texts), 1 << 20):
                    found, n = np.unique(letter_grams(list(texts)[part])[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "n": n})

    counted = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    rated = counted.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    most = F.max("rate").over(Window.partitionBy("gram"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (rated.withColumn("most", most).where(F.col("most") <= RIVAL * F.col("rate"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= grams).toPandas())
    return LanguageFilter.build({lang: top.loc[top["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)
                                 for lang in sorted(sizes)})


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``(id, lang_pred, score)`` of every row of ``docs(id, text)``, from its whole text; ``und`` and 0 where the text is
    null or has no letter."""
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict([t if isinstance(t, str) else "" for t in texts])
        return pd.DataFrame({"lang_pred": names, "score": scores})
    return look_at_texts(docs, predict, "lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of all documents is held out from training."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"]).withColumnRenamed("doc_id", "id")
    held_out = "coalesce(crc32(cast(id as string)) % 4 = 2, false)"
    model = fit_language_filter(docs.where(f"not {held_out}"))
    return identify_languages(docs.select("id", "text"), model).select(
        F.col("id").alias("doc_id"), F.expr(held_out).alias("held_out"), "lang_pred", "score")
