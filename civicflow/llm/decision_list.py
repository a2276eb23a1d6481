"""Quality rules learned from labelled statistics, as an ordered list that people can read.

Sequential covering: while rejected texts are left, grow a conjunction of thresholds on part of the sample until it
holds for no good text, prune it on the rest, add it to the list, and take away what it covers. The list becomes one
conditional Spark expression.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.session import pinned
from civicflow.llm.text_statistics import FEATURES, labelled_sample, text_statistics, with_features

TRAINING_ROWS = 10_000
THRESHOLDS = 40

Condition = tuple[str, bool, float]  # feature, whether it must be at most the threshold (else above it), threshold


def _holds(rows: pd.DataFrame, rule: list[Condition]) -> np.ndarray:
    tests = [(rows[f] <= t).to_numpy() == at_most for f, at_most, t in rule]
    return np.logical_and.reduce(tests) if tests else np.ones(len(rows), bool)


def _grow(rows: pd.DataFrame, bad: np.ndarray, most: int) -> list[Condition]:
    """Adds the condition with the best information gain until no good row is covered or nothing helps."""
    rule: list[Condition] = []
    while len(rule) < most and (~bad).any() and bad.any():
        before, best = np.log2(bad.mean()), (0.0, None)
        for feature in rows:
            values = rows[feature].to_numpy()
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, THRESHOLDS), method="lower")):
                for at_most in (True, False):
                    hit = (values <= threshold) == at_most
                    if (found := (hit & bad).sum()) and (gain := found * (np.log2(found / hit.sum()) - before)) > best[0]:
                        best = gain, (feature, at_most, float(threshold))
        if best[1] is None:
            break
        rule.append(best[1])
        hit = _holds(rows, [best[1]])
        rows, bad = rows[hit], bad[hit]
    return rule


def learn_decision_list(rows: pd.DataFrame, bad: np.ndarray, precision: float = 0.95, most_rules: int = 12,
                        most_conditions: int = 4) -> list[list[Condition]]:
    """An ordered list of conjunctions that mark bad rows; a rule is kept only if at least ``precision`` of what it
    covers is bad. Two of three rows grow rules, the third prunes them."""
    rules: list[list[Condition]] = []
    prune = np.arange(len(rows)) % 3 == 2
    while bad.any() and len(rules) < most_rules:
        rule = _grow(rows[~prune], bad[~prune], most_conditions)
        worth = []
        for n in range(1, len(rule) + 1):
            hit = _holds(rows[prune], rule[:n])
            worth.append((2 * bad[prune][hit].sum() - hit.sum()) / max(1, hit.sum()))
        if not worth:
            break
        rule = rule[: int(np.argmax(worth)) + 1]
        hit = _holds(rows, rule)
        if bad[hit].mean() < precision:
            break
        rules.append(rule)
        rows, bad, prune = rows[~hit], bad[~hit], prune[~hit]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True where no rule of the list marks the row."""
    def both(rule: list[Condition]) -> Column:
        return reduce(lambda a, b: a & b, [F.col(f) <= t if at_most else F.col(f) > t for f, at_most, t in rule])
    if not rules:
        return F.lit(True)
    return reduce(lambda case, rule: case.when(both(rule), False), rules[1:], F.when(both(rules[0]), False)).otherwise(True)


def quality_verdicts(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_ROWS) -> DataFrame:
    """Text statistics and ``good``, the verdict of the learned list, for every row of ``docs(id, text)``.

    Learns from at most about ``bound`` rows of ``labels(id, label)``, where label 0 marks bad texts. Without any
    such row every text is good. Null and empty texts have statistics of 0 and are judged by them.
    """
    stats = pinned(text_statistics(docs))
    sample = labelled_sample(stats, labels, bound).toPandas().sort_values(["id", *FEATURES])
    rules = learn_decision_list(sample[list(FEATURES)], sample["label"].to_numpy() == 0)
    return with_features(stats).withColumn("good", verdict(rules))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document, whether it fails the base rules (too short, or mostly repetition), and whether it is
    kept after the learned ones."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).toDF("id", "text")
    labels = read_table(spark, root, "labels", ["doc_id", "quality"]).toDF("id", "label")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return quality_verdicts(docs, labels).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"))
