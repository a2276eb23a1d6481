"""A quality classifier made of short rules.

Shallow trees are grown on text statistics; every path from a root is a rule, a conjunction of thresholds. A
logistic regression with a lasso penalty weighs the rules and drops most of them. What is left is compiled into
one Spark column expression, so scoring needs no model object and runs wherever the statistics are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.session import pinned
from civicflow.llm.text_statistics import (COUNTS, FEATURES, count_texts, labelled_sample, sampled_labels, text_statistics,
                                           with_features, with_label)

TRAINING_ROWS = 10_000


@dataclass(frozen=True)
class Rule:
    """Holds where every ``(feature, at_most, threshold)`` does: the feature is at most, or else above, it."""
    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        tests = [F.col(f) <= t if at_most else F.col(f) > t for f, at_most, t in self.conditions]
        return F.when(math.prod([F.lit(1)] + [t.cast("int") for t in tests]) == 1, 1.0).otherwise(0.0)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = sum((F.lit(w) * rule.column() for rule, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], above: tuple = ()) -> set[Rule]:
    """The conjunctions that lead to every node below a tree's root."""
    found = {Rule(above)} if above else set()
    if node.getClass().getSimpleName() == "InternalNode":
        feature, threshold = names[node.split().featureIndex()], node.split().threshold()
        found |= _paths(node.leftChild(), names, (*above, (feature, True, threshold)))
        found |= _paths(node.rightChild(), names, (*above, (feature, False, threshold)))
    return found


def fit_rule_ensemble(rows: DataFrame, features: list[str], trees: int = 10, depth: int = 3,
                      penalty: float = 0.003, seed: int = 11) -> RuleEnsemble:
    """Fits an ensemble on ``rows(label double, *features)``, a table small enough to train on many times.

    Without rows of both labels there is nothing to tell apart: the score is then the (smoothed) share of label 1.
    """
    rows = rows.coalesce(4).cache()
    count, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < ones < count:
        return RuleEnsemble(math.log((ones + 1) / (count - ones + 1)), {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed).fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(rows))
    rules = sorted(set().union(*(_paths(t._java_obj.rootNode(), features) for t in forest.trees)),
                   key=lambda r: r.conditions)
    names = [f"rule_{i}" for i in range(len(rules))]
    held = rows.select("label", *[r.column().alias(n) for r, n in zip(rules, names)])
    fitted = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=100).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(held))
    rows.unpersist()
    return RuleEnsemble(fitted.intercept, {r: float(w) for r, w in zip(rules, fitted.coefficients) if w})


def score_quality(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_ROWS) -> DataFrame:
    """``(id, score)`` of every row of ``docs(id, text)``: how likely its text is to have label 1.

    Learns from at most about ``bound`` rows of ``labels(id, label)``, one label for an id. Null and empty texts are
    scored by their statistics, which are all 0; repeated rows score alike; an empty table gives an empty result.
    """
    stats = pinned(text_statistics(docs))
    model = fit_rule_ensemble(labelled_sample(stats, labels, bound), list(FEATURES))
    return with_features(stats).select("id", model.score().alias("score"))


def learnable(labels: DataFrame) -> DataFrame:
    """Quality labels of the documents that may be learned from; a third of all ids is held out."""
    return labels.where("crc32(cast(doc_id as string)) % 3 != 1").select(
        F.col("doc_id").alias("id"), F.col("quality").alias("label"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its label was held out from training."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).toDF("id", "text")
    scored = score_quality(docs, learnable(read_table(spark, root, "labels", ["doc_id", "quality"])))
    return scored.select(
        F.col("id").alias("doc_id"),
        F.expr("coalesce(crc32(cast(id as string)) % 3 = 1, false)").alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with ``doc_id`` and ``text``) whose score is at least 0.5, otherwise unchanged.

    Every row is judged by its own text, whether or not it has an id or shares it with others."""
    chosen = sampled_labels(learnable(labels), TRAINING_ROWS)
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id", "left_semi")
    model = fit_rule_ensemble(with_label(text_statistics(texts), chosen), list(FEATURES))
    counted = F.pandas_udf(count_texts, ", ".join(f"{c} long" for c in COUNTS))
    row = docs.select(F.struct("*").alias("row"), counted("text").alias("counts"))
    return with_features(row.select("row", "counts.*")).where(model.score() >= 0.5).select("row.*")
