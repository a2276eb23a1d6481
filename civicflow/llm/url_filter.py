"""Blocking unwanted web addresses by rules, and where no rule speaks, by what host and path look like.

A logistic regression on hashed character sequences of host and path is trained from a small table of labelled
addresses. Everything runs as Spark's own expressions and feature transformers.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table

#: Verdicts for hosts with their subdomains, below a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
GRAM = 3
BUCKETS = 1 << 14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null. Each is a host with a path; it fits the host and its
    subdomains where the path starts with the rule's."""
    case = F
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, below = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith(f".{name}")) & F.col("path").startswith(slash + below)
        case = case.when(fits, rule)
    return case.otherwise(None) if rules else F.lit(None).cast("string")


def _grams(column: str) -> Column:
    """All character sequences of a host or path, marked with where they are from; digits count as alike."""
    return F.expr(f"""transform(sequence(1, greatest(1, char_length({column}) - {GRAM - 3})),
                      i -> concat('{column}:', substring(concat('^', regexp_replace({column}, '[0-9]+', '0'), '$'), i, {GRAM})))""")


def _features(urls: DataFrame) -> DataFrame:
    return (urls.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
            .withColumn("grams", F.array_distinct(F.concat(_grams("host"), _grams("path")))))


def fit_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Learns from ``labelled(url, label)``, where label 1 marks addresses to block; a table of up to some thousand rows."""
    rows = _features(labelled.withColumn("label", F.col("label").cast("double"))).coalesce(1)
    return Pipeline(stages=[HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
                            LogisticRegression(regParam=0.1, maxIter=50)]).fit(rows)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``(url, label, name)``: the labelled addresses that come with this module, two for each site name."""
    return spark.sql(Path(__file__).with_name("url_labels.sql").read_text())


def judge_urls(urls: DataFrame, model: PipelineModel, rules: dict[str, str] = RULES) -> DataFrame:
    """``(id, host, path, rule, score, verdict)`` of every row of ``urls(id, url)``.

    ``score`` is the model's probability that the address is unwanted; ``verdict`` is that of the rule, or without one
    ``block`` from a score of 0.5 on. A null url or one without ``://`` has an empty host and path, and no rule.
    """
    scored = model.transform(_features(urls)).withColumn("score", vector_to_array("probability")[1])
    ruled = scored.withColumn("rule", matching_rule(list(rules)))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return ruled.select("id", "host", "path", "rule", "score",
                        (F.coalesce(verdicts[F.col("rule")], learned) if rules else learned).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address of every web page is blocked or allowed, and by which rule."""
    pages = read_table(spark, root, "pages", ["page_id", "url"]).withColumnRenamed("page_id", "id")
    return judge_urls(pages, fit_url_classifier(labelled_urls(spark))).select(
        F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")
