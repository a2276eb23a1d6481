"""Joining names that were typed with mistakes to a list of known ones.

Two texts that a few single-character edits turn into each other become equal once a few characters are deleted from each.
So every text is indexed under itself and all its forms with characters deleted, an equi-join on these forms finds the
candidates, and the edit distance decides. No text is compared with the whole list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators import geometry_sql as G


def deletions(text: str, most: int) -> Column:
    """The text and every different form of it with up to ``most`` characters deleted."""
    forms = f"array(`{text}`)"
    for _ in range(most):
        t, i = G._v("t"), G._v("i")
        shorter = f"transform(sequence(1, length({t})), {i} -> concat(left({t}, {i} - 1), substr({t}, {i} + 1)))"
        forms = f"array_distinct(concat({forms}, flatten(transform({forms}, {t} -> if(length({t}) = 0, array({t}), {shorter})))))"
    return F.expr(forms)


def within_edits(typed: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """``(name, match, form, edits)``: every ``name`` of ``typed`` with each row of ``known(match, form)`` whose ``form`` takes at most
    ``most`` single-character insertions, deletions or replacements; nulls match nothing.

    Names longer than any form by more than that can't match and are not indexed."""
    forms = known.where("form is not null").distinct()
    longest = forms.agg(F.max(F.length("form"))).first()[0] or 0
    names = typed.select("name").where(F.length("name") <= longest + most).distinct()
    pairs = (names.withColumn("_key", F.explode(deletions("name", most)))
             .join(forms.withColumn("_key", F.explode(deletions("form", most))), "_key").drop("_key").distinct())
    return pairs.withColumn("edits", F.levenshtein("name", "form")).where(F.col("edits") <= most)


def closest_names(typed: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """``(name, match, edits)``: for every ``name`` of ``typed`` the one ``match`` of ``known(match, form)`` that the fewest edits lead
    to, at most ``most``. Names without any, or for which several are equally close, are left out.

    ``match`` may have several forms. Names spelt right are settled by equality, so only the others are indexed."""
    names = typed.select("name").where("name is not null").distinct()
    right = names.join(known.select("match", F.col("form").alias("name")).distinct(), "name").withColumn("edits", F.lit(0))
    near = within_edits(names.join(right, "name", "left_anti"), known, most).select("name", "match", "edits")
    fewest = (right.unionByName(near).groupBy("name", "match").agg(F.min("edits").alias("edits"))
              .groupBy("name").agg(F.sort_array(F.collect_list(F.struct("edits", "match"))).alias("found")))
    return fewest.where("size(found) = 1 or get(found, 1).edits > found[0].edits").select(
        "name", F.expr("found[0].match").alias("match"), F.expr("found[0].edits").alias("edits"))
