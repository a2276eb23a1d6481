"""Hard negatives for contrastive training: rows of another label that are close to an anchor, but not too close.

How close is too close depends on the anchor's own positives: a negative's inner product with the anchor must lie in a window
given by that of a positive. Candidates are kept in cover trees. Every vector gets one more component that brings all of a
block to the same length, so that a large inner product means a small distance, and the covering radius of a node bounds the
inner products of all below it. A search always opens the nodes that promise most. It never opens a node that lies outside
of all windows or can't improve on what is found, and the vectors it reaches are scored exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.llm.blocks import block_pairs, in_blocks, unpacked
from civicflow.llm.vectors import complete, whole_matrix, widest
from civicflow.session import pinned

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
LEAST, MOST = 30, 90   # percent of a positive's score that a negative may have
BLOCK_ROWS = 2_048
ANCHOR_ROWS = 256
STEP = 1.3             # covering radius of a level, relative to the next
OPENED = 64            # nodes opened at a time
ROUNDING = 1e-9        # relative error allowed for in bounds


@dataclass
class CoverTree:
    """Levels of ever closer centres over the rows of a block, each row being a centre from some level on.

    A node is a centre at a level where other rows join it, those from ``starts[i]`` to ``ends[i]``. ``radii[i]`` covers all below
    the node, which is followed by the centre's node at the next such level if ``more[i]``. ``entrance`` gives the first node of
    each row, -1 without any. Row 0 is the root. ``length`` is the squared length that all rows are brought to.
    """
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    length: float
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    more: np.ndarray
    entrance: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = (vectors**2).sum(1)
        added = np.sqrt(squares.max() - squares)

        def gaps(a: int | np.ndarray, b: int | np.ndarray, products: np.ndarray) -> np.ndarray:
            return np.sqrt(squares[a] + squares[b] - 2 * products + (added[a] - added[b]) ** 2)

        every = np.arange(len(ids))
        level, parent = np.zeros(len(ids), np.int64), np.full(len(ids), -1)
        away, nearest = gaps(every, 0, vectors @ vectors[0]), np.zeros(len(ids), np.int64)
        above, limit, depth = nearest.copy(), away.max(), 1
        while away.max() > 0:  # the farthest row becomes a centre
            new = int(away.argmax())
            if away[new] <= limit / STEP:
                above, depth = nearest.copy(), depth + 1
                limit = away[new]
            level[new], parent[new] = depth, above[new]
            gap = gaps(every, new, vectors @ vectors[new])
            closer = gap < away
            away[closer], nearest[closer] = gap[closer], new
        copies = (level == 0) & (every != 0)
        level[copies], parent[copies] = depth + 1, nearest[copies]

        kids = np.lexsort((level, parent))[1:]
        owner, at = parent[kids], level[kids]
        starts = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (at[1:] != at[:-1])])) if len(kids) else kids
        node = np.zeros(len(ids), np.int64)  # the node that each row joins
        node[kids] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(kids))))
        centres, radii = owner[starts], np.zeros(len(starts))
        below, via = kids, kids
        while len(below):
            up = parent[via]
            np.maximum.at(radii, node[via], gaps(below, up, np.einsum("ij,ij->i", vectors[below], vectors[up])))
            below, via = below[parent[up] >= 0], up[parent[up] >= 0]
        more = np.append(centres[1:] == centres[:-1], False)[:len(starts)]
        for i in np.flatnonzero(more)[::-1]:
            radii[i] = max(radii[i], radii[i + 1])
        entrance = np.full(len(ids), -1)
        entrance[centres[::-1]] = np.arange(len(starts))[::-1]
        order = np.append(0, kids)
        return cls(ids[order], labels[order], vectors[order], float(squares.max()), starts + 1,
                   np.append(starts[1:], len(kids))[:len(starts)] + 1, radii, more, entrance[order])

    def best(self, anchor: np.ndarray, wanted: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``lows`` to ``highs`` the rows among ``wanted`` with the ``k`` largest inner products with
        ``anchor`` inside it, and these products; ties go to smaller ids."""
        square = (anchor**2).sum()
        rows, scores = np.array([0]), self.vectors[:1] @ anchor
        floors = lows.astype(float)
        nodes, centre = self.entrance[rows], scores
        nodes, centre = nodes[nodes >= 0], centre[nodes >= 0]
        while len(nodes):
            gap = np.sqrt(np.maximum(square + self.length - 2 * centre, 0))
            slack = ROUNDING * (square + self.length)
            up = (square + self.length - np.maximum(gap - self.radii[nodes], 0) ** 2) / 2 + slack
            down = (square + self.length - (gap + self.radii[nodes]) ** 2) / 2 - slack
            useful = ((up[:, None] >= floors) & (down[:, None] <= highs)).any(1)
            nodes, centre, up = nodes[useful], centre[useful], up[useful]
            if not len(nodes):
                break
            first = np.argsort(-up)[:OPENED]
            opened, rest = nodes[first], np.ones(len(nodes), bool)
            rest[first] = False
            again = self.more[opened]
            runs = list(zip(self.starts[opened], self.ends[opened]))
            new, found = (np.concatenate(x) for x in zip(*((np.arange(a, b), self.vectors[a:b] @ anchor) for a, b in runs)))
            rows, scores = np.append(rows, new), np.append(scores, found)
            inner = self.entrance[new] >= 0
            nodes, centre = (np.concatenate(x) for x in (
                (nodes[rest], opened[again] + 1, self.entrance[new[inner]]), (centre[rest], centre[first][again], found[inner])))
            mine = scores[wanted[rows]]
            for i, high in enumerate(highs):
                inside = mine[(mine >= floors[i]) & (mine <= high)]
                if len(inside) >= k:
                    floors[i] = np.partition(inside, -k)[-k]
        keep = wanted[rows]
        rows, scores = rows[keep], scores[keep]
        out = []
        for low, high in zip(floors, highs):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))][:k]
            out.append((rows[inside], scores[inside]))
        return out


def _trees(rows: DataFrame, scale: int, width: int) -> DataFrame:
    """Cover trees over ``rows(id, label, vector)``, one for each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                some = batch.slice(start, BLOCK_ROWS)
                tree = CoverTree.build(some.column("id").to_numpy(), some.column("label").to_numpy(zero_copy_only=False),
                                       whole_matrix(some.column("vector"), scale, width).astype(float))
                yield pa.RecordBatch.from_pydict({"tree": [pickle.dumps(tree)]})
    return rows.mapInArrow(run, "tree binary")


def hard_negatives(rows: DataFrame, anchors: DataFrame, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows of ``anchors``, both tables
    being ``(id long, label, vector)``.

    Components become ``floor(scale * x)``; a score is the inner product with the anchor; higher scores come first, ties go to
    smaller ids. An anchor's positives are its first ``positives`` rows with the same label and another id. For each of them the
    first ``negatives`` rows of other labels follow whose score is from 30 to 90 percent of the positive's.

    Rows without an id, a label or a complete vector take no part; shorter vectors are filled up with zeros. Rows that repeat
    an id each count, and a repeated anchor gets its rows as often. An anchor without positives or rows in their windows has no
    result, nor has an empty table.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & complete("vector")
    rows, anchors = rows.where(usable), anchors.where(usable)
    width = max(widest(rows, "vector"), widest(anchors, "vector"), 1)
    trees = pinned(_trees(rows.select("id", "label", "vector"), scale, width))
    asked = pinned(anchors.select(F.monotonically_increasing_id().alias("anchor"), "id", "label", "vector"))
    blocks, share = trees.count(), asked.count() / max(1, rows.count())

    def search(asked: DataFrame, look, schema: str) -> DataFrame:
        """Applies ``look(tree, anchor's row, its vector)``, which gives rows of ``schema``, to every anchor and block."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for packed_tree, packed_anchors in zip(batch["tree"], batch["anchors"]):
                    tree, some = pickle.loads(packed_tree), unpacked(packed_anchors)
                    vectors = whole_matrix(some.column("vector").combine_chunks(), scale, width).astype(float)
                    found = [x for row, v in zip(some.drop_columns(["vector"]).to_pylist(), vectors) for x in look(tree, row, v)]
                    yield pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])
        pairs = block_pairs(trees, in_blocks(asked, ANCHOR_ROWS, "anchors"), blocks, share)
        return pairs.mapInPandas(run, schema)

    def same_label(tree: CoverTree, row: dict, vector: np.ndarray) -> Iterator[tuple]:
        wanted = (tree.labels == row["label"]) & (tree.ids != row["id"])
        (at, scores), = tree.best(vector, wanted, np.array([-np.inf]), np.array([np.inf]), positives)
        return ((row["anchor"], i, s) for i, s in zip(tree.ids[at].tolist(), scores.astype(int).tolist()))

    def other_labels(tree: CoverTree, row: dict, vector: np.ndarray) -> Iterator[tuple]:
        scores = np.array([p["score"] for p in row["positives"]])
        best = tree.best(vector, tree.labels != row["label"], -(-LEAST * scores // 100), MOST * scores // 100, negatives)
        return ((row["anchor"], p["place"], row["id"], p["id"], p["score"], i, s) for p, (at, found) in zip(row["positives"], best)
                for i, s in zip(tree.ids[at].tolist(), found.astype(int).tolist()))

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = (search(asked, same_label, "anchor long, id long, score long").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= positives).groupBy("anchor")
            .agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("positives")))
    found = search(pinned(asked.join(near, "anchor")), other_labels, "anchor long, place int, anchor_id long, positive_id long, "
                   "positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. The labels of every seventh are moved on by one first."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "label", "embedding"]).select(
        F.col("vec_id").alias("id"), F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)").alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(rows, rows.where("id % 100 = 0"))
