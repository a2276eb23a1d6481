"""Compressing vectors to short codes: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are refined by k-means over metric trees, which settle most vectors without a look at each. A tree holds the
parts of one block of vectors as nested balls and is built middle-out: about as many anchors as the square root of the rows
share out the rows, neighbouring anchors are merged upwards to one root, and large anchors are divided downwards in the same
way. Every ball keeps the sum and number of its rows. A round starts at the root with all entries as candidates. A ball
passes on to its children only the candidates that can be nearest to a point inside; once one is left, it owns the ball,
and the ball's sum and number are added to it as a whole.

Trees are built once, in blocks of bounded size, and kept for all rounds. A round sends the codebooks to the blocks and
gets back one sum for each entry.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.llm.blocks import packed, unpacked
from civicflow.llm.vectors import complete, whole_matrix, widest
from civicflow.session import pinned

SCALE = 4_096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK_ROWS = 4_096
LEAF_ROWS = 48
ROUNDING = 1e-9  # relative error allowed for in comparisons of distances to the centres of balls


def _gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``a`` (or of its only row) to those of ``b``."""
    return ((a - b) ** 2).sum(-1)


def share_out(points: np.ndarray, most: int) -> np.ndarray:
    """The number of the anchor that owns each point, for up to ``most`` anchors.

    The point farthest from its anchor becomes the next one. It takes the points that are nearer to it; those nearer to
    their anchor than half the distance between the two anchors need no look."""
    away, owner, anchors = np.sqrt(_gaps(points, points[0])), np.zeros(len(points), np.int64), [0]
    while len(anchors) < most and away.max() > 0:
        new = int(away.argmax())
        half = np.sqrt(_gaps(points[anchors], points[new])) / 2
        near = np.flatnonzero(away >= half[owner] * (1 - ROUNDING))
        gap = np.sqrt(_gaps(points[near], points[new]))
        nearer = gap < away[near]
        away[near[nearer]], owner[near[nearer]] = gap[nearer], len(anchors)
        anchors.append(new)
    return owner


@dataclass
class BallTree:
    """Nested balls over ``points``. ``order`` lists the points so that each ball holds a run of them, ``starts`` to ``ends``;
    ``children`` of a leaf are -1. The root is the last ball."""
    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    children: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf: int = LEAF_ROWS) -> BallTree:
        balls: list[tuple] = []  # rows, children, centre, radius

        def ball(rows: np.ndarray, children: tuple[int, int]) -> int:
            centre = points[rows].mean(0)
            balls.append((rows, children, centre, np.sqrt(_gaps(points[rows], centre).max())))
            return len(balls) - 1

        def divide(rows: np.ndarray) -> int:
            owner = share_out(points[rows], int(len(rows) ** 0.5)) if len(rows) > leaf else np.zeros(len(rows), int)
            if not owner.any():
                return ball(rows, (-1, -1))
            tops = [divide(rows[owner == i]) for i in np.unique(owner)]
            return join(tops)

        def join(tops: list[int]) -> int:
            """Merges, again and again, the two balls that fit into the smallest one."""
            centres, radii = np.array([balls[t][2] for t in tops]), np.array([balls[t][3] for t in tops])
            size = np.sqrt(_gaps(centres[:, None], centres[None])) + radii[:, None] + radii[None]
            np.fill_diagonal(size, np.inf)
            for _ in range(len(tops) - 1):
                a, b = np.unravel_index(size.argmin(), size.shape)
                tops[a] = ball(np.concatenate([balls[tops[a]][0], balls[tops[b]][0]]), (tops[a], tops[b]))
                centres[a], radii[a] = balls[tops[a]][2:]
                radii[b] = np.inf
                size[a] = size[:, a] = np.sqrt(_gaps(centres, centres[a])) + radii + radii[a]
                size[a, a] = size[b] = size[:, b] = np.inf
                top = tops[a]
            return top

        divide(np.arange(len(points)))
        children = np.array([b[1] for b in balls])
        starts = np.zeros(len(balls), np.int64)
        sizes = np.array([len(b[0]) for b in balls])
        for i in range(len(balls) - 1, -1, -1):
            left, right = children[i]
            if left >= 0:
                starts[left], starts[right] = starts[i], starts[i] + sizes[left]
        return cls(points, balls[-1][0], starts, starts + sizes, children, np.array([b[2] for b in balls]),
                   np.array([b[3] for b in balls]), np.array([points[b[0]].sum(0) for b in balls]))

    def settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls wholly owned by one entry with that entry, and all other points with their nearest entry; of equally near
        entries the first counts."""
        first = np.array([not (entries[:i] == e).all(1).any() for i, e in enumerate(entries)])
        apart = np.sqrt(_gaps(entries[:, None], entries[None]))
        at, listed = np.array([len(self.starts) - 1]), first[None]
        owned, leaves = [], []
        while len(at):
            away = np.where(listed, _gaps(self.centres[at, None], entries[None]), np.inf)
            best = away.argmin(1)
            least = away.min(1, keepdims=True)
            reach = 2 * self.radii[at, None] * apart[best] + ROUNDING * (1 + np.where(listed, away, 0) + least)
            listed = listed & (away - least <= reach)
            alone, end = listed.sum(1) == 1, self.children[at, 0] < 0
            owned.append((at[alone], best[alone]))
            leaves.append((at[~alone & end], listed[~alone & end]))
            inner = ~alone & ~end
            at, listed = self.children[at[inner]].ravel(), np.repeat(listed[inner], 2, axis=0)
        balls, owners = (np.concatenate(x) for x in zip(*owned))
        ends, listed = (np.concatenate(x) for x in zip(*leaves))
        rows = self.rows(ends)
        listed = np.repeat(listed, self.ends[ends] - self.starts[ends], axis=0)
        away = np.full(listed.shape, np.iinfo(np.int64).max)
        point, entry = np.nonzero(listed)
        away[point, entry] = _gaps(self.points[rows[point]], entries[entry])
        return balls, owners, rows, away.argmin(1)

    def rows(self, balls: np.ndarray) -> np.ndarray:
        """The points of some balls, one ball after the other."""
        return np.concatenate([np.empty(0, np.int64), *[self.order[self.starts[b]:self.ends[b]] for b in balls]]).astype(np.int64)

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For every entry the sum of the points nearest to it, and in the last column their number."""
        balls, owners, rows, nearest = self.settle(entries)
        out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        np.add.at(out[:, :-1], owners, self.sums[balls])
        np.add.at(out[:, -1], owners, self.ends[balls] - self.starts[balls])
        np.add.at(out[:, :-1], nearest, self.points[rows])
        np.add.at(out[:, -1], nearest, 1)
        return out

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of every point."""
        balls, owners, rows, nearest = self.settle(entries)
        out = np.empty(len(self.points), np.int64)
        out[rows] = nearest
        out[self.rows(balls)] = np.repeat(owners, self.ends[balls] - self.starts[balls])
        return out


def _cut(matrix: np.ndarray, parts: int) -> np.ndarray:
    """``(part, row, place)``: equal consecutive parts of every row."""
    return matrix.reshape(len(matrix), parts, matrix.shape[1] // parts).transpose(1, 0, 2)


def _blocks(rows: DataFrame, vector: str, scale: int, parts: int, width: int) -> DataFrame:
    """Rows packed into blocks: their other columns as they are, and a tree for every part of their vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                some = batch.slice(start, BLOCK_ROWS)
                trees = [BallTree.build(p) for p in _cut(whole_matrix(some.column(vector), scale, width), parts)]
                yield pa.RecordBatch.from_pydict({"others": [packed(some.drop_columns([vector]))], "trees": [pickle.dumps(trees)]})
    return rows.mapInArrow(run, "others binary, trees binary")


def compress_vectors(rows: DataFrame, vector: str, order: str, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` and ``error`` in place of the column ``vector``, and the codebooks by part, entry and place.

    Components become ``floor(scale * x)``, vectors are cut into ``parts`` equal parts, the last filled up with zeros where
    needed. Codebooks start from the ``entries`` rows that come first by the column ``order`` (all, if fewer) and are refined
    in ``rounds`` rounds; an entry that no part is nearest to stays. ``code`` has two hexadecimal digits for each part,
    ``error`` is the squared distance of the vector to its code. Rows without a complete vector are left out; repeated rows
    each count; columns named ``code`` or ``error`` are replaced; an empty table gives an empty result and no codebooks.
    """
    kept = rows.where(complete(vector)).drop("code", "error")
    width = -(-widest(kept, vector) // parts) * parts or parts
    first = kept.select(order, vector).orderBy(order, vector).limit(entries).toArrow()
    books = _cut(whole_matrix(first.column(vector).combine_chunks(), scale, width), parts).copy()
    blocks = pinned(_blocks(kept, vector, scale, parts, width))

    for _ in range(rounds if books.size else 0):
        def add_up(batches: Iterator[pd.DataFrame], books: np.ndarray = books) -> Iterator[pd.DataFrame]:
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for trees in batch["trees"]:
                    total += np.stack([tree.totals(book) for tree, book in zip(pickle.loads(trees), books)])
            yield pd.DataFrame({"slot": np.arange(total.size), "total": total.ravel()})

        sums = blocks.select("trees").mapInPandas(add_up, "slot int, total long").groupBy("slot").agg(F.sum("total").alias("total"))
        total = sums.toPandas().sort_values("slot")["total"].to_numpy().reshape(*books.shape[:2], -1)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for others, trees in zip(batch.column("others"), batch.column("trees")):
                code, error = [], 0
                for tree, book in zip(pickle.loads(trees.as_py()), books):
                    code.append(tree.nearest(book))
                    error = error + _gaps(tree.points, book[code[-1]])
                text = np.stack(code, 1).astype(np.uint8).tobytes().hex()
                some = unpacked(others.as_py()).to_batches()[0]
                size = 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array([text[i:i + size] for i in range(0, len(text), size)]), pa.array(error, pa.int64())],
                    names=[*some.schema.names, "code", "error"])

    schema = kept.drop(vector).schema.add("code", "string").add("error", "long")
    return blocks.mapInArrow(encode, schema), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings of its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, root, "embeddings", ["vec_id", "label", "embedding"]), "embedding", "vec_id")
    coded = pinned(coded)
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
