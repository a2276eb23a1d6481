"""Near-duplicates by fingerprints: texts whose SimHash differs in few bits are linked.

A bit of a text's fingerprint is what most hashes of its word sequences have there. Fingerprints with a small Hamming distance
are found by vantage-point trees: an inner node sends the fingerprints close to its vantage point one way and the others the
other way, and by the triangle inequality a search needs to follow only the ways that its ball reaches.

A narrow ball reaches few branches, so three trees look at a third of the bits each: of two fingerprints that differ in four
bits or fewer, one third differs in one bit at most. The upper levels of the trees, built from a sample, cut the table into
shards. Every fingerprint lives in one shard of each tree and visits the other shards that its ball reaches. Inside a shard a
tree over its residents finds the candidates, whose whole fingerprints are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.llm.sampling import drawn
from civicflow.operators.graph import components
from civicflow.session import pinned

WIDTH = 4              # words of a sequence
SEED = 42
MOST_BITS = 4          # that linked fingerprints differ in
PARTS = 3
SHARD_ROWS = 32_768    # residents of a shard
VISITORS = 1_000_000   # of a shard that one task compares
LEAF_ROWS = 64
SAMPLE = 50_000        # fingerprints from which the upper levels are built
CHUNK_HASHES = 65_536
CHUNK_PAIRS = 2_000_000


def text_fingerprint(text: str | None) -> int:
    """The 64 bits that are set in more than half of the hashes of all ``WIDTH``-word sequences of ``text``, as a signed number.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer words has one sequence, that of all
    its words; without words the fingerprint is 0."""
    from xxhash import xxh64_digest
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - WIDTH + 1)].tolist()
    ends = ends[min(WIDTH, len(words)) - 1:].tolist()
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK_HASHES):
        hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in zip(starts[i:i + CHUNK_HASHES], ends[i:i + CHUNK_HASHES])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts)).view(">i8")[0])


@dataclass
class VantageTree:
    """Inner nodes with a vantage point, the largest distance from it that leads to the first child, and two children: an inner
    node, or leaf ``i`` as ``-1 - i``. Node 0 is the root, unless a single leaf is all there is."""
    points: np.ndarray
    cuts: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, leaf: float) -> VantageTree:
        """Divides ``keys`` until at most ``leaf`` are together, or copies of one key."""
        points, cuts, children, leaves = [], [], [], 0
        todo = [(keys, None, 0)]
        while todo:
            some, above, side = todo.pop()
            at = None
            if len(some) > leaf:
                tried = some[:: max(1, len(some) // 8)]
                point = tried[np.argmax([np.bitwise_count(some[:4_096] ^ p).std() for p in tried])]
                held = np.cumsum(np.bincount(np.bitwise_count(some ^ point)))
                if held[0] < len(some):
                    at, cut = len(points), int(np.abs(np.where(held < len(some), held, 0) - len(some) / 2).argmin())
                    points.append(point)
                    cuts.append(cut)
                    children.append([0, 0])
                    near = np.bitwise_count(some ^ point) <= cut
                    todo += [(some[near], at, 0), (some[~near], at, 1)]
            if at is None:
                leaves += 1
            if above is not None:
                children[above][side] = -leaves if at is None else at
        return cls(np.array(points, np.uint64), np.array(cuts, np.int64), np.array(children, np.int64))

    def reached(self, keys: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf that may hold points within ``radius`` of some of ``keys``, with the places of these keys. With radius 0
        each key reaches the one leaf it belongs to."""
        todo = [(0 if len(self.points) else -1, np.arange(len(keys)))]
        while todo:
            node, some = todo.pop()
            if not len(some):
                continue
            if node < 0:
                yield -1 - node, some
                continue
            away = np.bitwise_count(keys[some] ^ self.points[node]).astype(np.int64)
            todo += [(self.children[node][0], some[away - radius <= self.cuts[node]]),
                     (self.children[node][1], some[away + radius > self.cuts[node]])]


def _part(prints: np.ndarray, part: int, parts: int) -> np.ndarray:
    """One of ``parts`` pieces of the 64 bits, nearly equal in size."""
    low, high = 64 * part // parts, 64 * (part + 1) // parts
    return (prints >> np.uint64(low)) & np.uint64((1 << high - low) - 1)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of every ``a[i]`` and ``b[i]``; ``root`` gives the smallest member of each one's group."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        np.minimum.at(root, a, b)
        while (root[root] != root).any():
            root[:] = root[root]


def close_groups(residents: np.ndarray, visitors: np.ndarray, part: int, parts: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what pairs of a resident and a visitor differing in at most ``most`` bits join, each fingerprint being
    linked at most once however many pairs there are."""
    every = np.unique(np.concatenate([residents, visitors]))
    root = np.arange(len(every))
    where, asked = np.searchsorted(every, residents), np.searchsorted(every, visitors)
    keys = _part(residents, part, parts)
    tree = VantageTree.build(keys, LEAF_ROWS)
    held = dict(tree.reached(keys, 0))
    found, pending = [], 0
    for leaf, some in tree.reached(_part(visitors, part, parts), most // parts):
        for own in np.array_split(held[leaf], -(-len(held[leaf]) // CHUNK_HASHES)):
            for start in range(0, len(some), size := max(1, CHUNK_PAIRS // len(own))):
                these = some[start:start + size]
                i, j = np.nonzero(np.bitwise_count(visitors[these, None] ^ residents[own]) <= most)
                found.append((asked[these[i]], where[own[j]]))
                pending += len(i)
                if pending > CHUNK_PAIRS:
                    unite(root, *(np.concatenate(x) for x in zip(*found)))
                    found, pending = [], 0
    if found:
        unite(root, *(np.concatenate(x) for x in zip(*found)))
    linked = root != np.arange(len(every))
    return every[linked], every[root[linked]]


def close_links(prints: DataFrame, most: int = MOST_BITS, parts: int = PARTS) -> DataFrame:
    """``(a, b)``: links between different values of ``prints(fingerprint long)`` that lead from each to all that differ from it
    in at most ``most`` bits, directly or through others that do so one by one. ``prints`` is distinct and pinned."""
    count = prints.count()
    sample = prints.where(drawn(SAMPLE / max(1, count), "fingerprint")).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    sample = np.sort(sample)
    tops = [VantageTree.build(_part(sample, p, parts), max(1, len(sample) * SHARD_ROWS / max(1, count))) for p in range(parts)]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            for part, top in enumerate(tops):
                keys, home = _part(own.view(np.uint64), part, parts), np.empty(len(own), np.int64)
                for leaf, some in top.reached(keys, 0):
                    home[some] = leaf
                for leaf, some in top.reached(keys, most // parts):
                    some = some[home[some] <= leaf]  # of two shards the later one is visited
                    yield pd.DataFrame({"part": part, "shard": leaf, "fingerprint": own[some], "resident": home[some] == leaf})

    sent = pinned(prints.select("fingerprint").mapInPandas(send, "part int, shard int, fingerprint long, resident boolean"))
    sizes = sent.groupBy("part", "shard").agg(
        F.ceil(F.count_if("resident") / (2 * SHARD_ROWS)).cast("int").alias("rows"), F.ceil(F.count("*") / VISITORS).cast("int").alias("columns"))
    dealt = sent.join(F.broadcast(sizes), ["part", "shard"])  # a few numbers for every SHARD_ROWS fingerprints
    turn = "cast(pmod(xxhash64(fingerprint), {}) as int)"
    residents = dealt.where("resident").withColumn("row", F.expr(turn.format("rows"))).withColumn(
        "column", F.explode(F.expr("sequence(0, columns - 1)")))
    visitors = dealt.where("rows > 0").withColumn("column", F.expr(turn.format("columns"))).withColumn(
        "row", F.explode(F.expr("sequence(0, rows - 1)"))).withColumn("resident", F.lit(False))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own, part = group["fingerprint"].to_numpy(np.int64).view(np.uint64), int(group["part"].iloc[0])
        lives = group["resident"].to_numpy(bool)
        a, b = close_groups(own[lives], own[~lives], part, parts, most) if lives.any() else (own[:0], own[:0])
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (residents.unionByName(visitors).groupBy("part", "shard", "row", "column")
            .applyInPandas(compare, "a long, b long"))


def fingerprint_groups(docs: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """``(id, fingerprint, component)`` for every row of ``docs(id long, text string)``: its fingerprint as a number, and the
    smallest id that links lead to, its own included. Rows link when their fingerprints differ in at most ``most`` bits.

    Null texts and those without words have the fingerprint 0 and link like any other; repeated rows link like equal texts. A row
    without an id takes its group's smallest id, null if there is none; an empty table gives an empty result.
    """
    hashed = F.pandas_udf(lambda texts: texts.map(text_fingerprint), "long")
    prints = pinned(docs.select("id", hashed("text").alias("fingerprint")))
    sets = pinned(prints.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    grouped = components(close_links(sets, most)).withColumnRenamed("node", "fingerprint")
    linked = sets.join(grouped, "fingerprint")
    lowest = linked.groupBy("component").agg(F.min("node").alias("low"))
    found = pinned(linked.join(lowest, "component").select("fingerprint", "low").unionByName(
        sets.where("copies > 1").join(grouped, "fingerprint", "left_anti").select("fingerprint", F.col("node").alias("low"))))
    return prints.join(found, "fingerprint", "left").select("id", "fingerprint", F.coalesce("low", "id").alias("component"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its near-duplicate group."""
    found = fingerprint_groups(read_table(spark, root, "documents", ["doc_id", "text"]).toDF("id", "text"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
