"""Similarity join of documents on their word shingles, and the groups of near-duplicates it forms.

Documents times shingles is a sparse 0/1 matrix; its product with its own transpose counts the shingles that
any two documents share. The product is computed in blocks, and only where it can matter:

1. Documents with equal shingle sets are one row of the matrix.
2. The matrix is cut into ranges of shingles. Each range finds the shingles that two or more rows hold; all
   others can't add to any overlap and go no further. Shingles that very many rows hold, as a sample shows, need no
   such test; their holders are spread over all tasks.
3. A row whose shared shingles are too few for its size is dropped: no partner could reach the threshold.
4. With a row's shingles ordered from rare to common, two rows that reach the threshold meet within the first
   few of each. Rows that meet, directly or through others, form a block.
5. In each block the overlaps are accumulated, pairs below the bound given by both sizes are discarded, and the
   rest is reported as links to one row of each group, so that a group of n copies yields n rows, not n squared.
   Blocks too large for one task are cut into tiles of rows similar in size. A tile is multiplied with itself and with those
   whose sizes are near enough for a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.operators.graph import components
from civicflow.session import pinned
from civicflow.llm.sampling import drawn
from civicflow.llm.texts import look_at_texts
from civicflow.llm.words import chunks, mix, shingle_sets

RANGE_SHINGLES = 4_000_000
BLOCK_ROWS = 2_000
MOST_HELD = 65_535     # holders of a shingle are counted up to here
BATCH_BYTES = 8 << 20
SAMPLED_SETS = 5_000   # sets in which very common shingles are looked for
COMMON_HOLDERS = 10    # of these sets, from which on a shingle counts as very common


def _lowered(texts: pd.Series) -> list[bytes]:
    return [t.encode().lower() if isinstance(t, str) else b"" for t in texts]


def _sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, set sizes, and a 64-bit fingerprint of each set."""
    shingles, sizes = shingle_sets(texts, width)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    ends = np.cumsum(sizes)
    return shingles, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def shingle_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``(id, n_shingles, fingerprint)`` of every row of ``docs(id, text)``; no fingerprint for an empty set."""
    def look(texts: pd.Series) -> pd.DataFrame:
        lowered = _lowered(texts)
        sets = [_sets(lowered[part], width)[1:] for part in chunks(lowered, BATCH_BYTES)]
        sizes, prints = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*sets)) if sets else (np.empty(0, np.int64),) * 2
        return pd.DataFrame({"n_shingles": sizes, "fingerprint": pd.Series(prints, dtype="Int64").where(sizes > 0)})
    return look_at_texts(docs, look, "n_shingles long, fingerprint long")


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return starts, np.append(starts[1:], len(keys)) if len(keys) else starts


def common_shingles(docs: DataFrame, sets: DataFrame, width: int) -> np.ndarray:
    """Sorted hashes of the shingles that many of a sample of ``sets(fingerprint, node)`` hold: at most a tenth of the
    sample's shingles, whatever the size of the table. Which ones are found has no influence on what is linked."""
    chosen = sets.where(drawn(SAMPLED_SETS / max(1, sets.count()), "fingerprint")).select(F.col("node").alias("id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _lowered(batch["text"])
            for part in chunks(texts, BATCH_BYTES):
                found, n = np.unique(shingle_sets(texts[part], width)[0], return_counts=True)
                yield pd.DataFrame({"shingle": found.view(np.int64), "n": n})

    held = docs.join(F.broadcast(chosen), "id").select("text").mapInPandas(run, "shingle long, n long")
    common = held.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_HOLDERS).toPandas()
    return np.sort(common["shingle"].to_numpy(np.int64).view(np.uint64))


def _by_range(docs: DataFrame, width: int, ranges: int, common: np.ndarray) -> DataFrame:
    """The matrix cut into ranges of shingles: per batch and range, the fingerprints and sizes of the sets that reach into
    it, how many shingles each has there, and those shingles (32 bits tell them apart within a range).

    As many parts again hold the ``common`` shingles, given by their place in that list and dealt by shingle and set."""
    def pieces(shingles, sizes, prints):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        part = ((shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
        low = shingles.astype(np.uint32)
        if len(common):
            at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
            often = np.flatnonzero(common[at] == shingles)
            low[often] = at[often]
            part[often] = ranges + (mix(shingles[often] ^ prints[owner[often]].view(np.uint64)) % np.uint64(ranges)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        part, owner, low = part[order], owner[order], low[order]
        for a, b in zip(*_runs(part)):
            starts, ends = _runs(owner[a:b])
            sets = owner[a:b][starts]
            yield (int(part[a]), prints[sets].tobytes(), sizes[sets].astype(np.int32).tobytes(),
                   (ends - starts).astype(np.int32).tobytes(), low[a:b].tobytes())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _lowered(batch.pop("text"))
            for part in chunks(texts, BATCH_BYTES):
                shingles, sizes, prints = _sets(texts[part], width)
                new = np.zeros(len(sizes), bool)
                new[np.unique(prints, return_index=True)[1]] = True
                rows = list(pieces(shingles[np.repeat(new, sizes)], sizes[new], prints[new]))
                yield pd.DataFrame(rows, columns=["part", "prints", "sizes", "counts", "shingles"])
    return docs.mapInPandas(run, "part int, prints binary, sizes binary, counts binary, shingles binary")


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in column])


def _shared_in_range(group: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Of one range: the shingles that two or more sets hold, how many hold each, and the sets, dealt into buckets. Parts
    from number ``buckets`` on hold common shingles, all of which stay."""
    part = min(int(group["part"].iloc[0]), buckets)
    common = part == buckets
    low, prints, sizes = _joined(group["shingles"], np.uint32), _joined(group["prints"], np.int64), _joined(group["sizes"], np.int32)
    owner = np.repeat(np.arange(len(prints), dtype=np.int32), _joined(group["counts"], np.int32))
    order = np.argsort(low)
    low, owner = low[order], owner[order]
    same = low[1:] == low[:-1]
    twice = np.append(same, False) | np.insert(same, 0, False) | common
    low, owner = low[twice], owner[twice]
    order = np.lexsort((prints[owner], low))
    low, owner = low[order], owner[order]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (prints[owner[1:]] != prints[owner[:-1]])
    low, owner = low[new], owner[new]
    starts, ends = _runs(low)
    held = np.full(len(low), MOST_HELD) if common else np.repeat(ends - starts, ends - starts)
    low, owner, held = low[held > 1], owner[held > 1], np.minimum(held[held > 1], MOST_HELD).astype(np.uint16)
    bucket = (prints[owner].view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((prints[owner], bucket))
    low, owner, held, bucket = low[order], owner[order], held[order], bucket[order]
    rows = []
    for a, b in zip(*_runs(bucket)):
        starts, ends = _runs(prints[owner[a:b]])
        sets = owner[a:b][starts]
        rows.append((int(bucket[a]), part, prints[sets].tobytes(), sizes[sets].tobytes(),
                     (ends - starts).astype(np.int32).tobytes(), low[a:b].tobytes(), held[a:b].tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "part", "prints", "sizes", "counts", "shingles", "held"])


def _possible(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Of one bucket of sets: those with enough shared shingles for a partner, and the rarest of these shingles, within
    which any partner must be met."""
    counts = _joined(group["counts"], np.int32)
    prints, sizes = (np.repeat(_joined(group[c], kind), counts) for c, kind in (("prints", np.int64), ("sizes", np.int32)))
    high = np.repeat(group["part"].to_numpy(np.int64), [len(x) // 4 for x in group["shingles"]]) << 32
    shingles, held = high | _joined(group["shingles"], np.uint32).astype(np.int64), _joined(group["held"], np.uint16)
    order = np.argsort(prints, kind="stable")
    prints, sizes, shingles, held = prints[order], sizes[order], shingles[order], held[order]
    rows = []
    for a, b in zip(*_runs(prints)):
        spare = (b - a) + (-percent * int(sizes[a])) // 100
        if spare >= 0:
            own = shingles[a:b]
            rows.append((prints[a], sizes[a], np.sort(own).tobytes(), own[np.lexsort((own, held[a:b]))[: spare + 1]]))
    return pd.DataFrame(rows, columns=["fingerprint", "n_shingles", "shingles", "first"])


def in_tiles(rows: DataFrame, percent: int) -> DataFrame:
    """``(node, block, own, a, b)``: where each of ``rows(node, n_shingles, component)`` is multiplied. Tiles ``a`` and ``b`` of a block meet
    in one task; ``own`` is the row's tile.

    Components that fit into one task share blocks of one tile. Others are cut by set size: linked sets differ by less than one
    class in size, so only tiles of the same or the next class meet."""
    buckets = max(1, rows.count() // BLOCK_ROWS)
    grade = F.floor(F.log("n_shingles") / math.log(1.005 * 100 / percent)).alias("grade")
    rows = rows.select("node", "component", grade)
    sizes = rows.groupBy("component").agg((F.count("*") > BLOCK_ROWS).alias("cut"))
    rows = rows.join(sizes, "component")
    whole = rows.where("not cut").select("node", F.expr(f"pmod(xxhash64(component), {buckets})").alias("block"),
                                         *[F.expr("struct(-1L as grade, -1L as part)").alias(c) for c in ("own", "a", "b")])
    parts = rows.where("cut").groupBy("component", "grade").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    meets = parts.select("component", F.col("grade").alias("other"), F.col("parts").alias("others"),
                         F.explode(F.expr("array(grade - 1, grade, grade + 1)")).alias("grade"))
    cut = (rows.where("cut").join(parts, ["component", "grade"]).withColumn("own", F.expr("struct(grade, pmod(xxhash64(node), parts) as part)"))
           .join(meets, ["component", "grade"]).withColumn("part", F.explode(F.expr("sequence(0L, others - 1)")))
           .withColumn("met", F.expr("struct(other as grade, part)")))
    return whole.unionByName(cut.select("node", F.col("component").alias("block"), "own", F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b")))


def _block_links(nodes: np.ndarray, sizes: np.ndarray, rows: list[np.ndarray], percent: int, side: np.ndarray) -> np.ndarray:
    """Multiplies one block with its transpose, or its rows on one ``side`` with those on the other if there are two; returns for
    each row the smallest node of its group."""
    order = np.argsort(nodes)
    nodes, sizes, rows, side = nodes[order], sizes[order], [rows[i] for i in order], side[order]
    across = side.any() and not side.all()
    lengths = np.array([len(r) for r in rows])
    _, column = np.unique(np.concatenate(rows), return_inverse=True)
    holder = np.repeat(np.arange(len(rows)), lengths)
    there = ~side[holder] if across else np.ones(len(holder), bool)
    holder = holder[there][np.argsort(column[there], kind="stable")]
    column_size = np.bincount(column[there], minlength=column.max() + 1)
    column_start = np.cumsum(column_size) - column_size
    group = np.arange(len(rows))
    for i, mine in enumerate(np.split(column, np.cumsum(lengths)[:-1])):
        if across and not side[i]:
            continue
        size = column_size[mine]
        at = np.repeat(column_start[mine] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        overlap = np.bincount(holder[at], minlength=len(rows))
        linked = np.flatnonzero(100 * overlap >= percent * (sizes[i] + sizes - overlap))
        met = np.unique(group[np.append(linked, i)])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return np.stack([nodes, nodes[group]], 1)


def near_duplicate_groups(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """``(id, n_shingles, component)`` for every row of ``docs(id long, text string)``.

    ``component`` is the smallest id that links lead to. Two rows link when the shingles in common are at least
    ``percent`` of those in either. Words are compared without regard to the case of A-Z. Null texts and texts
    without words have no shingles and link with nothing, not even each other; repeated rows link like any equal
    texts; an empty table gives an empty result. A row whose id is null takes its group's smallest id.
    """
    spark = docs.sparkSession
    prints = pinned(shingle_fingerprints(docs, width))
    sets = prints.where("fingerprint is not null").groupBy("fingerprint").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"))
    total = prints.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism, -(-total // RANGE_SHINGLES))
    common = common_shingles(docs, sets.where("node is not null"), width)
    shared = _by_range(docs, width, ranges, common).groupBy("part").applyInPandas(
        lambda group: _shared_in_range(group, ranges),
        "bucket int, part int, prints binary, sizes binary, counts binary, shingles binary, held binary")
    possible = shared.groupBy("bucket").applyInPandas(
        lambda group: _possible(group, percent), "fingerprint long, n_shingles long, shingles binary, first array<long>")
    matrix = pinned(possible.join(sets.where("node is not null").select("fingerprint", "node"), "fingerprint"))

    met = matrix.select("node", F.explode("first").alias("shingle"))
    lowest = met.groupBy("shingle").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    blocks = pinned(components(met.join(lowest, "shingle").where("node > low").select("node", "low").distinct()))
    tiled = in_tiles(pinned(blocks.join(matrix.select("node", "n_shingles"), "node")), percent)

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        links = _block_links(group["node"].to_numpy(), group["n_shingles"].to_numpy(),
                             [np.frombuffer(x, np.int64) for x in group["shingles"]], percent, group["first"].to_numpy(bool))
        return pd.DataFrame(links[links[:, 0] != links[:, 1]], columns=["node", "low"])

    links = (tiled.withColumn("first", F.expr("own = a and a != b")).drop("own").join(matrix.select("node", "n_shingles", "shingles"), "node")
             .groupBy("block", "a", "b")
             .applyInPandas(multiply, "node long, low long"))
    grouped = components(links).withColumnRenamed("component", "low")
    found = (sets.join(grouped, "node", "left").where("copies > 1 or low is not null")
             .select("fingerprint", F.coalesce("low", "node").alias("component")))
    return (prints.join(found, "fingerprint", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest document id of its near-duplicate group."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).toDF("id", "text")
    return near_duplicate_groups(docs).toDF("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with ``doc_id`` and ``text``) less all but one document of each group of near-duplicates: the
    one with the smallest id stays.

    Rows that share an id are versions of one document. It goes if every version is a near-duplicate of a smaller id, and
    of versions with equal texts one stays. Rows without an id stay, as do documents without words.
    """
    groups = near_duplicate_groups(docs.select(F.col("doc_id").alias("id"), "text"))
    special = pinned(groups.where("id is not null").groupBy(F.col("id").alias("doc_id"))
                     .agg(F.min(F.col("id") > F.col("component")).alias("copy"), F.count("*").alias("versions"))
                     .where("copy or versions > 1"))
    several = special.where("not copy").select("doc_id")
    return docs.join(special.select("doc_id"), "doc_id", "left_anti").unionByName(
        docs.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
