"""Nearest neighbours by cosine through one-bit codes.

Vectors are scaled to unit length, padded with zeros and turned by a random rotation; the signs of the result are packed
into a code, and one number keeps how well the code matches its vector. Codes give an unbiased estimate of the inner
product with a query, with a bound on the error. Only vectors whose upper bound reaches the best lower bounds of the query
are compared exactly.

Vectors and queries travel in blocks, and a task works on one pair of them at a time, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.llm.blocks import block_pairs
from civicflow.session import pinned

NEIGHBOURS = 5
CODE_BITS = 512        # at least; more bits make narrower bounds
CONFIDENCE = 3.0       # width of the error bound, in standard deviations
BLOCK_ROWS = 4_096
QUERY_ROWS = 512
SEED = 20_240_521

BLOCK = "dims int, rows binary, ids binary, vectors binary, codes binary, fits binary"


def rotation(dims: int) -> np.ndarray:
    """The first ``dims`` rows of a random rotation: applying it pads a vector with zeros and turns it."""
    bits = max(CODE_BITS, -(-dims // 64) * 64)
    turn, _ = np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, bits)))
    return turn[:dims].astype(np.float32)


def encode(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of rotated unit vectors, and the inner product of each vector with its code."""
    turned = units.astype(np.float32) @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(turn.shape[1])


def estimate(codes: np.ndarray, fits: np.ndarray, queries: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of unit queries (rows) with coded vectors (columns), and the error bound of each column."""
    bits = turn.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32)
    turned = queries.astype(np.float32) @ turn
    products = (2 * (turned @ signs.T) - turned.sum(1, keepdims=True)) / np.sqrt(bits) / fits
    return products, CONFIDENCE * np.sqrt((1 - np.minimum(fits, 1) ** 2) / fits**2 / (bits - 1))


def _usable(vectors: pd.Series) -> np.ndarray:
    return np.array([v is not None and len(v) > 0 and bool(np.isfinite(a := np.asarray(v, float)).all() and a.any())
                     for v in vectors], bool)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Packs ``rows(id, vector)`` into blocks of vectors with as many dimensions, at most ``size`` in each. Vectors are brought
    to a size near 1 by powers of two, which changes no cosine."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            batch = batch[_usable(batch["vector"])]
            for dims, same in batch.groupby(batch["vector"].map(len)):
                turn = turns.setdefault(dims, rotation(dims))
                for start in range(0, len(same), size):
                    part = same.iloc[start:start + size]
                    vectors = np.stack(part["vector"].to_list()).astype(np.float64)
                    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
                    codes, fits = encode(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), turn)
                    ids = part["id"].to_numpy(np.int64)
                    numbers = part["row"].to_numpy(np.int64)
                    yield pd.DataFrame([(dims, *(x.tobytes() for x in (numbers, ids, vectors, codes, fits.astype(np.float32))))],
                                       columns=["dims", "rows", "ids", "vectors", "codes", "fits"])
    numbered = rows.where("id is not null").select("id", "vector", F.monotonically_increasing_id().alias("row"))
    return pinned(numbered.mapInPandas(run, BLOCK))


def _cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision, each computed alike wherever its vector stands."""
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum()))


def _nearest_in_block(row, k: int, turn: np.ndarray) -> pd.DataFrame:
    """The ``k`` nearest vectors of one block for each query of another."""
    def matrix(data: bytes, kind) -> np.ndarray:
        return np.frombuffer(data, kind)
    ids, query_ids, query_rows = (matrix(x, np.int64) for x in (row.ids, row.query_ids, row.query_rows))
    vectors, queries = (matrix(x, np.float64).reshape(-1, row.dims) for x in (row.vectors, row.queries))
    codes = matrix(row.codes, np.uint8).reshape(len(ids), -1)
    guess, error = estimate(codes, matrix(row.fits, np.float32), queries / np.linalg.norm(queries, axis=1, keepdims=True), turn)
    found = []
    for query_row, query_id, query, near in zip(query_rows, query_ids, queries, guess):
        others = ids != query_id
        low = np.where(others, near - error, -np.inf)
        floor = np.partition(low, -k)[-k] if k < len(low) else -np.inf
        at = np.flatnonzero(others & (near + error >= floor))
        scores = _cosines(query, vectors[at])
        best = np.lexsort((ids[at], -scores))[:k]
        found.append(pd.DataFrame({"query_row": query_row, "query_id": query_id, "vec_id": ids[at][best], "score": scores[best]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries(id, vector)`` the ``k`` rows of ``vectors(id, vector)``
    with the largest cosine, other than those with the query's own id; ties go to the smaller id.

    Null and zero vectors and those that hold a null or a non-finite number take no part, nor do rows without an id.
    Vectors are compared with those of as many dimensions. Of rows that repeat an id, each counts, and each repeated query gets
    its own neighbours.
    """
    data = _blocks(vectors, BLOCK_ROWS).drop("rows")
    asked = _blocks(queries, QUERY_ROWS).select("dims", F.col("rows").alias("query_rows"), F.col("ids").alias("query_ids"),
                                                F.col("vectors").alias("queries"))
    blocks, share = data.count(), queries.count() / max(1, vectors.count())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.dims not in turns:
                    turns[row.dims] = rotation(row.dims)
                yield _nearest_in_block(row, k, turns[row.dims])

    near = block_pairs(data, asked, blocks, share, ("dims",)).mapInPandas(
        search, "query_row long, query_id long, vec_id long, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding"]).toDF("id", "vector")
    return nearest_neighbours(rows, rows.where("id % 50 = 0"))
