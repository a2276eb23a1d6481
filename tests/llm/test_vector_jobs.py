"""Vector codes and hard negatives against plain computations on small rows with odd cases, and on the odd tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from civicflow.llm import code_books, hard_negatives

NAN, HUGE = float("nan"), 1e200


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int | None, int | None, list | None]]:
    """Clusters, copies, ids above 2^53 beside a null id, and vectors that are null, empty, short, huge or hold gaps."""
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((6, 16))
    rows = [(i, i % 4, (centres[i % 6] + 0.3 * draw.standard_normal(16)).tolist()) for i in range(700)]
    rows += [(2**60 + i, 1, rows[0][2]) for i in range(1, 90)] + [(2**60 + 1, 1, rows[0][2])]
    return rows + [(None, 1, rows[3][2]), (901, None, rows[4][2]), (902, 2, None), (903, 2, [NAN] * 16), (904, 2, [None] + [1.0] * 15),
                   (905, 2, []), (906, 3, [1.0, 2.0]), (907, None, [0.0] * 16), (908, 2, [float("inf")] + [1.0] * 15)]


def matrix(rows: list, scale: int) -> np.ndarray:
    return np.array([np.floor(scale * np.array(v + [0.0] * (16 - len(v)))) for v in rows]).astype(np.int64)


def finite(vector: list | None) -> bool:
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def plain_codes(points: np.ndarray, first: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """K-means of every part by looking at all distances."""
    books, points = first.copy(), points.reshape(len(points), 8, -1)
    for last in [False] * rounds + [True]:
        away = ((points[:, None] - books[None]) ** 2).sum(-1)
        code = away.argmin(1)
        if last:
            return code, away.min(1).sum(1), books
        for part in range(8):
            for entry in range(len(books)):
                mine = points[code[:, part] == entry, part]
                if len(mine):
                    books[entry, part] = mine.sum(0) // len(mine)


@pytest.mark.parametrize("block", [4_096, 50])
def test_codes_equal_a_look_at_all_distances(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(code_books, "BLOCK_ROWS", block)
    table = spark.createDataFrame([(*r, "x") for r in vectors], "id long, label int, vector array<double>, code string").repartition(3)
    coded, books = code_books.compress_vectors(table, "vector", "id", rounds=4)
    assert coded.columns == ["id", "label", "code", "error"]
    kept = sorted((r for r in vectors if finite(r[2])), key=lambda r: (r[0] is not None, r[0] or 0))
    points = matrix([r[2] for r in kept], 4_096)
    code, error, want = plain_codes(points, points[:16].reshape(16, 8, -1), 4)
    assert (books == want.transpose(1, 0, 2)).all()
    expected = sorted((str(r[0]), bytes(c.astype(np.uint8)).hex(), int(e)) for r, c, e in zip(kept, code, error))
    assert sorted((str(r["id"]), r["code"], r["error"]) for r in coded.collect()) == expected


def test_codes_of_few_huge_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [HUGE, 1.0]), (2, [-HUGE, 1.0]), (3, [1.0, 1.0])], "id long, vector array<double>")
    coded, books = code_books.compress_vectors(table, "vector", "id")
    assert books.shape == (8, 3, 1) and {r["error"] for r in coded.collect()} == {0}
    coded, books = code_books.compress_vectors(table.where("false"), "vector", "id")
    assert coded.count() == 0 and books.size == 0


def test_embedding_codes_on_odd_tables(spark, odd):
    got = code_books.embedding_codes(spark, odd).toPandas().set_index("vec_id").sort_index()
    rows = pd.read_parquet(f"{odd}/embeddings.parquet").set_index("vec_id").sort_index()
    rows = rows[[finite(None if v is None else list(v)) for v in rows["embedding"]]]
    points = np.floor(np.stack(rows["embedding"]).astype(float) * 4_096).astype(np.int64)
    code, error, books = plain_codes(points, points[:16].reshape(16, 8, -1), 6)
    assert got["error"].tolist() == error.tolist()
    assert got["label_error"].tolist() == rows.assign(e=error).groupby("label", dropna=False)["e"].transform("sum").tolist()
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    assert set(got["codebooks_sha256"]) == {digest}


def plain_negatives(rows: list, anchors: list, scale: int) -> list[tuple]:
    """Hard negatives by scoring every row."""
    kept = [r for r in rows if finite(r[2]) and r[0] is not None and r[1] is not None]
    points, out = matrix([r[2] for r in kept], scale), []
    for anchor, label, vector in anchors:
        scores = (points @ matrix([vector], scale)[0]).tolist()
        order = sorted(zip(kept, scores), key=lambda x: (-x[1], x[0][0]))
        for (positive, *_), p in [x for x in order if x[0][1] == label and x[0][0] != anchor][:5]:
            window = [(n[0], s) for n, s in order if n[1] != label and 30 * p <= 100 * s <= 90 * p][:10]
            out += [(anchor, positive, rank, n, p, s) for rank, (n, s) in enumerate(window, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [2_048, 40])
def test_hard_negatives_equal_a_full_scan(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "OPENED", 3)
    table = spark.createDataFrame(vectors, "id long, label int, vector array<double>").repartition(3)
    anchors = [r for r in vectors if r[0] and r[0] % 50 == 1 and finite(r[2]) and r[1] is not None]
    got = hard_negatives.hard_negatives(table, spark.createDataFrame(anchors, table.schema))
    expected = plain_negatives(vectors, anchors, 256)
    assert len(expected) > 100 and sorted(map(tuple, got.collect())) == expected


def test_a_repeated_anchor_gets_its_rows_as_often(spark, vectors):
    table = spark.createDataFrame(vectors, "id long, label int, vector array<double>")
    one = table.where("id = 5")
    once, twice = (hard_negatives.hard_negatives(table, x).collect() for x in (one, one.union(one)))
    assert once and sorted(twice) == sorted(once + once)
    assert hard_negatives.hard_negatives(table.where("false"), one).count() == 0


def test_embedding_negatives_on_odd_tables(spark, odd):
    rows = pd.read_parquet(f"{odd}/embeddings.parquet")
    rows = [(i, None if pd.isna(label) else int(label + 1) % 10 if i % 7 == 0 else int(label), None if v is None else [float(x) for x in v])
            for i, label, v in zip(rows["vec_id"], rows["label"], rows["embedding"])]
    kept = [r for r in rows if finite(r[2]) and r[1] is not None]
    points = np.floor(np.array([r[2] for r in kept]) * 256)
    expected = 0
    for i, label, vector in kept:
        if i % 100 == 0:
            scores = points @ np.floor(256 * np.array(vector))
            same = np.array([r[1] == label for r in kept])
            for p in sorted(scores[same & np.array([r[0] != i for r in kept])])[:-6:-1]:
                expected += min(10, int((~same & (30 * p <= 100 * scores) & (100 * scores <= 90 * p)).sum()))
    assert hard_negatives.embedding_negatives(spark, odd).count() == expected
