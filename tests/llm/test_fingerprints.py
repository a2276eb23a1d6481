"""Fingerprint groups against all pairs, on texts that hold copies, near copies and odd cases, made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from civicflow.llm import fingerprints


def plain_fingerprint(text: str | None) -> int:
    from xxhash import xxh64_intdigest
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_linked(prints: dict[int, int], most: int = 4) -> dict[int, int]:
    """The smallest id that links lead to, by comparing all pairs."""
    low, changed = {i: i for i in prints}, True
    while changed:
        changed = False
        for a in low:
            for b in low:
                if low[b] < low[a] and (prints[a] ^ prints[b]).bit_count() <= most:
                    low[a], changed = low[b], True
    return low


@pytest.mark.parametrize(("shard", "visitors"), [(32_768, 1_000_000), (5, 8)])
def test_groups_equal_all_pairs(spark, monkeypatch, shard, visitors):
    monkeypatch.setattr(fingerprints, "SHARD_ROWS", shard)
    monkeypatch.setattr(fingerprints, "VISITORS", visitors)
    pick, rows = random.Random(6), []
    for i in range(60):
        words = [f"w{random.Random(i % 6).randrange(10**6)}-{j}" for j in range(300)]
        for _ in range(i // 12):
            words[pick.randrange(300)] = "changed"
        rows.append((2**60 + i, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "é " * 90_000), (7, "x" * 50_000)]
    got = fingerprints.fingerprint_groups(spark.createDataFrame(rows + [rows[0], (None, rows[0][1])], "id long, text string").repartition(3)).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    low = lowest_linked(prints)
    assert len({*low.values()}) < len(low) - 10 and len(got) == len(rows) + 2
    assert {r["id"]: (r["fingerprint"] % 2**64, r["component"]) for r in got if r["id"]} == {i: (prints[i], low[i]) for i in prints}
    assert [r["component"] for r in got if r["id"] is None] == [low[2**60]]


def test_no_texts_and_texts_without_ids(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b")], "id long, text string")
    assert [r["component"] for r in fingerprints.fingerprint_groups(rows).collect()] == [None, None]
    assert fingerprints.fingerprint_groups(rows.where("false")).count() == 0


def test_trees_lose_no_close_pair_in_dense_groups():
    draw = np.random.default_rng(9)
    near = np.uint64(0x5A5A_1234_FFFF_0001) ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (5, 1_500)).astype(np.uint64), axis=0)
    prints = np.unique(np.concatenate([near, draw.integers(0, 2**63, 1_500).astype(np.uint64)]))
    roots = []
    for parts in (range(3), [None]):
        root = np.arange(len(prints))
        for part in parts:
            if part is None:
                fingerprints.unite(root, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))
            else:
                fingerprints.unite(root, *(np.searchsorted(prints, x) for x in fingerprints.close_groups(prints, prints, part, 3, 4)))
        roots.append(root.tolist())
    assert roots[0] == roots[1] and len(set(roots[0])) < len(prints)


def test_document_fingerprints_on_odd_tables(spark, odd):
    docs = pd.read_parquet(f"{odd}/documents.parquet", columns=["doc_id", "text"])
    got = fingerprints.document_fingerprints(spark, odd).toPandas()
    prints = got["fingerprint"].map(lambda h: int(h, 16)).to_numpy(np.uint64)
    assert dict(zip(got["doc_id"], prints)) == {i: plain_fingerprint(t) for i, t in zip(docs["doc_id"], docs["text"])}
    root = np.arange(len(got))
    fingerprints.unite(root, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))
    assert (got.groupby(root)["doc_id"].transform("min") == got["component_id"]).all()
