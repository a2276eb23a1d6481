"""The pipeline from documents to training sequences on the odd tables, and its stages on small tables with odd rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civicflow.llm import bin_packing


def decoded(sequences, tokenizer) -> Counter:
    """How often each document id and text occurs, ignoring white space; documents end at token 1."""
    pieces: dict[tuple, list] = {}
    for r in sequences:
        ids, at = np.frombuffer(r["ids"], np.uint32), 0
        assert len(ids) == sum(r["lengths"]) <= bin_packing.SEQUENCE_TOKENS
        for doc, n in zip(r["doc_ids"], r["lengths"]):
            pieces.setdefault((doc, ids[at + n - 1] == 1), []).append(ids[at:at + n].tolist())
            at += n
    return Counter((doc, "".join(tokenizer.decode(p[:-1]).split())) for (doc, whole), all_of in pieces.items() if whole for p in all_of)


def test_sequences_hold_the_mixed_texts(spark, odd, monkeypatch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    mixed = []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        (name, (lambda s, docs, root, stage=stage: (mixed.append(docs), stage(s, docs, root))[1]) if name == "pack" else stage)
        for name, stage in corpus_pipeline.STAGES])
    got = corpus_pipeline.run(spark, odd).collect()
    texts = mixed[0].select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    tokens = {(r["doc_id"], r["text"]): tokenizer.encode(r["text"], add_special_tokens=False).ids for r in texts}
    short = Counter((r["doc_id"], "".join(tokenizer.decode(tokens[r["doc_id"], r["text"]]).split())) for r in texts
                    if len(tokens[r["doc_id"], r["text"]]) < bin_packing.SEQUENCE_TOKENS)
    assert len(short) > 300 and short - decoded(got, tokenizer) == Counter()
    assert sum(sum(r["lengths"]) for r in got) == sum(len(tokens[r["doc_id"], r["text"]]) + 1 for r in texts)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None), (2**60 + 1, "", "en", "a", 0), (2**60 + 3, "one two", None, None, 7)]])
def test_stages_on_empty_and_odd_tables(spark, sf0001, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").coalesce(1)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf0001)
        if name == "pack":
            assert sum(len(r["doc_ids"]) for r in out.collect()) == len(rows)
        elif name not in ("quality", "mix"):
            assert out.columns == docs.columns and sorted(r["doc_id"] or 0 for r in out.collect()) == sorted(r[0] or 0 for r in rows), name
        else:
            assert out.columns == docs.columns and out.count() <= 3 * len(rows), name
