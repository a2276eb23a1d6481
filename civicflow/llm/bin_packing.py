"""Packing tokenized documents into sequences of a fixed length with as little padding as possible.

A document that fits is never cut. Sequences are filled one by one by minimum bin slack: starting with the longest piece
left, subset sums over the lengths still available, held as bits of one number, show the fullest combination there is.
Only lengths matter, so a combination is used as often as the supply of its lengths allows before the next is sought.
Pieces are dealt into groups of bounded size, and each group is packed by itself.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.session import pinned

SEQUENCE_TOKENS = 4_096
END_TOKEN = 1
GROUP_PIECES = 65_536
CHUNK_BYTES = 2 << 20
KNOWN_WORDS = 400_000

PIECES = "id long, piece int, start long, length long, ids binary"


class WordTokens:
    """Token ids of words, which the tokenizer treats one by one, remembered for the words seen first."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        split = pc.ascii_split_whitespace(texts)
        coded = pc.dictionary_encode(split.flatten())
        coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self.known]
        fresh = dict(zip(new, (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        ids = [fresh[w] if w in fresh else self.known[w] for w in words]
        if len(self.known) < KNOWN_WORDS:
            self.known |= fresh
        counts = np.array([len(x) // 4 for x in ids], np.int64)
        starts = np.cumsum(counts) - counts
        word = coded.indices.to_numpy(zero_copy_only=False)
        size = counts[word]
        ends = np.cumsum(size)
        flat = np.frombuffer(b"".join(ids), np.uint32)
        every = flat[np.repeat(starts[word] - (ends - size), size) + np.arange(size.sum())]
        bounds = np.concatenate([[0], ends])[np.cumsum(np.concatenate([[0], pc.list_value_length(split).to_numpy(zero_copy_only=False)]))]
        return every, np.diff(bounds)


@cache
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every row of ``docs(id, text)`` and an end token, cut into pieces of ``most`` ids if there are more.

    ``start`` counts the ids of the document before the piece; ``ids`` holds little-endian unsigned 32-bit numbers. Null and
    empty texts are an end token alone. ``tokenizer`` is the path of a tokenizer file that every executor can read, of a
    kind that treats white-space separated words one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer)
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + CHUNK_BYTES)))
                ids, counts = tokens.encode(texts[start:stop])
                rows, done = [], 0
                for doc, count in zip(batch.column("id")[start:stop].to_pylist(), counts.tolist()):
                    own = np.append(ids[done:done + count], np.uint32(END_TOKEN))
                    done += count
                    rows += [(doc, i, at, min(most, count + 1 - at), own[at:at + most].tobytes())
                             for i, at in enumerate(range(0, count + 1, most))]
                start = stop
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["id", "piece", "start", "length", "ids"])
    return docs.mapInArrow(run, PIECES)


def fullest_combination(supply: dict[int, int], most: int) -> dict[int, int]:
    """Lengths (with how often each is used) that fill ``most`` best: the longest one available, and of all combinations of
    the others one with the largest sum that still fits."""
    first = max(supply)
    room = most - first
    fits, steps, reach = (1 << room + 1) - 1, [], 1
    for length in sorted((n for n in supply if n <= room), reverse=True):
        left, part = min(supply[length] - (length == first), room // length), 1
        while left > 0 and not reach >> room:
            steps.append((reach, length, min(part, left)))
            reach |= reach << length * min(part, left) & fits
            left, part = left - part, part * 2
        if reach >> room:
            break
    used, total = {first: 1}, reach.bit_length() - 1
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + times
            total -= length * times
    return used


def pack_lengths(lengths: np.ndarray, most: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """For every piece the number of its sequence, and its place there."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    sizes, starts, counts = np.unique(-lengths[order], return_index=True, return_counts=True)
    supply, at = dict(zip((-sizes).tolist(), counts.tolist())), dict(zip((-sizes).tolist(), starts.tolist()))
    made = 0
    while supply:
        used = fullest_combination(supply, most)
        times, place = min(supply[n] // k for n, k in used.items()), 0
        for length, k in used.items():
            rows = order[at[length]:at[length] + times * k]
            sequence[rows] = made + np.arange(times * k) // k
            offset[rows] = place + np.arange(times * k) % k * length
            place += k * length
            at[length] += times * k
            supply[length] -= times * k
            if not supply[length]:
                del supply[length]
        made += times
    return sequence, offset


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, a slim table with a column ``length`` from 1 to ``most``.

    Every piece gets a place without gaps in a sequence of at most ``most`` tokens. Numbers of sequences are unique, not
    gapless. Pieces are dealt into groups by their position in the table, so no value of any column makes a group large.
    """
    fixed = pinned(pieces).withColumn("_row", F.monotonically_increasing_id())
    groups = -(-fixed.count() // GROUP_PIECES)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row")
        sequence, offset = pack_lengths(group["length"].to_numpy(), most)
        return group.assign(sequence_id=group["_group"] * 2**32 + sequence, offset=offset).drop(columns=["_row", "_group"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (fixed.withColumn("_group", F.expr(f"pmod(xxhash64(_row), {max(groups, 1)})")).groupBy("_group")
            .applyInPandas(pack, f"{schema}, sequence_id long, offset long"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, doc_ids, lengths, ids)``: whole sequences, from packed pieces that still have their ``ids``. ``doc_ids``
    and ``lengths`` name the document and the number of tokens of each piece, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.id").alias("doc_ids"), F.col("parts.length").alias("lengths"),
        F.expr("aggregate(parts, cast('' as binary), (all, p) -> concat(all, p.ids))").alias("ids"))


def training_sequences(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All rows of ``docs`` (with ``doc_id`` and ``text``) as token sequences, as ``packed_sequences`` describes them.

    Places are found from lengths alone; the tokens move once they are known."""
    pieces = pinned(tokenized_pieces(docs.select(F.col("doc_id").alias("id"), "text"), tokenizer or default_tokenizer())
                    .withColumn("row", F.monotonically_increasing_id()))
    places = pack_pieces(pieces.select("row", "length")).drop("length")
    return packed_sequences(pieces.join(places, "row"))


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_plan(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document goes, for ``docs`` with ``doc_id`` and ``text``, with a checksum of its ids."""
    pieces = tokenized_pieces(docs.select(F.col("doc_id").alias("id"), "text"), tokenizer or default_tokenizer()).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """The sequence and place of every piece of every document."""
    return packing_plan(read_table(spark, root, "documents", ["doc_id", "text"]))
