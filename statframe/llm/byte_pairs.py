"""Byte-level BPE encoding and decoding of whole tables of texts.

A word is encoded by ranked merges over its bytes: each step joins the
neighbouring parts whose union has the lowest rank, the first of several.
Texts stay where they lie, and every task remembers the words that it has
encoded, so a frequent word is merged once in a task.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from .packing import SPLIT_PATTERN

LONG_WORD = 300  # bytes
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 100
TEXTS_PER_BATCH = 1000
_NO_PAIR = 1 << 32


def _merged_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As :func:`_merged`, with a heap of pairs: the time for a word is about in proportion to its length."""
    n = len(word)
    ends = list(range(1, n + 1))  # where the part that begins here ends; 0 once it was joined to the one before
    before = list(range(-1, n))  # where the part before the one that begins here begins
    waiting = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapify(waiting)
    while waiting:
        _, begin, end = heappop(waiting)
        middle = ends[begin]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[begin], ends[middle], before[end] = end, 0, begin
        for i, j in ((before[begin], end), (begin, ends[end] if end < n else 0)):
            if i >= 0 and j and (rank := ranks.get(word[i:j])) is not None:
                heappush(waiting, (rank, i, j))
    edges = [0]
    while edges[-1] < n:
        edges.append(ends[edges[-1]])
    return edges


def _merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge a short word; returns where its parts begin, and its end."""
    find = ranks.get
    edges = list(range(len(word) + 1))
    pairs = [find(word[i : i + 2], _NO_PAIR) for i in edges[:-2]]
    while pairs and (best := min(pairs)) != _NO_PAIR:
        i = pairs.index(best)
        del edges[i + 1], pairs[i]
        if i:
            pairs[i - 1] = find(word[edges[i - 1] : edges[i + 1]], _NO_PAIR)
        if i < len(pairs):
            pairs[i] = find(word[edges[i] : edges[i + 2]], _NO_PAIR)
    return edges


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a word."""
    if word in ranks:
        return [ranks[word]]
    edges = (_merged if len(word) < LONG_WORD else _merged_long)(word, ranks)
    return [ranks[word[i:j]] for i, j in zip(edges, edges[1:])]


class _Words(dict):
    """Words and their token ids, as unsigned 32-bit little-endian integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = b"".join([i.to_bytes(4, "little") for i in encode_word(word.encode(), self.ranks)])
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _encoded(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, words = regex.compile(SPLIT_PATTERN), _Words(ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_PER_BATCH):
                part = batch.slice(first, TEXTS_PER_BATCH)
                texts = [b"".join(map(words.__getitem__, split.findall(text or ""))) for text in part.column(1).to_pylist()]
                edges = np.cumsum([0, *(len(text) // 4 for text in texts)]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(texts), "<i4"))
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(edges), ids)], ["id", "ids"])
    return run


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: the id column and ``ids``, an array of token ids.

    Null and empty texts have no tokens.  Rows with null or repeated ids are
    encoded like any other; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(_encoded(ranks), f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def _bytes_of(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """Replace each token id by its piece and join the pieces of every list."""
    ids = ids.cast(pa.large_list(pa.int32()))
    joined = pieces.take(ids.flatten())
    _, ends, data = joined.buffers()
    ends = np.frombuffer(ends, np.int64)[: len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
    edges = ends[np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))]
    whole = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(edges.tobytes()), data])
    return whole.cast(pa.binary())


def _joined(ids: Column, pieces: list[bytes]) -> Column:
    def run(lists: pa.Array) -> pa.Array:
        return _bytes_of(lists, pa.array(pieces, pa.large_binary()))

    return F.arrow_udf(run, "binary")(ids)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for."""
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return _joined(ids, pieces)


def little_endian(ids: Column, highest: int) -> Column:
    """Token ids up to ``highest`` as consecutive unsigned 32-bit little-endian integers."""
    return _joined(ids, [i.to_bytes(4, "little") for i in range(highest + 1)])


def rank_file(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with one base64 token and rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def encoded_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of all ``documents`` encoded and decoded again; ``tokenizers`` defaults to TOKENIZER_DIR."""
    ranks = rank_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_documents(load(spark, base_dir, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(little_endian(F.col("ids"), max(ranks.values())), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
