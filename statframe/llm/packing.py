"""Packing of token sequences by best-fit decreasing, certified by lower bounds.

Pieces are packed partition by partition.  Dual-feasible functions give a
lower bound on the sequences that a partition needs; one that reaches it is
proven optimal.  Partitions with a gap exchange their pieces and are packed
anew, as long as that saves sequences.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources.tables import load
from .batches import small_batches

# How public split patterns of byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_PER_PARTITION = 50_000
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = re.compile(f"[{WHITE_SPACE}]{{100000,}}")  # the encoder's pattern fails on about a million


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer file.

    Raises ValueError if its merges are not ranked by token id, as the fast
    encoder assumes.
    """
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in set(shown)]
    to_byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocab = {t: i for t, i in model["vocab"].items() if all(c in to_byte for c in t)}
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merges are not ranked by token id")
    made = set(merged)
    return {bytes(to_byte[c] for c in t): i for t, i in vocab.items() if len(t) == 1 or i in made}


_encoders: dict[int, object] = {}


def _encoder(ranks: dict[bytes, int]):
    """The worker's encoder; building one takes long, so it is kept between batches and tasks."""
    import tiktoken

    key = hash(frozenset(ranks.items()))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encoders[key]


def encode_text(encoder, text: str) -> np.ndarray:
    """Token ids of a whole text.

    A long run of white space is encoded by itself.  The split pattern makes one
    word of it, except for its last character if more text follows.
    """
    ids, start = [], 0
    for run in LONG_RUN.finditer(text) if len(text) >= 100_000 else ():
        end = run.end() - (run.end() < len(text))
        ids.append(encoder.encode_to_numpy(text[start:run.start()], disallowed_special=()))
        ids.append(np.array(encoder._encode_single_piece(text[run.start():end]), "<u4"))
        start = end
    ids.append(encoder.encode_to_numpy(text[start:], disallowed_special=()))
    return np.concatenate(ids)


def _pieces(ranks: dict[bytes, int], end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            rows, number, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode_text(encoder, text.as_py() or ""), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    number.append(k)
                    start.append(i)
                    length.append(j - i)
                    crc.append(zlib.crc32(ids[i:j].tobytes()))
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(rows, pa.int64())), "piece": pa.array(number, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})
    return run


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each piece, and the number of bins."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, 0  # bit r of rooms: some bin has room r
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b, bins = capacity, bins, bins + 1
        bin_of[i], offset[i] = b, capacity - room
        if room > n:
            by_room[room - n].append(b)
            rooms |= 1 << (room - n)
    return bin_of, offset, bins


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs.

    Two families of dual-feasible functions: one counts pieces that leave room
    for none of at least t as full and drops those below t, the other rounds
    multiples of the length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    full, weight = np.append(np.cumsum(counts[::-1])[::-1], 0), np.append(0, np.cumsum(counts * size))
    t = np.arange(capacity // 2 + 1)
    best = int((-(-(full[capacity - t + 1] * capacity + weight[capacity - t + 1] - weight[t]) // capacity)).max())
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((value * counts).sum()) // (capacity * k)))
    return best


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bin_of, offset, bins = best_fit_decreasing(lengths, capacity)
        extra = {"bin": pa.array(bin_of), "offset": pa.array(offset), "bins": pa.array(np.full(len(lengths), bins)),
                 "gap": pa.array(np.full(len(lengths), bins - bins_needed(lengths, capacity)))}
        for name, column in extra.items():
            table = table.append_column(name, column)
        return table
    return run


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], end_id: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack tokenised documents into as few sequences of ``capacity`` tokens as it can.

    Every text is encoded and followed by ``end_id``.  Only documents above
    ``capacity`` are cut; their first piece takes what full pieces leave.
    Returns per piece: the id column, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Null texts read as empty and
    give one piece of one token.  Null and repeated ids are packed like others.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    with small_batches(spark):
        pieces = texts.mapInArrow(_pieces(ranks, end_id, capacity), columns).checkpoint()

    def packed(rows: DataFrame, parts: int, exchange: int) -> DataFrame:
        spread = F.pmod(F.xxhash64(F.lit(exchange), "id", "piece", "ids_crc32"), F.lit(parts))
        return (
            rows.withColumn("part", spread + (exchange << 40)).groupBy("part")
            .applyInArrow(_pack(capacity), f"{columns}, part long, bin long, offset long, bins long, gap long").checkpoint()
        )

    done = packed(pieces, max(1, pieces.count() // PIECES_PER_PARTITION), 0)
    for exchange in count(1):
        sizes = "count(distinct part) parts", "count(distinct part, bin) bins"
        open_parts = done.where("gap > 0")
        before = open_parts.selectExpr(*sizes).first()
        if before["parts"] < 2:
            break
        again = packed(open_parts.select(pieces.columns), before["parts"], exchange)
        if again.selectExpr(*sizes).first()["bins"] >= before["bins"]:
            break
        done = done.where("gap = 0").unionAll(again)
    return done.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                       (F.col("part") * (1 << 20) + F.col("bin")).alias("sequence_id"), "offset")


@lru_cache(maxsize=2)
def _default_ranks(folder: str) -> dict[bytes, int]:
    return byte_level_ranks(os.path.join(folder, "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All ``documents`` in sequences of 1024 tokens; ``tokenizers`` defaults to TOKENIZER_DIR."""
    return pack_documents(load(spark, base_dir, "documents"), _default_ranks(tokenizers or os.environ["TOKENIZER_DIR"]), 2)
