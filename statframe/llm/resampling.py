"""Resample a corpus towards a target collection by hashed word features.

Every run of one or more consecutive words is a feature, and features fall into
buckets by their CRC-32.  Buckets that are more frequent in the target than in
the corpus have a positive gain.  A document's weight is the mean gain of its
features, and adding Gumbel noise to the weights turns "take the highest
scores" into a random draw in proportion to them.

A document is scanned once.  The scan keeps the running CRC before and after
each word; the CRC of any run of words follows from two of them, because
appending n bytes to a CRC is a linear map over GF(2) that can be cancelled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import with_positions
from ..session import checkpoint_dir
from ..sources.tables import load

SLICE_CHARS = 1 << 21
_POLYNOMIAL = np.uint32(0xEDB88320)  # of zlib's CRC-32, lowest power in the highest bit

# A-Z in lower case; every other ASCII character but a-z and 0-9 separates words
_NORMAL = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32
    for byte in range(256))


def _after_zero_byte(crc: np.ndarray) -> np.ndarray:
    for _ in range(8):
        crc = np.where(crc & np.uint32(1), crc >> np.uint32(1) ^ _POLYNOMIAL, crc >> np.uint32(1))
    return crc


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & np.uint32(255)] ^ table[1][crc >> np.uint32(8) & np.uint32(255)]
            ^ table[2][crc >> np.uint32(16) & np.uint32(255)] ^ table[3][crc >> np.uint32(24)])


def _byte_tables(columns: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits, given by the images of single bits, as one table per input byte."""
    tables = np.zeros((4, 256), np.uint32)
    values = np.arange(256)
    for bit, column in enumerate(columns):
        tables[bit // 8] ^= np.where(values >> bit % 8 & 1, column, np.uint32(0))
    return tables


_shifts: list[np.ndarray] = []  # the k-th appends 2**k zero bytes


def shifted(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """What each CRC contributes once ``n_bytes`` more bytes follow it."""
    bits = int(n_bytes.max(initial=0)).bit_length()
    while len(_shifts) < bits:
        columns = np.uint32(1) << np.arange(32, dtype=np.uint32)
        columns = _after_zero_byte(columns) if not _shifts else _apply(_shifts[-1], _apply(_shifts[-1], columns))
        _shifts.append(_byte_tables(columns))
    crc = crc.copy()
    for k in range(bits):
        chosen = np.flatnonzero(n_bytes >> k & 1)
        crc[chosen] = _apply(_shifts[k], crc[chosen])
    return crc


class PrefixCodes:
    """Running CRCs of the words of some texts, each text joined by single spaces."""

    def __init__(self, texts: list[str | None]):
        before, after, sizes, counts = [], [], [], []
        for text in texts:
            words = (text or "").encode().translate(_NORMAL).split()
            code = 0
            for word in words:
                before.append(code)
                code = zlib.crc32(word, code)
                after.append(code)
                code = zlib.crc32(b" ", code)
            sizes.extend(map(len, words))
            counts.append(len(words))
        self.before, self.after = np.array(before, np.uint32), np.array(after, np.uint32)
        self.counts = np.array(counts, np.int64)
        # byte positions, counting every word with one space after it
        self.ends = np.cumsum(np.array(sizes, np.int64) + 1)
        self.starts = self.ends - np.array(sizes, np.int64) - 1

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the CRC-32 of every run of ``length`` words."""
        owner = np.repeat(np.arange(len(self.counts)), self.counts)
        first = np.arange(len(owner))[: max(len(owner) - length + 1, 0)]
        last = first + length - 1
        inside = owner[first] == owner[last]
        first, last = first[inside], last[inside]
        size = self.ends[last] - 1 - self.starts[first]
        return owner[first], self.after[last] ^ shifted(self.before[first], size)


def _text_groups(column: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    first, texts, size = 0, [], 0
    for i in range(len(column)):
        texts.append(column[i].as_py())
        size += len(texts[-1] or "")
        if size >= SLICE_CHARS:
            yield first, texts
            first, texts, size = i + 1, [], 0
    if texts:
        yield first, texts


def _features(max_words: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _text_groups(batch.column("text")):
                codes = PrefixCodes(texts)
                owners, values = zip(*(codes.runs(length) for length in range(1, max_words + 1)))
                owner, value = np.concatenate(owners), np.concatenate(values) % np.uint32(buckets)
                if max_words > 1:
                    order = np.argsort(owner, kind="stable")
                    owner, value = owner[order], value[order]
                edges = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch({
                    "id": batch.column("id").slice(first, len(texts)),
                    "n_words": pa.array(codes.counts),
                    "buckets": pa.ListArray.from_arrays(pa.array(edges), pa.array(value.astype(np.int32)))})
    return run


def feature_buckets(docs: DataFrame, id_col: str, text_col: str = "text", max_words: int = 1,
                    buckets: int = 10_000) -> DataFrame:
    """Per document: ``id``, ``n_words`` and ``buckets``, one entry per run of up to ``max_words`` words.

    Null texts have no words.  Repeated rows and rows with null ids are kept.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_features(max_words, buckets),
                           f"id {rows.schema['id'].dataType.simpleString()}, n_words long, buckets array<int>")


def _totals(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("buckets").flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(total[used])})
    return run


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket over all documents, added up in the tasks first."""
    partial = features.select("buckets").mapInArrow(_totals(buckets), "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed shares of each bucket, in thousandths, rounded down."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((float(b) + 1) * s / ((float(a) + 1) * t)))
                     for a, b in zip(corpus, target)], np.int64)


def _weights(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            sizes = lists.value_lengths().to_numpy()
            total = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            ends = np.cumsum(sizes)
            yield pa.record_batch({
                "id": batch.column("id"), "n_words": batch.column("n_words"), "n_features": pa.array(sizes, pa.int64()),
                "weight": pa.array((total[ends] - total[ends - sizes]) // np.maximum(sizes, 1))})
    return run


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_id: str = "item_id", max_words: int = 1, buckets: int = 10_000, min_words: int = 20,
             percent: int = 10, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words, favouring those like ``target``.

    One row per document: its id, ``n_features``, ``weight`` (mean gain; 0
    without features), ``score`` (weight plus noise that ``seed`` and the id
    decide) and ``rank``, from 1 for the highest score and null for documents
    not drawn.  Equal scores go to the smaller id, null ids last.  Documents
    with null or empty texts are never drawn unless ``min_words`` is 0.
    Repeated rows are ranked one by one.  Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    features = feature_buckets(docs, id_col, text_col, max_words, buckets).checkpoint()
    wanted = feature_buckets(target, target_id, text_col, max_words, buckets)
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(wanted, buckets))
    id_type = features.schema["id"].dataType.simpleString()
    weighted = features.mapInArrow(_weights(gains), f"id {id_type}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = weighted.select("id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                             (F.col("n_words") >= min_words).alias("long_enough"))
    drawn = percent * features.where(F.col("n_words") >= min_words).count() // 100
    # the last key only spreads equal rows over the partitions of the sort
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("id"), F.col("tie")]
    ranked = with_positions(scored.withColumn("tie", F.monotonically_increasing_id()), order, "place")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resample all ``documents`` towards the texts of ``benchmark``."""
    return resample(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))
