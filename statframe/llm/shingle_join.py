"""Exact similarity join of documents on their word shingles.

Two documents are linked when the Jaccard similarity of their sets of
``words``-word shingles is at least 0.8.  Candidates come from PartEnum
signatures: the shingle domain is cut into groups of three parts, and each
group gives one signature for every two of its parts.  Sets of similar size
that differ in few shingles must agree on two parts of some group, so no link
is lost, and sets that merely share a passage seldom agree.

How the guarantee arises, for sets of x and y >= x shingles:

* A link means at most (x + y) / 9 <= x / 4 differing shingles.
* A group with at most one differing shingle has two equal parts, hence a
  signature in common.  Of x // 8 + 1 groups at least one is such a group.
* Two empty parts say nothing and give no signature.  A set therefore goes on
  through the groups until x // 8 + 1 of them have at most one empty part.  A
  set that runs out of groups is cut up anew by another hash, and so is every
  other such set.
* Leaving the same shingles out of all sets cannot add differences.  The first
  draws leave out the shingles of very common passages, so that documents do
  not meet only because they share one.  Sets made of little else run out of
  groups there and are signed with all their shingles.

Sizes fall into bands that share a partition of the domain; a set within reach
of the next band signs for both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources.tables import load
from .batches import join_narrow, small_batches
from .components import components
from .words import mix, shingle_sets, sums_per_text, text_slices

BAND_RATIO = 1.5
SIGNATURES_PER_GROUP = 1_000_000
MAX_REDRAWS = 16
DRAWS_WITHOUT_COMMON = 4
COMMON_SHARE = 1 / 500
COUNTED_AT_ONCE = 4_000_000
CELLS = 512
TILE_SETS = 4096
_U = np.uint64


def _band_edges(largest: int) -> np.ndarray:
    """Lower ends of the size bands; sets below 4 shingles link only when equal."""
    edges = [4]
    while edges[-1] <= largest * 1.25 + 1:
        edges.append(max(edges[-1] + 4, int(edges[-1] * BAND_RATIO) // 4 * 4))
    return np.array(edges)


def signatures(grams: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of many sets at once.

    ``grams`` holds the shingles set by set, ``sizes`` the size of each set and
    ``common`` the shingles to leave out at first.  Returns the owning set and
    value of each signature.
    """
    rare = ~np.isin(grams, common)
    edges = _band_edges(int(sizes.max(initial=4)))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    own = np.searchsorted(edges, sizes, side="right") - 1
    first = np.flatnonzero(sizes >= 4)
    reach = first[sizes[first] * 5 >= edges[own[first] + 1] * 4]
    sets, bands = np.concatenate([first, reach]), np.concatenate([own[first], own[reach] + 1])
    found = []
    for redraw in range(MAX_REDRAWS + 1):
        if not len(sets):
            break
        need = sizes[sets] // 8 + 1
        most = (edges[bands + 1] - 1) // 8 + 1
        groups = most + most // 12
        room = np.concatenate([[0], np.cumsum(groups * 3)])
        # one row for each shingle of each (set, band)
        lengths = sizes[sets]
        which = np.repeat(np.arange(len(sets)), lengths)
        at = np.arange(len(which)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + begins[sets][which]
        if redraw < DRAWS_WITHOUT_COMMON:
            which, at = which[rare[at]], at[rare[at]]
        value = mix(grams[at] + _U(redraw * 0x2545F491 + 1))
        part = ((value >> _U(32)) * (groups * 3).astype(np.uint64)[which]) >> _U(32)
        content = np.zeros(room[-1], np.uint64)
        np.add.at(content, room[which] + part.astype(np.int64), mix(value))
        a, b, c = content[0::3], content[1::3], content[2::3]
        of = np.repeat(np.arange(len(sets)), groups)
        begin = np.cumsum(groups) - groups
        number = np.arange(len(of)) - begin[of]
        good = ((a == 0).astype(int) + (b == 0) + (c == 0)) < 2
        passed = np.cumsum(good)
        before = (passed - good) - (passed - good)[begin][of]
        signs = before < need[of]
        enough = np.add.reduceat(good.astype(np.int64), begin) >= need
        if redraw == MAX_REDRAWS:
            enough[:] = True
        salt = mix((bands[of].astype(np.uint64) << _U(40)) + (number.astype(np.uint64) << _U(8)) + _U(redraw + 1))
        for k, (p, q) in enumerate(((a, b), (b, c), (c, a))):
            # beyond the last redraw, empty parts count as well, so nothing is lost
            use = signs & (((p != 0) | (q != 0)) | (redraw == MAX_REDRAWS))
            found.append((sets[of[use]], mix(mix(p[use] + _U(k + 1)) + q[use] + salt[use])))
        sets, bands = sets[~enough], bands[~enough]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _as_long(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _sets(column: pa.Array, words: int):
    """Per slice: its first row, shingle owners, shingles, sizes and set hashes."""
    for part in text_slices(column):
        owner, grams = shingle_sets(part, words)
        sizes = np.bincount(owner, minlength=part.n)
        yield part.first, owner, grams, sizes, mix(sums_per_text(owner, mix(grams), part.n) + sizes.astype(np.uint64))


def _summaries(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, _, sizes, prints in _sets(batch.column("text"), words):
                yield pa.record_batch({
                    "id": batch.column("id").slice(first, len(sizes)),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_hash": pa.array(_as_long(prints), mask=sizes == 0),
                })
    return run


def _locally_common(words: int):
    """Shingles common among the different sets of a batch, and in how many they are."""
    def count(kept: list[np.ndarray], sets: int) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(kept), return_counts=True)
        often = counts >= max(2, sets * COMMON_SHARE / 2)
        return pa.record_batch({"gram": pa.array(_as_long(grams[often])), "sets": pa.array(counts[often], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size, seen = [], 0, np.zeros(0, np.uint64)
        for batch in batches:
            for _, owner, grams, sizes, prints in _sets(batch.column("text"), words):
                fresh = np.zeros(len(sizes), bool)
                fresh[np.unique(prints, return_index=True)[1]] = True
                fresh &= ~np.isin(prints, seen)
                seen = np.concatenate([seen, prints[fresh]])
                kept.append(grams[fresh[owner]])
                size += len(kept[-1])
                if size >= COUNTED_AT_ONCE:
                    yield count(kept, len(seen))
                    kept, size, seen = [], 0, seen[:0]
        if kept:
            yield count(kept, len(seen))
    return run


def common_shingles(texts: DataFrame, words: int, sets: int) -> np.ndarray:
    """Shingles that about one in 500 of the ``sets`` different sets has.

    There are at most 500 times as many as an average set has shingles.  Which
    ones are found affects the speed of the join, never its result.
    """
    rows = (
        texts.select("text").mapInArrow(_locally_common(words), "gram long, sets long")
        .groupBy("gram").agg(F.sum("sets").alias("sets"))
        .where(F.col("sets") >= max(20, sets * COMMON_SHARE)).select("gram").toArrow()
    )
    return np.sort(rows.column("gram").to_numpy()).view(np.uint64)


def _signature_blocks(words: int, blocks: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for _, owner, grams, sizes, prints in _sets(batch.column("text"), words):
                # copies have the same signatures: sign once per task
                fresh = np.zeros(len(sizes), bool)
                fresh[np.unique(prints, return_index=True)[1]] = True
                fresh &= ~np.isin(prints, seen) & (sizes > 0)
                seen = np.concatenate([seen, prints[fresh]])
                keep = fresh[owner]
                of, values = signatures(grams[keep], np.where(fresh, sizes, 0), common)
                if not len(values):
                    continue
                block = ((values >> _U(32)) * _U(blocks)) >> _U(32)
                order = np.argsort(block, kind="stable")
                cuts = np.flatnonzero(np.diff(block[order], prepend=_U(blocks)))
                ends = [*cuts[1:], len(order)]
                yield pa.record_batch({
                    "block": pa.array(_as_long(block[order][cuts])),
                    "signatures": pa.array([values[order[i:j]].astype(np.uint32).tobytes() for i, j in zip(cuts, ends)], pa.binary()),
                    "sets": pa.array([prints[of[order[i:j]]].tobytes() for i, j in zip(cuts, ends)], pa.binary()),
                })
    return run


def _buckets(table: pa.Table) -> pa.Table:
    """Sets that share a signature, one bucket for each distinct group of sets."""
    # the low half is enough to tell a block's signatures apart; a rare mix-up only adds a candidate
    values = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("signatures")])
    sets = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("sets")])
    order = np.argsort(values, kind="stable")
    values, sets = values[order], sets[order]
    same = np.concatenate([[False], values[1:] == values[:-1], [False]])
    shared = same[1:] | same[:-1]
    values, sets = values[shared], sets[shared]
    order = np.lexsort((sets, values))
    values, sets = values[order], sets[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (sets[1:] != sets[:-1])
    values, sets = values[new], sets[new]
    begins = np.flatnonzero(np.diff(values, prepend=~values[:1])) if len(values) else np.zeros(0, np.int64)
    members = np.diff(np.append(begins, len(values)))
    bucket = mix(np.add.reduceat(mix(sets), begins)) if len(begins) else np.zeros(0, np.uint64)
    once = np.zeros(len(begins), bool)
    once[np.unique(bucket, return_index=True)[1]] = True
    keep = np.repeat(once & (members > 1), members)
    return pa.table({
        "bucket": pa.array(_as_long(np.repeat(bucket, members)[keep])),
        "set_hash": pa.array(_as_long(sets[keep])),
    })


def _cell_counts(owner: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
    """How many shingles of each set fall into each of 512 cells, 255 at most."""
    cells = owner * CELLS + (mix(grams) >> _U(55)).astype(np.int64)
    return np.minimum(np.bincount(cells, minlength=n * CELLS), 255).astype(np.uint8).reshape(n, CELLS)


def _near_counts(table: pa.Table) -> pa.Table:
    """Pairs that share a bucket, of different components, whose cell counts allow a link.

    Counts that differ by more than (x + y) / 9 in total prove that the sets do.
    A row is a set with its buckets of one family, so a pair is compared once
    for all the buckets that it shares there.
    """
    sets, component, tile, low, high, size = (
        table.column(c).to_numpy() for c in ("set_hash", "component", "tile", "low", "high", "size"))
    cells = np.frombuffer(b"".join(table.column("cells").to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
    shared = table.column("buckets").combine_chunks()
    owner = np.repeat(np.arange(len(sets)), shared.value_lengths().to_numpy())
    bucket = np.unique(shared.flatten().to_numpy(), return_inverse=True)[1]
    members = owner[np.argsort(bucket, kind="stable")]
    edges = np.concatenate([[0], np.cumsum(np.bincount(bucket))])
    buckets = np.split(bucket, np.flatnonzero(np.diff(owner)) + 1)
    left, right, met = [], [], np.zeros(len(sets), bool)
    for i, own in enumerate(buckets if len(sets) else []):
        for b in own:
            met[members[edges[b] : edges[b + 1]]] = True
        others = np.flatnonzero(met[i + 1 :]) + i + 1
        met[:] = False
        others = others[component[others] != component[i]]
        if low[i] != high[i]:
            others = others[tile[others] != tile[i]]
        apart = np.abs(cells[others] - cells[i]).sum(axis=1)
        near = others[apart * 9 <= size[others] + size[i]]
        left.append(np.minimum(sets[near], sets[i]))
        right.append(np.maximum(sets[near], sets[i]))
    none = np.zeros(0, np.int64)
    return pa.table({"a": np.concatenate([none, *left]), "b": np.concatenate([none, *right])})


def _near_pairs(buckets: DataFrame, cells: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs of sets that share a bucket, are in different components and may be linked.

    Near copies share many buckets.  Buckets with the same smallest set are a
    family and are compared together, so few pairs are found more than once.
    Large buckets are cut into tiles, and each pair of tiles is a group of its own.
    """
    placed = buckets.join(joined.toDF("set_hash", "component"), "set_hash", "left").withColumn(
        "component", F.coalesce("component", "set_hash"))
    split = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("members"),
             F.min("set_hash").alias("first"))
        .where("least <> most")
        .select("bucket", "first", F.ceil(F.col("members") / TILE_SETS).cast("int").alias("tiles"))
    )
    apart = (
        placed.join(split, "bucket").groupBy("first", "tiles", "set_hash", "component")
        .agg(F.collect_list("bucket").alias("buckets")).checkpoint()
    )
    blocks = max(32, apart.count() // TILE_SETS)
    return (
        apart.join(cells, "set_hash")
        .withColumn("tile", F.pmod(F.xxhash64("set_hash"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other"),
                      "block": F.pmod("first", F.lit(blocks))})
        .drop("first", "tiles")
        .groupBy("block", "low", "high").applyInArrow(_near_counts, "a long, b long").distinct()
    )


def _set_cells(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, owner, grams, sizes, prints in _sets(batch.column("text"), words):
                yield pa.record_batch({
                    "set_hash": pa.array(_as_long(prints)),
                    "cells": pa.array([c.tobytes() for c in _cell_counts(owner, grams, len(sizes))], pa.binary()),
                    "size": pa.array(sizes, pa.int64()),
                })
    return run


def _set_values(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, owner, grams, sizes, prints in _sets(batch.column("text"), words):
                ends = np.cumsum(sizes)
                yield pa.record_batch({
                    "set_hash": pa.array(_as_long(prints)),
                    "grams": pa.array([np.sort(grams[e - n : e]).tobytes() for e, n in zip(ends, sizes)], pa.binary()),
                })
    return run


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose cell counts allow a link."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
                for c in ("cells_a", "cells_b"))
        sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        yield batch.select(["a", "b"]).filter(pa.array(np.abs(x - y).sum(axis=1) * 9 <= sizes))


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _linked(pairs: DataFrame, texts: DataFrame, chosen: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_hash")).distinct()
    sets = join_narrow(texts, chosen.join(wanted, "set_hash", "left_semi").select("id"), "id", "left_semi").mapInArrow(
        _set_values(words), "set_hash long, grams binary").persist(StorageLevel.DISK_ONLY)
    with small_batches(pairs.sparkSession):
        links = (
            pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
            .mapInArrow(_similar(percent), "a long, b long").checkpoint()
        )
    sets.unpersist()
    return links


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of 0.8 or more.

    Returns one row per row of ``docs``: the id column, ``n_shingles`` (size of
    its set) and ``component_id``, the smallest id that links lead to, its own
    included.  Letter case of A-Z is ignored.

    A text without words, or null, has an empty set and is linked with nothing.
    Rows with a null id come back with whatever component their text has.
    Repeated ids are separate rows.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    percent = 80
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    summary = texts.mapInArrow(_summaries(words), f"id {id_type}, n_shingles long, set_hash long").checkpoint()
    total, different = summary.agg(F.sum("n_shingles"), F.approx_count_distinct("set_hash")).first()
    blocks = max(32, (total or 0) // SIGNATURES_PER_GROUP)
    common = common_shingles(texts, words, different)
    buckets = (
        texts.select("text")
        .mapInArrow(_signature_blocks(words, blocks, common), "block long, signatures binary, sets binary")
        .groupBy("block").applyInArrow(_buckets, "bucket long, set_hash long")
        .dropDuplicates(["bucket", "set_hash"]).checkpoint()
    )
    # one text stands for all its copies; only texts in some bucket are fetched
    chosen = (
        summary.join(buckets.select("set_hash").distinct(), "set_hash", "left_semi")
        .groupBy("set_hash").agg(F.min("id").alias("id")).checkpoint()
    )
    cells = join_narrow(texts, chosen.select("id"), "id", "left_semi").mapInArrow(
        _set_cells(words), "set_hash long, cells binary, size long").dropDuplicates(["set_hash"]).checkpoint()
    # first link each bucket's members with its smallest one ...
    hubs = buckets.groupBy("bucket").agg(F.min("set_hash").alias("a"))
    stars = (
        buckets.join(hubs, "bucket").select("a", F.col("set_hash").alias("b")).where("a <> b").distinct()
        .join(cells.toDF("a", "cells_a", "size_a"), "a").join(cells.toDF("b", "cells_b", "size_b"), "b")
        .mapInArrow(_plausible, "a long, b long").checkpoint()
    )
    links = _linked(stars, texts, chosen, words, percent)
    # ... then compare what is still apart
    rest = _near_pairs(buckets, cells, components(links)).join(stars, ["a", "b"], "left_anti")
    joined = components(links.unionAll(_linked(rest, texts, chosen, words, percent)))
    grouped = summary.join(joined.toDF("set_hash", "component"), "set_hash", "left").withColumn(
        "component", F.coalesce("component", "set_hash"))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return similar_documents(load(spark, base_dir, "documents"))
