"""Passages that documents repeat from earlier documents, exact or edited.

A passage is found in three steps:

1. Seeds.  Every run of eight or 16 words that two or more documents have is a
   seed.  Every occurrence is matched with the smallest document that has it,
   which keeps the matches linear in the occurrences however common a passage
   is.  Runs of eight find edited passages.  In passages made of frequent lines
   they lead to the earliest documents with those lines; runs of 16 lead to
   documents with a stretch that counts, so every word of an exact copy is found.
2. Chains.  Matches between two documents that keep their order are chained;
   gaps cost a tenth of a point per word.  A Fenwick tree over positions finds
   each match's best predecessor.
3. Alignment.  Chains are aligned word by word and extended at both ends for as
   long as at least four in five words agree.

Stretches of a document that come from different earlier documents and touch
are one passage, and count when they have ``min_words`` words or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources.tables import load
from .batches import brief_shuffles, join_narrow, small_batches
from .words import SLICE_BYTES, TextSlice, mix, text_slices, windows

SEED_WORDS = 8
GAP_COST = 0.1
MISMATCH_COST = 4  # against 1 per equal word: four in five have to agree
MAX_EXTENSION = 64
JOIN_GAP = 6
MIN_ALIGNED = 16
SEED_LENGTHS = (SEED_WORDS, MIN_ALIGNED)
KEY_WORDS = 4
CHARS_PER_BLOCK = 12_000_000


def _smallest_keys(hashes: np.ndarray, part: TextSlice, length: int) -> np.ndarray:
    """For each run of ``length`` words, the smallest hash of ``KEY_WORDS`` words in a row within it.

    Equal runs have the same key, and runs that follow each other mostly share theirs.
    """
    keys = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    at, found = windows(hashes, part, KEY_WORDS)
    keys[at] = found
    smallest, reach = keys, 1
    while reach < length - KEY_WORDS + 1:
        step = min(reach, length - KEY_WORDS + 1 - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    return smallest


def _runs(blocks: int, length: int):
    """Hash all runs of ``length`` words and deal them over blocks, a few bytes for each run.

    Runs that follow each other mostly go to one block, so a long copy is found there in few pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), 3 * SLICE_BYTES):
                hashes, owners = part.hashes(fold=True), part.owner()
                ids = batch.column("id").slice(part.first, part.n)
                at, runs = windows(hashes, part, length)
                if not len(at):
                    continue
                keys = mix(_smallest_keys(hashes, part, length)[at])
                block = (((keys >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int32)
                groups = batch.column("part").slice(part.first, part.n).to_numpy()
                order = np.argsort(block, kind="stable")
                cuts = [*np.flatnonzero(np.diff(block[order], prepend=-1)).tolist(), len(order)]
                for i, j in zip(cuts, cuts[1:]):
                    own = order[i:j]
                    texts, counts = np.unique(owners[at[own]], return_counts=True)
                    steps = np.diff(at[own], prepend=0).astype(np.uint32)
                    yield pa.record_batch({
                        "block": pa.array([block[own[0]]], pa.int32()),
                        "ids": pa.array([ids.take(pa.array(texts)).to_pylist()], pa.list_(ids.type)),
                        "texts": pa.array([np.stack([counts, part.words[texts], groups[texts]]).astype(np.int32).tobytes()], pa.binary()),
                        # the high bytes of the steps are mostly zero and compress well side by side
                        "steps": pa.array([steps.view(np.uint8).reshape(-1, 4).T.tobytes()], pa.binary()),
                        "runs": pa.array([runs[own].astype(np.uint32).tobytes()], pa.binary()),
                    })
    return run


def _matches(table: pa.Table) -> pa.Table:
    """Match the occurrences of each run with the smallest document that has it.

    The low half of a hash tells the runs of a block apart; alignment sorts out
    the rare mix-up.  Returns one row per ``part`` of later documents.  It lists
    pairs of documents, the number of stretches of each pair (``sizes``), and
    for each stretch the places of its first match and how many follow each
    other (``stretches``).
    """
    ids = pa.chunked_array([c.flatten() for c in table.column("ids").chunks]).combine_chunks()
    ranks = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.uint64)
    counts, parts, at = [], [], []
    for texts, steps in zip(table.column("texts"), table.column("steps")):
        n, begin, part = np.frombuffer(texts.as_buffer(), np.int32).reshape(3, -1)
        step = np.ascontiguousarray(np.frombuffer(steps.as_buffer(), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
        counts.append(n)
        parts.append(part)
        at.append((np.cumsum(step, dtype=np.int64) - np.repeat(begin, n)).astype(np.int32))
    text, at = np.repeat(np.arange(len(ids), dtype=np.int32), np.concatenate(counts)), np.concatenate(at)
    runs = np.concatenate([np.frombuffer(r.as_buffer(), np.uint32) for r in table.column("runs")])
    key = (runs.astype(np.uint64) << np.uint64(32)) | ranks[text]
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, (key[1:] >> np.uint64(32)) != (key[:-1] >> np.uint64(32))))
    origin = np.repeat(first, np.diff(np.append(first, len(key))))
    later = np.flatnonzero(key != key[origin])
    a, b = order[origin[later]], order[later]
    part, pair = np.concatenate(parts)[text[b]], (ranks[text[b]] << np.uint64(32)) | ranks[text[a]]
    order = np.lexsort((at[b], at[b] - at[a], pair, part))
    a, b, part, pair = a[order], b[order], part[order], pair[order]
    x, y = at[a], at[b]
    new_pair = _changes(pair)
    begins = np.flatnonzero(new_pair | _changes(y - x) | np.append(True, y[1:] != y[:-1] + 1)[: len(y)])
    stretches = np.stack([x[begins], y[begins], np.diff(np.append(begins, len(y)))], axis=1).astype(np.int32)
    pairs = np.flatnonzero(new_pair)
    sizes = np.diff(np.append(np.searchsorted(begins, pairs), len(begins))).astype(np.int32)
    cuts = np.flatnonzero(_changes(part[pairs]))
    edges = np.append(cuts, len(pairs)).astype(np.int32)
    bounds = np.append(0, np.cumsum(sizes))[edges]
    return pa.table({
        "part": pa.array(part[pairs[cuts]], pa.int32()),
        "a": pa.ListArray.from_arrays(edges, ids.take(pa.array(text[a[pairs]]))),
        "b": pa.ListArray.from_arrays(edges, ids.take(pa.array(text[b[pairs]]))),
        "sizes": pa.array([sizes[i:j].tobytes() for i, j in zip(edges, edges[1:])], pa.binary()),
        "stretches": pa.array([stretches[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary()),
    })


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _thinned(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leave out matches whose words the matches around them cover."""
    shift = y.astype(np.int64) - x
    order = np.lexsort((y, shift))
    x, y, shift = x[order], y[order], shift[order]
    follows = (shift[1:] == shift[:-1]) & (y[1:] - y[:-1] <= 1)
    begins = np.flatnonzero(np.append(True, ~follows))
    offset = y - np.repeat(y[begins], np.diff(np.append(begins, len(y))))
    fresh = np.append(True, (shift[1:] != shift[:-1]) | (y[1:] != y[:-1]))
    keep = fresh & ((offset % SEED_WORDS == 0) | np.append(~follows, True))
    return x[keep], y[keep]


def best_chains(x: np.ndarray, y: np.ndarray) -> Iterator[list[int]]:
    """Chain matches (``x[i]``, ``y[i]``), best first; each match is used once.

    A match extends a chain that ends before it in both documents when that
    scores more than a new chain does.
    """
    order = np.lexsort((y, x))
    ranks = np.searchsorted(np.unique(y), y) + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (int(ranks.max(initial=0)) + 1)
    score, before = np.zeros(len(x)), np.full(len(x), -1)
    waiting: list[int] = []

    def enter(i: int) -> None:
        value, r = (score[i] + GAP_COST * (int(x[i]) + int(y[i])), i), int(ranks[i])
        while r < len(tree):
            if value > tree[r]:
                tree[r] = value
            r += r & -r

    for i in order.tolist():
        if waiting and x[waiting[0]] < x[i]:
            for k in waiting:
                enter(k)
            waiting = []
        best, r = (-np.inf, -1), int(ranks[i]) - 1
        while r:
            best = max(best, tree[r])
            r -= r & -r
        gain = best[0] - GAP_COST * (int(x[i]) + int(y[i]))
        score[i] = SEED_WORDS + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
        waiting.append(i)
    free = np.ones(len(x), bool)
    for i in np.argsort(-score, kind="stable").tolist():
        chain = []
        while i >= 0 and free[i]:
            free[i] = False
            chain.append(i)
            i = int(before[i])
        if chain:
            yield chain[::-1]


def _chains(table: pa.Table) -> pa.Table:
    """Chain the matches of each pair of documents in a part of the later documents.

    ``low`` and ``high`` bound the words of ``a`` that alignment can look at; chains count from ``low``.
    """
    a, b = (pa.chunked_array([c.flatten() for c in table.column(name).chunks]).combine_chunks() for name in ("a", "b"))
    sizes, stretches = (np.concatenate([np.frombuffer(part.as_buffer(), np.int32) for part in table.column(name)])
                        for name in ("sizes", "stretches"))
    ranks = [pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64) for ids in (a, b)]
    pair, of = (ranks[0] << 32) | ranks[1], np.repeat(np.arange(len(a)), sizes)
    order = np.argsort(pair[of], kind="stable")
    of, stretches = of[order], stretches.reshape(-1, 3)[order]
    cuts, chained, low, high = np.flatnonzero(_changes(pair[of])), [], [], []
    for i, j in zip(cuts, np.append(cuts[1:], len(of))):
        x, y, n = stretches[i:j].T
        within = np.arange(n.sum(), dtype=np.int32) - np.repeat(np.cumsum(n) - n, n).astype(np.int32)
        x, y = _thinned(np.repeat(x, n) + within, np.repeat(y, n) + within)
        low.append(max(int(x.min()) - MAX_EXTENSION, 0))
        high.append(int(x.max()) + SEED_WORDS + MAX_EXTENSION)
        chained.append([np.stack([x[chain] - low[-1], y[chain]]).astype(np.int32).tobytes() for chain in best_chains(x, y)])
    rows = pa.array(of[cuts], pa.int64())
    return pa.table({"a": a.take(rows), "b": b.take(rows), "low": pa.array(low, pa.int32()), "high": pa.array(high, pa.int32()),
                     "chains": pa.array(chained, pa.list_(pa.binary()))})


def _reach(x: np.ndarray, y: np.ndarray) -> int:
    """How far two word sequences stay alike from their beginning."""
    n = min(len(x), len(y), MAX_EXTENSION)
    if not n:
        return 0
    total = np.cumsum(np.where(x[:n] == y[:n], 1, -MISMATCH_COST))
    best = int(total.argmax())
    return best + 1 if total[best] > 0 else 0


def _alike(x: np.ndarray, y: np.ndarray) -> int:
    """Equal words of two short sequences, in order (their longest common subsequence)."""
    if len(x) == len(y) and (same := int((x == y).sum())) * 5 >= len(x) * 4:
        return same
    row = np.zeros(len(y) + 1, np.int64)
    for word in x:
        row = np.maximum.accumulate(np.maximum(row, np.concatenate([[0], row[:-1] + (y == word)])))
    return int(row[-1])


def align(x: np.ndarray, y: np.ndarray, chain: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Align two word sequences along a chain of common seeds.

    Returns stretches (begin in x, end in x, begin in y, end in y) in which at
    least four in five words agree.
    """
    found = []
    for i, j in chain.T.tolist():
        if i + SEED_WORDS > len(x) or j + SEED_WORDS > len(y) or (x[i : i + SEED_WORDS] != y[j : j + SEED_WORDS]).any():
            continue  # another row with the same id
        here = [i, i + SEED_WORDS, j, j + SEED_WORDS]
        if found:
            last = found[-1]
            gap_x, gap_y = i - last[1], j - last[3]
            if gap_x == gap_y and gap_x <= 0:
                last[1], last[3] = here[1], here[3]
                continue
            if gap_x >= 0 and gap_y >= 0 and 5 * _alike(x[last[1] : i], y[last[3] : j]) >= 4 * max(gap_x, gap_y) - 5:
                last[1], last[3] = here[1], here[3]
                continue
        found.append(here)
    for part in found:
        right = _reach(x[part[1] :], y[part[3] :])
        left = _reach(x[: part[0]][::-1], y[: part[2]][::-1])
        part[:] = [part[0] - left, part[1] + right, part[2] - left, part[3] + right]
    return [tuple(part) for part in found]


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, begins, ends = [], [], []
        columns = (batch.column(c) for c in ("words_a", "words_b", "chains"))
        for row, (x, y, chains) in enumerate(zip(*columns)):
            x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
            for chain in chains.as_py():
                for _, _, begin, end in align(x, y, np.frombuffer(chain, np.int32).reshape(2, -1)):
                    if end - begin >= MIN_ALIGNED:
                        rows.append(row)
                        begins.append(begin)
                        ends.append(end)
        at = pa.array(rows, pa.int64())
        yield pa.record_batch({"id": batch.column("b").take(at), "source": batch.column("a").take(at),
                               "begin": pa.array(begins, pa.int32()), "end": pa.array(ends, pa.int32())})


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            short = (part.hashes(fold=True) >> np.uint64(32)).astype(np.uint32)
            yield pa.record_batch({
                "id": batch.column("id").slice(part.first, part.n),
                "words": pa.array([short[i:j].tobytes() for i, j in zip(part.words, part.words[1:])], pa.binary()),
            })


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Passages of ``min_words`` words or more that an earlier document has as well.

    Documents are ordered by id, and the smallest that has a passage keeps it.
    Returns, per passage: the id column, ``begin`` and ``end`` (word positions,
    counted from 0 over runs of characters other than ASCII white space) and
    ``sources``, the ids of earlier documents it was matched with.

    Rows with a null id or null, empty or short text have no passages.  Rows
    that share an id count as one document.  Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    blocks = max(32, (texts.agg(F.sum(F.length("text"))).first()[0] or 0) * len(SEED_LENGTHS) // CHARS_PER_BLOCK)
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    # the runs take more room than the texts, so each length is matched and freed before the next
    with brief_shuffles(spark):
        matches = reduce(DataFrame.unionAll, [
            dealt.mapInArrow(_runs(blocks, length), f"block int, ids array<{kind}>, texts binary, steps binary, runs binary")
            .groupBy("block").applyInArrow(_matches, f"part int, a array<{kind}>, b array<{kind}>, sizes binary, stretches binary").checkpoint()
            for length in SEED_LENGTHS])
        chains = matches.groupBy("part").applyInArrow(
            _chains, f"a {kind}, b {kind}, low int, high int, chains array<binary>").checkpoint()
    wanted = chains.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    words = (
        join_narrow(texts, wanted, "id", "left_semi").mapInArrow(_word_hashes, f"id {kind}, words binary")
        .persist(StorageLevel.DISK_ONLY)
    )
    with small_batches(spark), brief_shuffles(spark):
        stretches = (
            chains.join(words.toDF("a", "words_a"), "a")
            .select("a", "b", "chains", F.expr("substring(words_a, 4 * low + 1, 4 * (high - low))").alias("words_a"))
            .join(words.toDF("b", "words_b"), "b")
            .mapInArrow(_aligned, f"id {kind}, source {kind}, begin int, end int")
            .checkpoint()
        )
    words.unpersist()
    # a stretch starts a passage unless an earlier one reaches it
    reach = F.expr("max(end) over (partition by id order by begin, end, source rows between unbounded preceding and 1 preceding)")
    starts = stretches.withColumn("fresh", (F.col("begin") > F.coalesce(reach, F.lit(-1000)) + JOIN_GAP).cast("int"))
    passage = F.expr("sum(fresh) over (partition by id order by begin, end, source rows unbounded preceding)")
    return (
        starts.withColumn("passage", passage).groupBy("id", "passage")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.sort_array(F.collect_set("source")).alias("sources"))
        .where(F.col("end") - F.col("begin") >= min_words)
        .select(F.col("id").alias(id_col), "begin", "end", "sources")
    )


def _without(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, column = batch.schema.get_field_index(text_col), batch.column(text_col)
            texts = []
            for part in text_slices(column):
                for k, spans in enumerate(batch.column("_spans").slice(part.first, part.n)):
                    if not spans.is_valid:
                        texts.append(column[part.first + k].as_py())
                        continue
                    text = part.data[part.edges[k] : part.edges[k + 1]].tobytes()
                    starts, at, kept = part.starts[part.words[k] : part.words[k + 1]] - part.edges[k], 0, []
                    for begin, end in sorted((s["begin"], s["end"]) for s in spans.as_py()):
                        if begin < len(starts):
                            kept.append(text[at : starts[begin]])
                            at = starts[end] if end < len(starts) else len(text)
                    texts.append(b"".join([*kept, text[at:]]).decode())
            yield batch.set_column(place, text_col, pa.array(texts, pa.string())).drop_columns(["_spans"])
    return run


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut ``passages`` out of the texts of ``docs``; all other columns stay as they are."""
    spans = passages.groupBy(id_col).agg(F.collect_list(F.struct("begin", "end")).alias("_spans"))
    return join_narrow(docs, spans, id_col, "left").select(*docs.columns, "_spans").mapInArrow(_without(text_col), docs.schema)


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that ``documents`` repeat from earlier ones."""
    return repeated_passages(load(spark, base_dir, "documents"))
