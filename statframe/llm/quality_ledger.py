"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a new policy (a choice of rules that reject)
costs one bitwise test per document and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from .words import TextSlice, distinct_per_text, mix, span_hashes, text_slices, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letterless_words", "n_capitals", "n_letters")

# Each rule's bit is its place in this list; add new rules at the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "letterless_words": "10 * n_letterless_words > 3 * n_words",
    "shouting": "2 * n_capitals > n_letters",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_BYTES = np.arange(256)
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_LETTERS = _CAPITALS | ((_BYTES >= 97) & (_BYTES <= 122))
_WORDLIKE = _LETTERS | (_BYTES >= 128)
_CODE_POINTS = (_BYTES & 0xC0) != 0x80


def _between(flags: np.ndarray, edges_from: np.ndarray, edges_to: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[edges_to] - total[edges_from]


def _line_counts(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per text, and how many of them equal an earlier one."""
    breaks = np.union1d(np.flatnonzero(part.data == 10), part.edges[1:-1] - 1)
    starts = np.concatenate([[0], breaks + 1])
    # a line ends before its \n, or with its text
    ends = np.concatenate([breaks, [len(part.data)]])
    cut = np.isin(ends, part.edges[1:-1] - 1) & (part.data[np.minimum(ends, len(part.data) - 1)] != 10)
    ends = ends + cut
    filled = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(part.edges, starts, side="right") - 1
    first = distinct_per_text(owner, span_hashes(part.data, starts, ends))
    lines = np.bincount(owner, minlength=part.n)
    return lines, lines - np.bincount(owner[first], minlength=part.n)


def _repeated_words(part: TextSlice, length: int = 3) -> np.ndarray:
    """Words of each text inside a ``length``-word window that the text has twice."""
    at, grams = windows(part.hashes(), part, length)
    owner = part.owner()
    salted = grams ^ mix(owner[at].astype(np.uint64) + np.uint64(1))
    _, which, counts = np.unique(salted, return_inverse=True, return_counts=True)
    again = at[counts[which] > 1]
    covered = np.zeros(len(owner), bool)
    for k in range(length):
        covered[again + k] = True
    return np.bincount(owner[covered], minlength=part.n)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            begin, end = part.edges[:-1], part.edges[1:]
            lines, repeated_lines = _line_counts(part) if len(part.data) else (np.zeros(part.n, int),) * 2
            owner = part.owner()
            letterless = _between(_WORDLIKE[part.data], part.starts, part.ends) == 0
            counts = {
                "n_words": part.counts(),
                "word_chars": np.bincount(owner, _between(_CODE_POINTS[part.data], part.starts, part.ends),
                                          part.n).astype(np.int64),
                "n_symbols": _between(_SYMBOLS[part.data], begin, end),
                "n_dup_lines": repeated_lines,
                "n_repeat_words": _repeated_words(part),
                "n_lines": lines,
                "n_letterless_words": np.bincount(owner[letterless], minlength=part.n),
                "n_capitals": _between(_CAPITALS[part.data], begin, end),
                "n_letters": _between(_LETTERS[part.data], begin, end),
            }
            yield pa.record_batch(
                {"id": batch.column("id").slice(part.first, part.n)}
                | {name: pa.array(counts[name].astype(np.int64)) for name in MEASURES})


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: Mapping[str, str] = RULES) -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, a bitmask of failed rules.

    Words are runs of characters other than ASCII white space.  A null or empty
    text has no words and zeros everywhere.  Rows with null or repeated ids are
    kept as they are; other columns of ``docs`` are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    measured = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _measure, f"id {id_type}, " + ", ".join(f"{name} long" for name in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, rule in enumerate(rules.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures).withColumnRenamed("id", id_col)


def policy_mask(policy: str, rules: Mapping[str, str] = RULES) -> int:
    """The bits that reject a document under ``policy``."""
    return sum(1 << list(rules).index(name) for name in POLICIES[policy])


def rejected(policy: str) -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablations(ledger: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """For each policy and rule: documents that fail it, and those that only it rejects.

    The ledger is first counted by bitmask, so the work after one aggregation
    depends on the number of rules and not on the number of documents.
    """
    masks = ledger.groupBy("failures").count()
    rows = [(policy, rule, 1 << list(RULES).index(rule), policy_mask(policy))
            for policy, names in policies.items() for rule in names]
    choices = ledger.sparkSession.createDataFrame(rows, "policy string, rule string, bit long, mask long")
    return (
        masks.join(F.broadcast(choices), F.col("failures").bitwiseAND(F.col("bit")) != 0, "right")
        .groupBy("policy", "rule").agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failures").bitwiseAND(F.col("mask")) == F.col("bit"), F.col("count"))),
                       F.lit(0)).alias("n_only_this"))
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and verdicts of all ``documents`` under the current policy."""
    return quality_ledger(load(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected("base").alias("base_failed"), (~rejected("v1")).alias("kept"), "failures")
