"""Resampling against a plain reading of the rule, and running CRCs against zlib."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from statframe.llm import resampling as R

from ..conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _grams(text, longest):
    words = WORD.findall((text or "").translate(CAPITALS))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in range(1, longest + 1)
                        for i in range(len(words) - n + 1)]


def _expected(docs, target, longest=1, buckets=10_000, min_words=20, percent=10):
    found = [(doc_id, *_grams(text, longest)) for doc_id, text in docs]
    s = Counter(code % buckets for _, _, codes in found for code in codes)
    t = Counter(code % buckets for text in target for code in _grams(text, longest)[1])
    all_s, all_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    rows, ranked = [], []
    for doc_id, n_words, codes in found:
        weight = sum(gain[code % buckets] for code in codes) // len(codes) if codes else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(codes), weight, score))
        if n_words >= min_words:
            ranked.append((-score, math.inf if doc_id is None else doc_id, rows[-1]))
    drawn = [row for _, _, row in sorted(ranked, key=lambda r: r[:2])[: percent * len(ranked) // 100]]
    return Counter(rows), list(enumerate(drawn, 1))


def _check(got: pd.DataFrame, want, drawn):
    rows = [tuple(None if pd.isna(v) else int(v) for v in row) for row in got.itertuples(index=False, name=None)]
    assert Counter(row[:4] for row in rows) == want
    assert sorted((row[4], row[:4]) for row in rows if row[4] is not None) == drawn


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_like_the_benchmark(spark, scale):
    docs = pd.read_parquet(f"{data_dir(scale)}/documents.parquet")
    target = pd.read_parquet(f"{data_dir(scale)}/benchmark.parquet")["text"]
    got = R.benchmark_like_documents(spark, data_dir(scale)).toPandas()
    _check(got, *_expected(list(zip(docs["doc_id"], docs["text"])), target))


def test_longer_runs_ties_and_odd_rows(spark):
    # made-up texts; equal texts differ in score only by their ids
    texts = [None, "", "--", "One two, three", "É é ünd 12", "w" * 5000, "a b c d e f", "a b c d e f"]
    rows = [(i, texts[i % len(texts)], "x") for i in range(64)] + [(7, "a b c d e f", "x")] * 4 + [(None, "a b c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    target = ["A b c", None, "two three"]
    wanted = spark.createDataFrame(list(enumerate(target)), "item_id long, text string")
    got = R.resample(docs, wanted, max_words=3, buckets=50, min_words=2, percent=40).toPandas()
    _check(got, *_expected([row[:2] for row in rows], target, 3, 50, 2, 40))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert R.resample(none, some, target_id="doc_id").count() == 0
    assert R.resample(some, none, target_id="doc_id").count() == 1


def test_crc_of_runs_follows_from_prefixes():
    rng = np.random.default_rng(3)
    texts = [" ".join("".join(map(chr, rng.integers(97, 123, n))) for n in rng.integers(1, 300, 40)) for _ in range(5)]
    codes = R.PrefixCodes(texts)
    for length in (1, 2, 7, 40, 41):
        owner, got = codes.runs(length)
        want = [(i, zlib.crc32(" ".join(text.split()[k : k + length]).encode()))
                for i, text in enumerate(texts) for k in range(41 - length)]
        assert list(zip(owner, got)) == want
