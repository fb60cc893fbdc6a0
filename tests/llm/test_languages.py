"""Language identification: sums over splits against enumeration, and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest

from statframe.llm import languages as L

from ..conftest import data_dir

PIECES = ["▁", "a", "b", "ab", "▁a", "ba", "bab", "▁ab"]


def _splits(word, pieces):
    """All ways to cut ``word`` into pieces; a character that is no piece stands alone."""
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in pieces or size == 1:
            for rest in _splits(word[size:], pieces):
                yield [pieces.index(word[:size]) if word[:size] in pieces else len(pieces), *rest]


def test_scores_sum_over_all_splits():
    table = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES) + 1), 3).T)
    words = ["ab", "a", "babab", "xaby", "abababa", "xx"]
    got = L.word_scores(L.Vocabulary(PIECES), table, words)
    want = [np.log(sum(np.exp(table[split].sum(axis=0)) for split in _splits("▁" + word, PIECES))) for word in words]
    assert np.allclose(got, want)


def test_expected_pieces_weigh_all_splits():
    table = np.log(np.random.default_rng(2).dirichlet(np.ones(len(PIECES) + 1)))
    counts = {"abab": 3, "bx": 1, "a": 2}
    want = np.zeros(len(PIECES) + 1)
    for word, n in counts.items():
        found = [(np.exp(table[split].sum()), split) for split in _splits("▁" + word, PIECES)]
        for weight, split in found:
            np.add.at(want, split, n * weight / sum(w for w, _ in found))
    assert np.allclose(L.expected_pieces(L.Vocabulary(PIECES), table, counts), want)


def test_very_long_words_neither_vanish_nor_overflow():
    table = np.log(np.full((len(PIECES) + 1, 2), 1e-6))
    score = L.word_scores(L.Vocabulary(PIECES), table, ["ab" * 20_000])
    assert np.isfinite(score).all() and (score < -100_000).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_documents(spark, scale):
    docs = pd.read_parquet(f"{data_dir(scale)}/documents.parquet")
    got = L.document_languages(spark, data_dir(scale)).toPandas()
    assert sorted(got["doc_id"]) == sorted(docs["doc_id"])
    assert got["score"].between(0, 1).all()
    assert (got["held_out"] == [zlib.crc32(str(i).encode()) % 4 == 2 for i in got["doc_id"]]).all()
    both = got.merge(docs, on="doc_id")
    letters = both["text"].map(L.has_letters)
    assert ((both["lang_pred"] == "und") == ~letters).all()
    unseen = both[letters & both["held_out"] & both["lang"].notna()]
    assert len(unseen) > 100 and (unseen["lang"] == unseen["lang_pred"]).mean() > 0.98


def test_odd_rows_and_empty_tables(spark):
    # made-up texts in two made-up languages
    rows = [(1, "aba ab", "x"), (2, "bab ba", "y"), (3, None, "x"), (4, "12 !", "y"), (5, "ab", None), (None, "ba", "y"),
            (5, "ab", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = L.fit_languages(docs, PIECES)
    got = L.predict_languages(docs.withColumn("score", docs["lang"]), model).collect()
    assert [(r["doc_id"], r["lang_pred"]) for r in got] == [
        (1, "x"), (2, "y"), (3, "und"), (4, "und"), (5, "x"), (None, "y"), (5, "x")]
    some = L.fit_languages(docs.union(docs).union(docs), PIECES, documents=6)
    assert set(some.languages) <= {"x", "y"}
    nothing = L.fit_languages(docs.where("false"), PIECES)
    assert {r["lang_pred"] for r in L.predict_languages(docs, nothing).collect()} == {"und"}
    assert L.predict_languages(docs.where("false"), model).count() == 0
