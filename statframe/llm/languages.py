"""Language identification by unigram models over one fixed vocabulary.

Each language has its own probabilities for the pieces of a public subword
vocabulary.  A word's probability in a language is summed over every way to
split it into pieces, so no single segmentation has to be right.  A forward
algorithm computes the sum for all words of a batch at once, and the languages
compete by the product over a text's words.

Training is expectation maximisation over the same splits.  Tasks count the
words of their texts and add up expected piece counts, so a round moves one row
per language and piece out of each task, whatever the number of documents.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from .unigram import SPACE, scored_pieces

UNDETERMINED = "und"
ROUNDS = 2
TRAINING_DOCUMENTS = 50_000
SMOOTHING = 0.1
REMEMBERED_WORDS = 200_000
SLICE_CHARS = 1 << 20

_LENGTH_BITS = 10  # a piece's place in the vocabulary and its length share one number
_ASCII_LETTERS = bytes(byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256))


def words_of(text: str) -> list[str]:
    """Lower-case words; ASCII characters other than letters separate them."""
    return text.lower().encode().translate(_ASCII_LETTERS).decode().split()


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class Splits:
    """Every place where a piece fits into some words, written one after the other.

    ``start`` and ``end`` are character positions of the joined words, and word
    ``w`` covers ``edges[w]`` to ``edges[w + 1]``.
    """

    edges: np.ndarray
    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def _log_sums(begin: np.ndarray, depth: np.ndarray, start: np.ndarray, end: np.ndarray, scores: np.ndarray,
              size: int) -> np.ndarray:
    """Log of the summed products over all paths from a word's beginning to each position.

    Edges run from ``start`` to ``end``; ``begin`` marks those that leave a
    word's first position, and ``depth`` is the distance of ``end`` from it.
    """
    sums = np.full((size + 1, scores.shape[1]), -np.inf)
    order = np.lexsort((end, depth))
    begin, start, end, scores = begin[order], start[order], end[order], scores[order]
    cuts = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
    for low, high in zip(cuts[:-1], cuts[1:]):
        paths = np.where(begin[low:high, None], 0.0, sums[start[low:high]]) + scores[low:high]
        ends = end[low:high]
        first = np.flatnonzero(np.concatenate([[True], ends[1:] != ends[:-1]]))
        top = np.maximum.reduceat(paths, first)
        paths = np.exp(paths - np.repeat(top, np.diff(np.append(first, len(ends))), axis=0))
        sums[ends[first]] = top + np.log(np.add.reduceat(paths, first))
    return sums


class Vocabulary:
    """Finds the pieces of a vocabulary in words; a character without a piece is the unknown piece."""

    def __init__(self, pieces: list[str]):
        pieces = [piece for piece in pieces if SPACE not in piece[1:]]
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate(pieces):
            self.automaton.add_word(piece, number << _LENGTH_BITS | len(piece))
        self.automaton.make_automaton()
        self.unknown = len(pieces)
        self.size = len(pieces) + 1

    def splits(self, words: list[str]) -> Splits:
        marked = [SPACE + word for word in words]
        edges = np.concatenate([[0], np.cumsum([len(word) for word in marked])]).astype(np.int64)
        found = np.fromiter(chain.from_iterable(self.automaton.iter("".join(marked))), np.int64).reshape(-1, 2)
        end, piece, length = found[:, 0] + 1, found[:, 1] >> _LENGTH_BITS, found[:, 1] & (1 << _LENGTH_BITS) - 1
        single = np.zeros(edges[-1] + 1, bool)
        single[end[length == 1]] = True
        bare = np.flatnonzero(~single[1:]) + 1
        end = np.concatenate([end, bare])
        start = np.concatenate([end[: len(length)] - length, bare - 1])
        piece = np.concatenate([piece, np.full(len(bare), self.unknown)])
        return Splits(edges, np.searchsorted(edges, end) - 1, start, end, piece)


def _forward(splits: Splits, scores: np.ndarray) -> np.ndarray:
    base = splits.edges[splits.word]
    return _log_sums(splits.start == base, splits.end - base, splits.start, splits.end, scores, int(splits.edges[-1]))


def _backward(splits: Splits, scores: np.ndarray) -> np.ndarray:
    """The same sums from each position to the end of its word."""
    size, last = int(splits.edges[-1]), splits.edges[splits.word + 1]
    return _log_sums(splits.end == last, last - splits.start, size - splits.end, size - splits.start, scores, size)[::-1]


def word_scores(vocabulary: Vocabulary, log_probability: np.ndarray, words: list[str]) -> np.ndarray:
    """Log-probability of each word in each language, summed over its splits."""
    splits = vocabulary.splits(words)
    return _forward(splits, log_probability[splits.piece])[splits.edges[1:]]


def expected_pieces(vocabulary: Vocabulary, log_probability: np.ndarray, counts: dict[str, int]) -> np.ndarray:
    """How often each piece is expected in ``counts`` words of one language."""
    splits = vocabulary.splits(list(counts))
    scores = log_probability[splits.piece][:, None]
    ahead, behind = _forward(splits, scores)[:, 0], _backward(splits, scores)[:, 0]
    before = np.where(splits.start == splits.edges[splits.word], 0.0, ahead[splits.start])
    after = np.where(splits.end == splits.edges[splits.word + 1], 0.0, behind[splits.end])
    share = np.exp(before + scores[:, 0] + after - ahead[splits.edges[1:]][splits.word])
    weight = np.fromiter(counts.values(), np.float64, len(counts))
    return np.bincount(splits.piece, share * weight[splits.word], vocabulary.size)


@dataclass
class LanguageModel:
    """Languages in alphabetical order, their log shares, and log-probabilities by piece and language."""

    pieces: list[str]
    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray


def _expect(pieces: list[str], model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(pieces)
        counts: dict[str, Counter] = {}
        totals: dict[str, np.ndarray] = {}

        def flush() -> None:
            for language, words in counts.items():
                if not words:
                    continue
                known = np.zeros(vocabulary.size) if model is None else (
                    model.log_probability[:, model.languages.index(language)])
                totals[language][: vocabulary.size] += expected_pieces(vocabulary, known, words)
                words.clear()

        for batch in batches:
            for language, text in zip(batch.column("lang"), batch.column("text")):
                language = language.as_py()
                words = counts.setdefault(language, Counter())
                words.update(words_of(text.as_py()))
                totals.setdefault(language, np.zeros(vocabulary.size + 1))[-1] += 1
                if len(words) > REMEMBERED_WORDS:
                    flush()
        flush()
        for language, total in totals.items():  # the last entry counts documents
            used = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([language] * len(used)), "piece": pa.array(used),
                                   "n": pa.array(total[used])})
    return run


def fit_languages(docs: DataFrame, pieces: list[str], text_col: str = "text", lang_col: str = "lang",
                  rounds: int = ROUNDS, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn each language's piece probabilities from labelled documents.

    About ``documents`` of them are enough for the size of a vocabulary; a hash
    of the text picks them if there are more.  Rows with a null text or language
    are left out.  The model holds one number per language and piece.  The
    first round starts from equal probabilities.
    """
    pieces = [piece for piece in pieces if SPACE not in piece[1:]]
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    share = documents / max(labelled.select("lang").count(), 1)
    rows = labelled.where(F.col("text").isNotNull())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)) < int(share * 1_000_000_000))
    model = None
    for _ in range(rounds):
        partial = rows.mapInArrow(_expect(pieces, model), "lang string, piece long, n double")
        sums = partial.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        languages = sorted(sums["lang"].unique())
        table = np.zeros((len(pieces) + 2, len(languages)))
        table[sums["piece"], np.searchsorted(languages, sums["lang"])] = sums["n"]
        expected = table[:-1] + SMOOTHING
        model = LanguageModel(pieces, languages, np.log(table[-1] / table[-1].sum()),
                              np.log(expected / expected.sum(axis=0)))
    return model


def _slices(column: pa.Array) -> Iterator[list[str | None]]:
    texts, size = [], 0
    for text in column:
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= SLICE_CHARS:
            yield texts
            texts, size = [], 0
    yield texts


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.pieces)
        places: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            predicted, certainty = [], []
            for texts in _slices(batch.column("text")):
                if len(places) > REMEMBERED_WORDS:
                    places, scores = {}, scores[:0]
                found = [words_of(text) if model.languages and has_letters(text) else [] for text in texts]
                new = list(set().union(*found).difference(places))
                if new:
                    places.update(zip(new, range(len(places), len(places) + len(new))))
                    scores = np.concatenate([scores, word_scores(vocabulary, model.log_probability, new)])
                for words in found:
                    if not words:
                        predicted.append(UNDETERMINED)
                        certainty.append(0.0)
                        continue
                    at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
                    total = model.prior + scores[at].sum(axis=0)
                    best = int(total.argmax())
                    predicted.append(model.languages[best])
                    certainty.append(1.0 / float(np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["text"]).columns, pa.array(predicted, pa.string()), pa.array(certainty, pa.float64())],
                names=[*batch.drop_columns(["text"]).schema.names, "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the language's posterior probability.

    A text that is null or has no letters is ``und`` with score 0, and so is
    every text if the model knows no language.  Ties go to the first language
    in alphabetical order.  Repeated rows and null ids are kept.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_predict(model), f"id {rows.schema['id'].dataType.simpleString()}, "
                                            "lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Predict the language of all ``documents``, learning from three quarters of them.

    ``held_out`` marks the quarter, chosen by a hash of the id, that the model
    never saw.  ``tokenizers`` is a folder and defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = load(spark, base_dir, "documents")
    model = fit_languages(docs.where(~held_out), [piece for piece, _ in scored_pieces(path)])
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
