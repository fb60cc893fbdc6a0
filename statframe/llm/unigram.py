"""Token counts of subword tokenizers.

Pieces never cross from a word into the space after it, so words are counted
one by one and each task remembers the words it has seen.

A sentencepiece model counts by its own rule, whether it merges pairs or picks
the likeliest pieces; its scores mean different things in the two cases.

For a plain list of pieces with log-probabilities, an Aho-Corasick automaton
lists the pieces that end at each character.  Dynamic programming carries the
best score and its piece count.  Ties follow the usual unigram tokenizers: the
piece that begins first wins.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 300_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]*")


class WordCounter:
    """Counts texts word by word; subclasses count a word."""

    def __init__(self):
        self.seen: dict[str, int] = {}

    def word(self, word: str) -> int:
        raise NotImplementedError

    def text(self, text: str) -> int:
        if not text:
            return 0
        total, seen = 0, self.seen
        for word in _WORD.findall(SPACE + text.replace(" ", SPACE)):
            count = seen.get(word)
            if count is None:
                count = self.word(word) if word else 0
                if len(seen) >= REMEMBERED_WORDS:
                    seen.clear()
                if len(word) < 100:
                    seen[word] = count
            total += count
        return total


class ModelCounter(WordCounter):
    """Counts the pieces that a sentencepiece model makes, byte pieces included."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_proto=model)
        for i in range(self.model.get_piece_size()):
            if SPACE in self.model.id_to_piece(i).lstrip(SPACE):
                raise ValueError(f"piece {self.model.id_to_piece(i)!r} crosses words")

    def word(self, word: str) -> int:
        # the model puts the first marker back, except before an empty text
        return len(self.model.encode(word[1:])) if len(word) > 1 else 1


class PieceCounter(WordCounter):
    """Counts the pieces of the best segmentation under (piece, score) pairs.

    Characters that no piece covers become unknown pieces, and neighbouring
    ones count as one.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} crosses words")
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def word(self, word: str) -> int:
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)  # longest first
        # best[i]: score, pieces and whether the last piece is unknown, up to character i
        best = [(0.0, 0, False)]
        for end in range(n):
            top, single = None, False
            for length, score in ending[end]:
                single |= length == 1
                before = best[end + 1 - length]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1, False)
            if not single:
                before = best[end]
                if top is None or before[0] + self.unknown > top[0]:
                    top = (before[0] + self.unknown, before[1] + (not before[2]), True)
            best.append(top)
        return best[n][1]


_counters: dict[int, WordCounter] = {}


def _count(vocabulary: list[tuple[str, float]] | bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_model = isinstance(vocabulary, bytes)
        key = hash(vocabulary if is_model else tuple(vocabulary))
        if key not in _counters:
            _counters.clear()
            _counters[key] = ModelCounter(vocabulary) if is_model else PieceCounter(vocabulary)
        counter = _counters[key]
        for batch in batches:
            yield pa.record_batch({
                "id": batch.column("id"),
                "n_tokens": pa.array([counter.text(t.as_py() or "") for t in batch.column("text")], pa.int64())})
    return run


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]] | bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``n_tokens``.

    ``vocabulary`` is the content of a sentencepiece model file, or a list of
    pieces with their log-probabilities.
    Spaces read as the piece marker and one is put before the text; nothing
    else is normalised.  Null and empty texts have no tokens.  Rows with null or
    repeated ids are counted like any other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_count(vocabulary), f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)


def scored_pieces(path: str) -> list[tuple[str, float]]:
    """Ordinary pieces and scores of a sentencepiece model file.

    Only the scores of a unigram model are log-probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def document_token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all ``documents``; ``tokenizers`` is a folder and defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return token_counts(load(spark, base_dir, "documents"), file.read())
