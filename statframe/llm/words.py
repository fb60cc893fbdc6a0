"""Vectorised word splitting and hashing for Arrow text batches.

Tasks that look at every word of a corpus work on slices of the Arrow buffer
with NumPy.  A slice holds whole texts and about two megabytes, so the memory
of a task does not depend on how many texts its partition has.

Words are maximal runs of bytes other than ASCII white space.  They are
identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_240_817).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        size = max(n, SLICE_BYTES + 1)
        base = np.full(size, _MULTIPLIER if kind == "up" else _INVERSE, np.uint64)
        base[0] = 1
        made = np.cumprod(base)
        if size > 4 * SLICE_BYTES:  # one huge text should not keep its tables alive
            return made
        _powers[kind] = made
    return _powers[kind][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hash the byte spans ``data[starts:ends]``; ``fold`` ignores the case of A-Z."""
    values = (_FOLDED_VALUES if fold else _BYTE_VALUES)[data]
    values *= _power("up", len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts])


@dataclass
class TextSlice:
    """Whole texts of a batch, from row ``first`` on.

    ``data`` are their bytes, ``edges`` the byte positions where texts begin
    (and the end of the last), ``starts`` and ``ends`` the words' byte
    positions, and ``words`` the index of each text's first word (and the
    number of words).
    """

    first: int
    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    @property
    def n(self) -> int:
        return len(self.edges) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.words)

    def owner(self) -> np.ndarray:
        """The text, counted within the slice, of each word."""
        return np.repeat(np.arange(self.n), self.counts())

    def hashes(self, fold: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, fold)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut an Arrow string column into slices of whole texts; null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield slice_of(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def slice_of(first: int, data: np.ndarray, edges: np.ndarray) -> TextSlice:
    inside = ~WHITE_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    inner = edges[(edges > 0) & (edges < len(data))]  # texts touch in the buffer
    begins[inner] = inside[inner]
    stops[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return TextSlice(first, data, edges, starts, ends, np.searchsorted(starts, edges))


def windows(hashes: np.ndarray, part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` words within a text.

    Returns the index of each run's first word and its hash.
    """
    room = part.words[1:][part.owner()] - np.arange(len(hashes))
    at = np.flatnonzero(room >= length)
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        total = total * np.uint64(_MULTIPLIER) + hashes[at + k]
    return at, mix(total)


def distinct_per_text(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the first occurrence of each hash within its text, in order."""
    salted = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    return np.sort(np.unique(salted, return_index=True)[1])


def shingle_sets(part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``length``-word shingles of each text, ignoring the case of A-Z.

    A text with fewer words has its whole word sequence as its one shingle,
    and a text without words has none.  Returns the owning text, ascending,
    and the hash of each shingle.
    """
    hashes, counts = part.hashes(fold=True), part.counts()
    at, grams = windows(hashes, part, length)
    owner = part.owner()[at]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for k in range(length - 1):
            more = counts[short] > k
            word = hashes[np.where(more, part.words[short] + k, 0)]
            total = np.where(more, total * np.uint64(_MULTIPLIER) + word + np.uint64(k + 1), total)
        owner = np.concatenate([owner, short])
        grams = np.concatenate([grams, mix(total + np.uint64(0x5851F42D))])
        order = np.argsort(owner, kind="stable")
        owner, grams = owner[order], grams[order]
    keep = distinct_per_text(owner, grams)
    return owner[keep], grams[keep]


def sums_per_text(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Wrapping 64-bit sums of ``values`` per text; ``owner`` is ascending."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    edges = np.searchsorted(owner, np.arange(n + 1))
    return total[edges[1:]] - total[edges[:-1]]
