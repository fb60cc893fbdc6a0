"""Fill-in-the-middle training examples, assembled by a secondary sort.

A document is cut between units (a word with the white space before it) into a
prefix, a middle and a suffix, and the three are written in another order with
a mark before each.  Cutting turns every document into pieces of bounded size
that know their place in the output.  One shuffle brings the pieces of a
document together, and sorting within partitions puts them in order, so texts
of any length stream through a task piece by piece.

``restored`` reads that stream back: the marks tell which part a piece belongs
to, and a second sort of the same partitions gives the original order without
another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from .words import TextSlice, text_slices

MARKS = {"prefix": b"<P>", "middle": b"<M>", "suffix": b"<S>"}
ORDERS = {"plain": (), "psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PIECE_BYTES = 1 << 16

_FACTS = "n long, form string, prefix_chars long, middle_chars long"
_END = len(MARKS)  # sorts after every part of a document


def _unit_end(part: TextSlice, text: int, units: int) -> int:
    """Where the first ``units`` units of a text end."""
    words = part.words[text + 1] - part.words[text]
    if units == 0:
        return int(part.edges[text])
    return int(part.ends[part.words[text] + units - 1] if units <= words else part.edges[text + 1])


def _units(part: TextSlice, text: int) -> int:
    """Words of a text, and one more unit for white space after the last."""
    words = int(part.words[text + 1] - part.words[text])
    return words + (_unit_end(part, text, words) < part.edges[text + 1])


def _cut(seed: int, share: int, spm_share: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").cast(pa.string()).fill_null("").to_pylist()
            for part in text_slices(batch.column("text")):
                chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                source, facts, places, pieces = [], [], [], []
                for text in range(part.n):
                    begin, end = int(part.edges[text]), int(part.edges[text + 1])
                    digest = hashlib.sha256(f"{seed}:{ids[part.first + text]}".encode()).hexdigest()
                    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
                    n = _units(part, text)
                    data = part.data[begin:end].tobytes()
                    if not data or h3 % 100 >= share or any(mark in data for mark in MARKS.values()):
                        form, counts, parts = "plain", (None, None), [(b"", begin, end)]
                    else:
                        form = "spm" if h4 % 100 < spm_share else "psm"
                        a, b = sorted(_unit_end(part, text, h % (n + 1)) for h in (h1, h2))
                        counts = int(chars[a] - chars[begin]), int(chars[b] - chars[a])
                        spans = {"prefix": (begin, a), "middle": (a, b), "suffix": (b, end)}
                        parts = [(MARKS[name], *spans[name]) for name in ORDERS[form]]
                    place = 0
                    for mark, start, stop in parts:
                        for at in range(start, max(stop, start + 1), PIECE_BYTES):
                            source.append(part.first + text)
                            facts.append((n, form, *counts))
                            places.append(place)
                            pieces.append((mark if at == start else b"")
                                          + data[at - begin : min(at + PIECE_BYTES, stop) - begin])
                            place += 1
                rows = batch.select(["id", "row", "spread"]).take(pa.array(source, pa.int64()))
                numbers, forms, prefixes, middles = zip(*facts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(numbers, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
                     pa.array(middles, pa.int64()), pa.array(places, pa.int64()), pa.array(pieces, pa.binary())],
                    names=[*rows.schema.names, "n", "form", "prefix_chars", "middle_chars", "place", "piece"])
    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   share: int = 50, spm_share: int = 80) -> DataFrame:
    """Pieces of every document's output, in output order within each partition.

    ``share`` percent of documents are rearranged, ``spm_share`` percent of
    those with the suffix first.  The draw and the cuts depend on ``seed`` and
    the id only.  A null text reads as empty.  Empty texts, and texts that
    contain a mark, stay plain.  Rows with null ids draw as if the id were
    empty, and repeated rows are each transformed.  Other columns of ``docs``
    are not read.

    Columns: ``id``, ``row`` (one value per input row), ``n`` (units), ``form``
    (plain, psm or spm), ``prefix_chars``, ``middle_chars`` (code points; null
    if plain), ``place`` and ``piece`` (UTF-8).  Joining a row's pieces gives
    its output.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"),
        # a task that runs again sends its documents to the same partitions, whatever their order
        F.xxhash64(id_col, text_col, F.spark_partition_id()).alias("spread"))
    pieces = rows.mapInArrow(
        _cut(seed, share, spm_share), f"id {id_type}, row long, spread long, {_FACTS}, place long, piece binary")
    return pieces.repartition("spread").sortWithinPartitions("row", "place").drop("spread")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def joined(row) -> pa.RecordBatch:
        facts, pieces = row
        return pa.RecordBatch.from_arrays(
            [*facts.columns, pa.array([b"".join(pieces).decode()], pa.string())], names=[*facts.schema.names, "text"])

    current, held = None, None
    for batch in batches:
        for i, (row, piece) in enumerate(zip(batch.column("row").to_pylist(), batch.column("piece").to_pylist())):
            if row != current:
                if held:
                    yield joined(held)
                current, held = row, (batch.select(["id", "form"]).slice(i, 1), [])
            held[1].append(piece)
    if held:
        yield joined(held)


def output_texts(pieces: DataFrame) -> DataFrame:
    """The output of ``fill_in_middle`` as whole texts: ``id``, ``form`` and ``text``, one row per document."""
    return pieces.mapInArrow(_texts, f"id {pieces.schema['id'].dataType.simpleString()}, form string, text string")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each output as it streams by, and say where its pieces belong in the original."""
    sections = {mark: number for number, mark in enumerate(MARKS.values())}
    current, last, digest, section = None, None, None, 0

    def ending() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*last.columns, pa.array([_END]), pa.array([0]), pa.array([digest.hexdigest().encode()], pa.binary())],
            names=[*last.schema.names, "section", "place", "piece"])

    for batch in batches:
        facts = batch.drop_columns(["place", "piece"])
        found, bodies = [], []
        for i, (row, form, piece) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("row", "form", "piece")))):
            if row != current:
                if last is not None:
                    yield ending()
                current, digest, section = row, hashlib.sha256(), 0
            last = facts.slice(i, 1)
            digest.update(piece)
            if form != "plain" and piece[:3] in sections:
                section, piece = sections[piece[:3]], piece[3:]
            found.append(section)
            bodies.append(piece)
        yield pa.RecordBatch.from_arrays(
            [*facts.columns, pa.array(found, pa.int64()), batch.column("place"), pa.array(bodies, pa.binary())],
            names=[*facts.schema.names, "section", "place", "piece"])
    if last is not None:
        yield ending()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = hashlib.sha256()
    for batch in batches:
        ends, outputs, originals = [], [], []
        for i, (section, piece) in enumerate(zip(batch.column("section").to_pylist(),
                                                 batch.column("piece").to_pylist())):
            if section < _END:
                digest.update(piece)
                continue
            ends.append(i)
            outputs.append(piece.decode())
            originals.append(digest.hexdigest())
            digest = hashlib.sha256()
        facts = batch.drop_columns(["row", "section", "place", "piece"]).take(pa.array(ends, pa.int64()))
        yield pa.RecordBatch.from_arrays([*facts.columns, pa.array(outputs, pa.string()), pa.array(originals, pa.string())],
                                         names=[*facts.schema.names, "output_sha256", "restored_sha256"])


def restored(pieces: DataFrame) -> DataFrame:
    """Rebuild every original from its output and form, and digest both.

    One row per document: ``id``, ``n``, ``form``, ``prefix_chars``,
    ``middle_chars``, ``output_sha256`` and ``restored_sha256``.
    """
    head = f"id {pieces.schema['id'].dataType.simpleString()}"
    return (
        pieces.mapInArrow(_read_back, f"{head}, row long, {_FACTS}, section long, place long, piece binary")
        .sortWithinPartitions("row", "section", "place")
        .mapInArrow(_digests, f"{head}, {_FACTS}, output_sha256 string, restored_sha256 string")
    )


def document_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transform all ``documents`` and prove each output by its restored text."""
    return restored(fill_in_middle(load(spark, base_dir, "documents"))).withColumnRenamed("id", "doc_id")
