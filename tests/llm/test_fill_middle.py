"""Fill-in-the-middle examples against a plain reading of the rule."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pandas as pd
import pytest

from statframe.llm import fill_middle as M

from ..conftest import data_dir

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = _sha(f"42:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return (doc_id, len(units), "plain", None, None), text
    if h4 % 100 < 80:
        return (doc_id, len(units), "spm", len(prefix), len(middle)), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return (doc_id, len(units), "psm", len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _rows(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(None if pd.isna(v) else v for v in row)
                   for row in pdf.astype(object).itertuples(index=False, name=None))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_document_is_transformed_and_restored(spark, scale):
    docs = pd.read_parquet(f"{data_dir(scale)}/documents.parquet")
    want = Counter()
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        facts, output = _expected(doc_id, text)
        want[(*facts, _sha(output), _sha(text or ""))] += 1
    assert _rows(M.document_middles(spark, data_dir(scale)).toPandas()) == want


def test_odd_rows(spark):
    # texts made up for the test: marks, white space only, one huge word, repeated rows and missing values
    texts = [None, "", " \n\t ", "a", " a b ", "one <P> two", "x" * 200_000, "é ü ß " * 40_000, "<S", "P> <", "a\x0bb"]
    rows = [(i, text, "clash") for i in range(12) for text in texts] + [(None, "null id here", "c")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    pieces = M.fill_in_middle(docs)
    got = M.restored(pieces).toPandas()
    want, outputs = Counter(), Counter()
    for doc_id, text, _ in rows:
        facts, output = _expected(doc_id, text)
        want[(*facts, _sha(output), _sha(text or ""))] += 1
        outputs[(doc_id, facts[2], output)] += 1
    assert _rows(got) == want
    assert _rows(M.output_texts(pieces).toPandas()) == outputs
    assert max(len(row["piece"]) for row in pieces.select("piece").collect()) <= M.PIECE_BYTES + 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert M.restored(M.fill_in_middle(docs)).count() == 0
