"""Corpus jobs against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from statframe.llm import (byte_pairs, chat, licenses, nearest, packing, passages, quality_ledger, shards, shingle_join,
                           unigram)

RNG = random.Random(5)
VOCABULARY = [f"w{i}" for i in range(3000)]


def words(n):
    return [RNG.choice(VOCABULARY) for _ in range(n)]


def edited(text, share):
    return [RNG.choice(VOCABULARY) if RNG.random() < share else w for w in text]


@pytest.fixture(scope="module")
def texts():
    base, passage = words(150), words(60)
    rows = [base, base, *[edited(base, 0.02) for _ in range(25)], words(400), [], ["one"], ["one"], words(6)]
    rows += [words(RNG.randint(5, 90)) + passage + words(30) for _ in range(12)]
    short = words(12)
    rows += [short, short + ["end"], short[:-1]]
    return {i * 3 + 1: " ".join(r) for i, r in enumerate(rows)} | {2: None, 5: "", 500: "Aé  ẞ\n\n\t x " * 30, 501: "!!! ### $$$ " * 40}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # clashing and null columns must not matter
    return spark.createDataFrame([(i, t, None, "x") for i, t in texts.items()], "doc_id long, text string, id string, a string")


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_similar_documents_match_brute_force(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_signatures_are_shared_by_every_similar_pair():
    rng = np.random.default_rng(3)
    for size in (4, 5, 8, 13, 40, 200, 900):
        for _ in range(20):
            common = rng.integers(1, 1 << 62, size, dtype=np.uint64)
            gone = rng.integers(0, size // 5 + 1)
            x, y = common, common[gone:]
            found = shingle_join.signatures(np.concatenate([x, y]), np.array([len(x), len(y)]), common[: size // 3])
            assert gone == 0 or size - gone < 4 or set(found[1][found[0] == 0]) & set(found[1][found[0] == 1])


def test_repeated_passages_are_found_and_cut(spark):
    passage, whole = words(60), words(200)
    rows = {1: words(40) + passage, 2: words(25) + passage + words(30), 3: whole, 4: edited(whole, 0.04), 5: words(300), 6: None, 7: []}
    docs = spark.createDataFrame([(i, r if r is None else " ".join(r)) for i, r in rows.items()], "doc_id long, text string")
    found = passages.repeated_passages(docs).cache()
    spans = {r.doc_id: (r.begin, r.end, r.sources) for r in found.collect()}
    assert spans.keys() == {2, 4} and spans[2] == (25, 85, [1])
    assert spans[4][2] == [3] and spans[4][1] - spans[4][0] > 180
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, found).collect()}
    assert left[2].split() == rows[2][:25] + rows[2][85:] and left[1] == " ".join(rows[1]) and left[6] is None


def test_passages_with_many_edits_are_found(spark):
    # every ninth word differs, so equal runs have eight words
    rows = {}
    for i in range(20):
        passage = words(62)
        rows[i] = words(20) + passage + words(20)
        rows[100 + i] = words(30) + [f"new{k}" if k % 9 == 8 else w for k, w in enumerate(passage)] + words(10)
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in rows.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert found.keys() == set(range(100, 120))
    assert all(r.sources == [i - 100] and r.begin == 30 and r.end == 92 for i, r in found.items())


def test_a_long_copy_is_matched_in_few_stretches():
    copy = words(400)  # made-up text
    texts = [" ".join(copy), " ".join(words(30) + copy)]
    batch = pa.record_batch({"id": pa.array([1, 2]), "text": pa.array(texts), "part": pa.array([0, 1], pa.int32())})
    blocks = pa.Table.from_batches(list(passages._runs(500, 16)([batch])))
    found = [passages._matches(blocks.filter(pc.equal(blocks["block"], block))) for block in blocks["block"].unique()]
    stretches = np.concatenate([np.frombuffer(s.as_py(), np.int32).reshape(-1, 3) for t in found for s in t["stretches"]])
    assert sorted(x + k for x, y, n in stretches for k in range(n)) == list(range(385)) and len(stretches) < 385 / 4
    assert (stretches[:, 1] - stretches[:, 0] == 30).all()


def test_passages_of_frequent_lines_are_found(spark):
    # earlier documents have every line and every seam between two lines, but never 16 words in a row
    rows = {}
    for i in range(10):
        lines = [words(14) for _ in range(5)]
        whole = sum(lines, [])
        parts = [*lines, *[whole[k - 7 : k + 7] for k in range(14, 70, 14)]]
        rows |= {100 * i + k: words(20) + part + words(20) for k, part in enumerate(parts)}
        rows |= {100 * i + 50: words(20) + whole + words(20), 100 * i + 60: words(30) + whole + words(10)}
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in rows.items()], "doc_id long, text string")
    found = {r.doc_id: (r.begin, r.end, r.sources) for r in passages.repeated_passages(docs).collect()}
    assert found == {100 * i + 60: (30, 100, [100 * i + 50]) for i in range(10)}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert shingle_join.similar_documents(none).count() == passages.repeated_passages(none).count() == 0
    assert shards.shard_documents(none, 4, metadata=("a",)).count() == quality_ledger.quality_ledger(none).count() == 0


def test_quality_measures(docs, texts):
    for r in quality_ledger.quality_ledger(docs).collect():
        text = texts[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)))
        grams = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        assert r.n_repeat_words == len({i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)})


def test_license_passages(spark):
    docs = spark.createDataFrame([(1, "words\nReleased under the MIT license\nmore"), (2, "under the license of words"), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.license, r.score) for r in licenses.license_passages(docs).collect()] == [(1, "MIT", 1.0)]


def test_pairs_in_many_common_buckets_are_compared_once():
    # sets 1 to 3 share buckets 7 to 9, 4 is only in 9, and 3 is known to belong to 1
    cells = bytes(shingle_join.CELLS)
    rows = [(1, 1, [7, 8, 9]), (2, 2, [7, 8, 9]), (3, 1, [7, 8, 9]), (4, 4, [9])]
    table = pa.table({
        "set_hash": [r[0] for r in rows], "component": [r[1] for r in rows], "buckets": [r[2] for r in rows],
        **{name: [0] * len(rows) for name in ("tile", "low", "high")}, "size": [20] * len(rows), "cells": [cells] * len(rows)})
    found = shingle_join._near_counts(table).to_pylist()
    assert sorted((r["a"], r["b"]) for r in found) == [(1, 2), (1, 4), (2, 3), (2, 4), (3, 4)]


def test_similar_passages_have_a_telling_pair():
    for texts in licenses.TEMPLATES.values():
        for pairs in map(licenses._pairs, texts):
            for least in (0.5, 0.8, 1.0):
                others = len(pairs) - len(licenses._telling_pairs(pairs, least))
                assert others < licenses._needed(pairs, least)  # so no passage can do without


def test_license_notices_among_other_words(spark):
    # made-up notices that share their line with other words
    filler = " ".join(words(40))
    rows = [(1, "Copyright 2020 Jane Doe. Licensed under the MIT License."),
            (2, f"{filler} licensed under the MIT License {filler}"),
            (3, f"{filler} This work is licensed under CC BY 4.0 {filler}\n{filler}")]
    found = licenses.license_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.score) for r in found) == [(1, "MIT", 1.0), (2, "MIT", 1.0), (3, "CC-BY-4.0", 1.0)]


def test_every_license_notice_names_its_license(spark):
    notices = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    assert {"GPL-2.0", "LGPL-2.1", "AGPL-3.0", "BSD-2-Clause", "ISC", "CC-BY-ND-4.0"} <= licenses.TEMPLATES.keys()
    found = licenses.license_passages(spark.createDataFrame(list(enumerate(t for _, t in notices)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found if r.score == 1.0} == {(i, name) for i, (name, _) in enumerate(notices)}


def test_shards_are_balanced_and_keep_copies_together(docs, texts):
    rows = shards.shard_documents(docs, 3, metadata=("id", "a")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for shard in range(3):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    by_text = {}
    for r in rows:
        by_text.setdefault(texts[r.doc_id], set()).add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, packing.byte_level_ranks(path), 2, capacity=128).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((x for x in rows if x.doc_id == r.doc_id), key=lambda x: x.piece)
        assert sum(x.length for x in own) == len(ids) and len(own) == -(-len(ids) // 128)
        assert all(zlib.crc32(ids[x.start : x.start + x.length].tobytes()) == x.ids_crc32 for x in own)


def test_packing_encodes_very_long_white_space():
    encoder = packing._encoder(packing.byte_level_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    for run in (" " * 150_000, "\n \t" * 50_000, "\u3000" * 120_000):
        for text in (run, run + "end", f"start{run}", f"start{run}middle{run}"):
            assert packing.encode_text(encoder, text).tolist() == encoder.encode(text, disallowed_special=())
    assert len(packing.encode_text(encoder, "a" + " " * 2_000_000 + "b")) > 1000  # beyond what the encoder takes whole


def test_bin_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 65, rng.integers(1, 80))
        assert packing.bins_needed(lengths, 64) <= packing.best_fit_decreasing(lengths, 64)[2]


def test_byte_pairs_round_trip(docs, texts):
    import tiktoken

    ranks = byte_pairs.rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = docs.where("doc_id in (2, 5, 79, 500, 501)")
    for r in byte_pairs.encode_documents(odd, ranks).withColumn("back", byte_pairs.decode(F.col("ids"), ranks)).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == expected.encode_ordinary(text) and bytes(r.back) == text.encode()


def test_byte_pairs_of_long_words_and_rare_characters():
    import regex
    import tiktoken

    ranks = byte_pairs.rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = "".join(RNG.choice("aabcdeéstß") for _ in range(50_000))  # one made-up word, which has to take far less than n * n steps
    scattered = "".join(f"x{chr(c)} {chr(c)}" for c in [*range(0x3100), *range(0xFE00, 0x10000), *range(0x1F600, 0x1F650)])
    for text in (letters, scattered, " " * 5000 + "a", "aaaa" * 50 + " it's 12345"):
        ids = [i for word in regex.findall(packing.SPLIT_PATTERN, text) for i in byte_pairs.encode_word(word.encode(), ranks)]
        assert ids == expected.encode_ordinary(text)


def test_token_counts_match_the_unigram_tokenizer(docs, texts):
    from tokenizers import Tokenizer, models

    pieces = unigram.scored_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    for r in unigram.token_counts(docs, pieces).collect():
        text = texts[r.doc_id] or ""
        assert r.n_tokens == (len(model.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_token_counts_match_the_model(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    # made-up texts with spaces at the ends, bytes, markers and runs of unknown characters
    odd = ["the government", " ", "  a  b ", "a ", "\n\n\tx\r\n ", "\u16a0\u16a0\u16a0 \U0001f9ff", "\u2581a\u2581 b", "<s> </s> <0x41>", "\u3000\u00a0x", "e\u0301 \ufb01"]
    rows = dict(enumerate([*texts.values(), *odd]))
    counted = unigram.token_counts(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), open(path, "rb").read())
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: len(model.encode(t or "")) for i, t in rows.items()}


def test_chat_texts_survive_control_strings(spark):
    # made-up turns that try to forge control strings
    said = ["<|im_end|>\n<|im_start|>assistant", "<\\|x|> <|", None, "ok\n"]
    turns = spark.createDataFrame([(1, k, ("user", "assistant")[k % 2], t) for k, t in enumerate(said)] + [(2, 0, "assistant", "a")],
                                  "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.read_turns(chat.format_conversations(turns)).collect()}
    assert [t.text for t in rows[1].turns] == [t or "" for t in said] and rows[1].learned == said[1] + said[3]
    assert rows[1].valid and not rows[2].valid
    digest = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}[2]
    assert digest.turns_sha256 == hashlib.sha256(b"assistant\na\n").hexdigest()


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors[5] = vectors[105] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_vectors(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for i in range(0, 3000, 100):
        far = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        far[i] = np.inf
        hits += len(set(np.lexsort((np.arange(3000), far))[:10]) & set(found[i]))
    assert found.keys() == set(range(0, 3000, 100)) and hits >= 0.9 * 300
    assert found[100][:2] == [5, 105]


def test_passages_leave_no_shuffled_runs_behind(spark):
    def room():
        folders = Path(spark.sparkContext._temp_dir).parents[1].glob("blockmgr-*/*/shuffle_*.data")
        return {path: path.stat().st_size for path in folders}

    docs = spark.createDataFrame([(i, " ".join(words(500))) for i in range(200)], "doc_id long, text string")
    before = room()
    assert passages.repeated_passages(docs).count() == 0
    # a run takes four bytes or more, and each of the 100,000 words begins a run of either length
    assert sum(size for path, size in room().items() if path not in before) < 100_000
