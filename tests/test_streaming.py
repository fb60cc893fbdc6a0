"""Streamed tables equal the batch result for any batches, order and restarts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from statframe.plans import weather as W
from statframe.sources.tables import load
from statframe.streaming import feeds as S
from statframe.streaming.keyed import table_stream

from .conftest import assert_frames_match, check_sql, data_dir, duck

SCALES = ["sf0.01", "odd"]
ACCOUNT_KEY = ["acct", "yr"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,key", [
    (S.account_extract_upsert, S.ACCOUNT_EXTRACT_UPSERT_SQL, ACCOUNT_KEY),
    (S.submission_stream_scores, S.SUBMISSION_STREAM_SCORES_SQL, ["team", "entry"]),
], ids=["accounts", "uploads"])
def test_matches_sql(spark, scale, job, sql, key):
    check_sql(job(spark, data_dir(scale)), sql, data_dir(scale), key)


@pytest.mark.parametrize("scale", SCALES)
def test_payloads_match_batch_readings(spark, scale):
    base = data_dir(scale)
    assert_frames_match(S.payload_stream_readings(spark, base), W.readings(spark, base).toPandas(), ["site_id", "ts"])


def _deal(base, table, folder, parts, seed):
    """Shuffle a table into files; returns a function that lets file ``i`` arrive."""
    rows = pq.read_table(os.path.join(base, f"{table}.parquet"))
    order = np.random.default_rng(seed).permutation(len(rows))
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target)

    def arrive(i):
        pq.write_table(rows.take(order[i::parts]), os.path.join(target, f"part-{i}.parquet"))
    return arrive


def test_accounts_in_shuffled_batches_with_restarts(spark, scratch_dir):
    base, state = data_dir("odd"), os.path.join(scratch_dir, "state")
    arrive = _deal(base, "appraisal_accounts", scratch_dir, 5, seed=3)
    table = S.account_table(state, merge_every=2)
    for arrived in ([0, 1, 2], [3], [4], []):  # a new query each time; the last finds nothing new
        for i in arrived:
            arrive(i)
        table.follow(table_stream(spark, scratch_dir, "appraisal_accounts", files_per_batch=1)).awaitTermination()
    assert sorted(os.listdir(os.path.join(state, "merged"))) == ["000000001", "000000003"]
    want = duck(base).sql(S.ACCOUNT_EXTRACT_UPSERT_SQL).df()
    assert_frames_match(S.current_accounts(table.current(spark)), want, ACCOUNT_KEY)


def test_a_repeated_batch_counts_once(spark, scratch_dir):
    """A stop after a batch was saved, but before that was recorded."""
    base, state = data_dir("odd"), os.path.join(scratch_dir, "state")
    arrive = _deal(base, "submissions", scratch_dir, 2, seed=5)
    table = S.prediction_table(state, merge_every=2)
    for i in range(2):
        arrive(i)
    stream = table_stream(spark, scratch_dir, "submissions", files_per_batch=1)
    table.follow(stream).awaitTermination()
    commits = os.path.join(state, "progress", "commits")
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(commits, name))
    table.follow(stream).awaitTermination()
    assert os.path.exists(os.path.join(commits, "1"))
    want = duck(base).sql(S.SUBMISSION_STREAM_SCORES_SQL).df()
    assert_frames_match(S.upload_scores(table.current(spark), load(spark, base, "proficiency_key")), want, ["team", "entry"])


def test_payloads_in_shuffled_batches(spark, scratch_dir):
    base, state = data_dir("odd"), os.path.join(scratch_dir, "state")
    arrive = _deal(base, "weather_payloads", scratch_dir, 3, seed=7)
    for i in range(3):
        arrive(i)
    table = S.reading_table(state, load(spark, base, "weather_sites"))
    table.follow(table_stream(spark, scratch_dir, "weather_payloads", files_per_batch=1)).awaitTermination()
    assert_frames_match(S.current_readings(table.current(spark)), W.readings(spark, base).toPandas(), ["site_id", "ts"])
    want = W.quarantined_payloads(spark, base).toPandas()
    assert_frames_match(table.log(spark, "quarantine"), want, ["payload_id", "requested_at"])


def test_nothing_arrived_yet(spark, scratch_dir):
    table = S.account_table(scratch_dir)
    assert S.current_accounts(table.current(spark)).count() == 0
