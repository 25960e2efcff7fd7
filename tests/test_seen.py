"""Streams that forward a text once, however long ago they saw it."""

import datetime as dt
import hashlib
import json
import random
import time
from moderata.streaming import seen

T0 = dt.datetime(2025, 6, 2)


def test_open_runs_hold_every_earlier_batch_once(monkeypatch):
    monkeypatch.setattr(seen, "FANOUT", 3)
    for n in range(100):
        held = [b for level, k in seen.open_runs(n) for b in range(k * 3**level, (k + 1) * 3**level)]
        assert sorted(held) == list(range(n))
        assert len(seen.open_runs(n)) <= 2 * 5


def test_unseen_matches_a_set(spark, tmp_dir, monkeypatch):
    """Made-up batches with many repeats of old rows, through two levels of merging; some batches run again."""
    monkeypatch.setattr(seen, "FANOUT", 2)
    monkeypatch.setattr(seen, "BLOCK_ROWS", 8)
    rng, before = random.Random(5), {}
    for batch in [0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8]:
        known = set().union(*[before[b] for b in before if b < batch])
        rows = {k for k in (rng.randrange(120) for _ in range(25 if batch != 4 else 0))}
        df = spark.createDataFrame([(k, hashlib.sha256(b"%d" % k).digest()) for k in rows], "k int, _digest binary").coalesce(1)
        path = f"{tmp_dir}/new/{batch}-{rng.random()}"
        seen.unseen(df, tmp_dir, batch).write.parquet(path)
        new = spark.read.schema(df.schema).parquet(path)
        assert sorted(r.k for r in new.collect()) == sorted(rows - known)
        seen.remember(new, tmp_dir, batch)
        before[batch] = rows - known


def test_filter_leaves_runs_without_a_repeat_closed(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(seen, "FANOUT", 2)

    def digests(a, b):
        return spark.range(a, b).selectExpr("unhex(sha2(string(id), 256)) AS _digest")
    for batch in range(4):
        seen.remember(digests(batch * 5000, batch * 5000 + 5000), tmp_dir, batch)
    assert seen.open_runs(4) == [(2, 0)]
    assert seen._maybe_in(spark, digests(19_999, 20_000), tmp_dir, [(2, 0)]) == [(2, 0)]
    assert seen._maybe_in(spark, digests(20_000, 20_020), tmp_dir, [(1, 0), (1, 1)]) == []
