"""Messages passed over, shadow runs, poll coverage and streamed comment ingest, on made-up rows and landed tables."""

import datetime as dt
import json

from moderata.operators import ingest as I
from moderata.operators import scoring as S
from moderata.sources.schemas import  LOG_RECORD, REPLY_SCRIPT

T0 = dt.datetime(2025, 6, 2)


def _log(spark, texts, topic="s3-source"):
    """Made-up log records, the first one landed twice."""
    rows = [(None, json.dumps({"text": t}).encode(), topic, 0, i, T0, 0, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows[:1] + rows, LOG_RECORD)


def _scripts(spark, codes):
    """One made-up reply per record: (code, prediction)."""
    return S.ReplyScriptScorer(spark.createDataFrame(
        [("s3-source", 0, i, [dict(code=c, prediction=p, processing_time_ms=1.0)] * 3) for i, (c, p) in enumerate(codes)],
        REPLY_SCRIPT))


def test_poll_coverage(spark):
    at = [T0 + dt.timedelta(hours=20 * k) for k in range(4)]
    ids = {("a", 0): "xy", ("a", 1): "yz", ("a", 2): "pq", ("b", 1): "x", ("a", 3): ""}
    rows = [(f, at[k], i, c) for (f, k), found in ids.items() for i, c in enumerate(found or [None])]
    c = spark.createDataFrame(rows + rows, "feed string, fetched_at timestamp, pos int, comment_id string")
    got = sorted((r.feed, r.fetched_at, r.prev_fetched_at, r.comments, r.shared, r.gap) for r in I.poll_coverage(c).collect())
    assert got == [("a", at[0], None, 2, None, False), ("a", at[1], at[0], 2, 1, False), ("a", at[2], at[1], 2, 0, True),
                   ("b", at[1], None, 1, None, False)]


def _lose_last_commit(folder):
    """What a crash just before the commit leaves: the batch is planned and done, but not marked."""
    import os
    last = max((n for n in os.listdir(folder) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{folder}/{name}"):
            os.remove(f"{folder}/{name}")
