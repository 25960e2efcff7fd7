"""Streams against their batch counterparts, including a stop and restart."""

import os

from pyspark.sql import functions as F

from moderata.operators import scoring as S
from moderata.sources.log import file_log_stream
from moderata.sources.tables import read_table
from moderata.streaming import monitors as SM

CHAT = ["s3-source", "internet-sources"]


def _land_part(spark, root, out, i, parts=4):
    """One slice of the landed log written as its own folder, as if it arrived later."""
    log = read_table(spark, root, "message_log")
    log.filter(F.col("offset") % parts == i).coalesce(1).write.parquet(f"{out}/tmp{i}")
    os.rename(f"{out}/tmp{i}", f"{out}/p{i}")


def test_log_stream_single_file_table(spark, sf001):
    s = file_log_stream(spark, f"{sf001}/message_log.parquet", CHAT)
    assert s.isStreaming


def test_merged_windows_bound_what_a_reader_opens(spark, tmp_dir, monkeypatch):
    """Many made-up batches, each changing some windows; one is replayed after a merge."""
    monkeypatch.setattr(SM, "MERGE_EVERY", 5)
    write, newest = SM._append_versions(tmp_dir, ["k"]), {}
    for batch in [*range(13), 12, 13]:
        rows = [(k, batch * 10 + k) for k in range(batch % 3, batch + 1, 3)] if batch != 3 else []
        newest |= dict(rows)
        write(spark.createDataFrame(rows, "k int, n int").coalesce(1), batch)
        assert {r.k: r.n for r in SM.latest_windows(spark, tmp_dir, ["k"]).collect()} == newest
    folders = {os.path.dirname(f) for f in SM.latest_windows(spark, tmp_dir, ["k"]).inputFiles()}
    assert len(folders) <= 5 and not any(f.endswith(("batch_id=0", "batch_id=9")) for f in folders)


def _fake_service():
    """A made-up classifier for the test: texts whose length is a multiple of 3 fail their
    first call with HTTP 500; the reply flags texts containing 'stupid'."""
    calls = {}

    def call(text):
        n = calls.get(text, 0)
        calls[text] = n + 1
        if len(text) % 3 == 0 and n == 0:
            return S.Reply(500)
        return S.Reply(200, int("stupid" in text.lower()), float(len(text) % 97))
    return call
