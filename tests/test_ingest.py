"""CSV exports, listings, cleaning, dedup and batching on made-up inputs."""

import csv
import io
import json
import os
import random
from datetime import datetime

from pyspark.sql import functions as F

from moderata.operators import ingest as I

# Made-up CSV exports: BOM, CRLF, quoting, doubled quotes, embedded line breaks,
# quoted and unquoted empties, white space, a short row, another column order,
# a file without the text column and a header-only file.
FILES = {
    "a/one.csv": "\ufeffrow_id,text_raw,note\r\n1,plain,x\r\n2,\"\",x\r\n3,,x\r\n"
                 "4,\"say \"\"hi\"\", ok\nnext line\",x\r\n5\r\n6,  padded  ,\r\n7,\" \",y\r\n",
    "a/two.csv": "text_raw,row_id\nfirst,1\n\"a,b\",2\n",
    "b/wrong.csv": "text,row_id\nnope,1\n",
    "b/empty.csv": "row_id,text_raw\n",
}


def _land(root):
    for key, body in FILES.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(body)


def _python_rows(key, body):
    reader = csv.reader(io.StringIO(body.lstrip("\ufeff"), newline=""), quoting=csv.QUOTE_NOTNULL)
    header = next(reader)
    if "text_raw" not in header:
        return []
    i = header.index("text_raw")
    return [(key, n, r[i] if len(r) > i else None) for n, r in enumerate(reader, start=1)]


def test_drop_empty_keeps_white_space_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "\t\n"), (5, "x")], "row_number long, text_raw string")
    once = I.drop_empty(df)
    assert sorted(r.row_number for r in once.collect()) == [3, 4, 5]
    assert once.count() == I.drop_empty(once).count()


def test_assign_batches_example(spark):
    df = spark.createDataFrame([("k", n) for n in range(1, 30) if n not in (4, 9, 17, 25, 26, 27)],
                               "object_key string, row_number long")
    sizes = [r["count"] for r in I.assign_batches(df).groupBy("batch_num").count().orderBy("batch_num").collect()]
    assert sizes == [10, 10, 3]


def _listing(children):
    return json.dumps({"kind": "Listing", "data": {"children": children}})


def test_clean_and_dedup_laws(spark):
    bodies = [None, "[deleted]", "[removed]", " [deleted] ", "[Deleted]", "", " \u3000 ", " spam ", "spam",
              "Spam", "x\u200b"]
    rows = [("f" if i % 2 else "g", i // 3, i, f"c{i}", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "feed string, t long, pos int, comment_id string, body string").withColumn(
        "fetched_at", F.timestamp_seconds("t")).drop("t")
    cleaned = I.clean_comments(df)
    assert sorted(r.text for r in cleaned.collect()) == sorted(
        ["[deleted]", "[Deleted]", "spam", "spam", "Spam", "x\u200b"])
    once = I.dedup_messages(cleaned)
    texts = [r.text for r in once.collect()]
    assert sorted(texts) == sorted(set(texts)) and len(texts) == 5
    winner = {r.text: r.pos for r in once.collect()}["spam"]
    assert winner == 7
    again = I.dedup_messages(once.select("text", "feed", "fetched_at", "pos", "comment_id"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.select(*again.columns).collect()))
    progress = I.ingest_progress(once).orderBy("fetched_at", "feed").collect()
    assert progress[-1].total_sent == len(texts)


def test_route_topics(spark):
    msgs = spark.createDataFrame([("csv", "a"), ("feed", "b"), ("other", "c")], "origin string, text string")
    catalog = spark.createDataFrame([("s3-source", [0]), ("internet-sources", [0, 1])], "topic string, partitions array<int>")
    got = {r.origin: (r.requested_topic, r.topic) for r in
           I.route_topics(msgs, catalog, {"csv": "s3-source", "feed": "comments-long"}, "internet-sources").collect()}
    assert got == {"csv": ("s3-source", "s3-source"), "feed": ("comments-long", "internet-sources"),
                   "other": (None, "internet-sources")}


def test_publish_survives_a_crash_between_its_writes(spark, tmp_dir):
    from moderata.sources.log import publish, read_log

    msgs = spark.createDataFrame([("t", 0, bytes([i]), i) for i in range(6)], "topic string, partition int, value binary, n int")
    msgs = msgs.withColumn("at", F.timestamp_seconds("n"))
    run = lambda: sorted((r.offset, bytes(r.value)) for r in publish(spark, msgs, f"{tmp_dir}/log", ["at"], 7, f"{tmp_dir}/staged").collect())
    stored = lambda: sorted((r.offset, bytes(r.value)) for r in read_log(spark, f"{tmp_dir}/log", "t").collect())
    want = [(i, bytes([i])) for i in range(6)]
    assert run() == want == stored()
    # The records were written, the batch was not recorded.
    os.rename(f"{tmp_dir}/log/_publish_batches", f"{tmp_dir}/lost")
    assert run() == want == stored()


def test_publish_reads_nothing_of_earlier_batches(spark, tmp_dir):
    """The log's first records come from elsewhere; files of finished batches are then made unreadable."""
    from moderata.sources.log import LOG_COLUMNS, publish
    from moderata.sources.schemas import LOG_RECORD

    log = f"{tmp_dir}/log"
    old = [(None, b"x", "t", 0, offset, datetime(2025, 6, 2), 0, None) for offset in (3, 8)]
    spark.createDataFrame(old, LOG_RECORD).select(*LOG_COLUMNS).write.partitionBy("topic", "partition").parquet(log)
    offsets = []
    for batch in range(4):
        rows = [("t", p, b"v", n) for p in (0, 1 + batch // 2) for n in range(2)]
        df = spark.createDataFrame(rows, "topic string, partition int, value binary, n int")
        offsets.append(sorted((r.partition, r.offset) for r in publish(spark, df, log, ["n"], batch, f"{tmp_dir}/s{batch}").collect()))
        for folder, _, names in os.walk(f"{log}/topic=t"):
            for name in names:
                with open(f"{folder}/{name}", "wb") as f:
                    f.write(b"unreadable")
    assert offsets == [[(0, 9), (0, 10), (1, 0), (1, 1)], [(0, 11), (0, 12), (1, 2), (1, 3)],
                       [(0, 13), (0, 14), (2, 0), (2, 1)], [(0, 15), (0, 16), (2, 2), (2, 3)]]


def test_offsets_of_one_busy_day_are_numbered_by_several_tasks(spark, tmp_dir):
    """All messages lie in one partition and on one day; made up for the test."""
    from moderata.sources.log import publish
    n = 5000
    messages = spark.range(n).select(
        F.lit("s3-source").alias("topic"), F.lit(0).alias("partition"), (F.col("id") * 7919 % n).alias("place"),
        F.col("id").cast("string").cast("binary").alias("value"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        first = publish(spark, messages, f"{tmp_dir}/log", ["place"], 0, f"{tmp_dir}/s0")
        second = publish(spark, messages.limit(10), f"{tmp_dir}/log", ["place"], 1, f"{tmp_dir}/s1")
    finally:
        spark.conf.set(coalesce, "true")
    assert sorted((r.place, r.offset) for r in first.collect()) == [(i, i) for i in range(n)]
    assert sorted(r.offset for r in second.collect()) == list(range(n, n + 10))
    sizes = [r["count"] for r in spark.read.parquet(f"{tmp_dir}/s0_in_order").groupBy(F.shiftright("_at", 33)).count().collect()]
    assert len(sizes) > 1 and max(sizes) < n / 2
