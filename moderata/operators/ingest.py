"""Preparing texts for the log: filters, cleaning, dedup, batching, union and routing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderata.functions.timefn import utc_trunc
from moderata.functions.jsontext import encode_text
from moderata.functions.text import DELETION_MARKERS, has_text, strip_ws
from moderata.operators.ordered import bounded_broadcast, running_sum, with_previous

BATCH_SIZE = 10


def drop_empty(df: DataFrame, col: str = "text_raw") -> DataFrame:
    """Rows whose text is not null and not empty; white-space-only text is kept as is."""
    return df.filter(has_text(col))


def clean_comments(comments: DataFrame, col: str = "body") -> DataFrame:
    """Drops null, deletion markers (exact, before stripping) and blank bodies; the rest
    carry ``text`` = the stripped body."""
    body = F.col(col)
    kept = comments.filter(body.isNotNull() & ~body.isin(*DELETION_MARKERS)
                           & (F.length(strip_ws(body)) > 0))
    return kept.withColumn("text", strip_ws(body)).drop(col)


def dedup_messages(cleaned: DataFrame) -> DataFrame:
    """One row per distinct text: the occurrence with the smallest (fetched_at, feed, pos).
    Grouping on the text aggregates partially on every task, so a text repeated across
    much of the input does not gather in one place."""
    best = cleaned.groupBy("text").agg(F.min(F.struct("fetched_at", "feed", "pos", "comment_id")).alias("_w"))
    return best.select("text", "_w.feed", "_w.fetched_at", "_w.pos", "_w.comment_id")


def assign_batches(kept: DataFrame, size: int = BATCH_SIZE, key: str = "object_key",
                   order: str = "row_number") -> DataFrame:
    """Adds batch_num: kept rows of each ``key`` ranked in ``order`` and cut into batches
    of ``size`` numbered from 1; the short last batch is kept."""
    ranked = running_sum(kept, [key], [order], F.lit(1).cast("long"),
                         F.floor(F.col(order) / F.lit(1 << 20)), "_rank")
    return ranked.withColumn("batch_num", (F.floor((F.col("_rank") - 1) / size) + 1).cast("int")).drop("_rank")


def encode_messages(df: DataFrame, col: str = "text_raw") -> DataFrame:
    """Adds value: UTF-8 JSON ``{"text": ...}`` of the text, unchanged."""
    return df.withColumn("value", encode_text(F.col(col)))


def ingest_progress(winners: DataFrame) -> DataFrame:
    """Per poll (feed, fetched_at) that contributed new texts: sent and the running total
    in (fetched_at, feed) order."""
    per = winners.groupBy("feed", "fetched_at").agg(F.count(F.lit(1)).alias("sent"))
    out = running_sum(per, [], ["fetched_at", "feed"], F.col("sent"),
                      utc_trunc("day", "fetched_at"), "total_sent")
    return out.select("feed", "fetched_at", "sent", F.col("total_sent").cast("long"))


def poll_coverage(comments: DataFrame) -> DataFrame:
    """Per poll with comments: how many, how many of them the feed's previous poll had too, and whether
    there is a gap: nothing shared, so that comments posted in between may have been missed.
    A poll's ids are kept as an array; a poll returns a page of comments, however large the feed."""
    polls = (comments.where(F.col("comment_id").isNotNull())
             .groupBy("feed", "fetched_at").agg(F.collect_set("comment_id").alias("ids")))
    d = with_previous(polls, ["feed"], "fetched_at", ["ids"], utc_trunc("day", "fetched_at"))
    shared = F.size(F.array_intersect("ids", "prev_ids")).cast("long")
    return (d.withColumn("shared", F.when(F.col("prev_fetched_at").isNotNull(), shared))
            .select("feed", "fetched_at", "prev_fetched_at", F.size("ids").cast("long").alias("comments"), "shared",
                    F.coalesce(F.col("shared") == 0, F.lit(False)).alias("gap")))


def merge_sources(csv_kept: DataFrame, feed_texts: DataFrame) -> DataFrame:
    """Bag union of object-store texts (origin 'csv') and feed texts (origin 'feed')."""
    a = csv_kept.select(F.lit("csv").alias("origin"), F.col("text_raw").alias("text"))
    b = feed_texts.select(F.lit("feed").alias("origin"), "text")
    return a.unionByName(b)


def route_topics(messages: DataFrame, catalog: DataFrame, requested: Mapping[str, str | None],
                 default: str) -> DataFrame:
    """Adds requested_topic (by origin) and topic: the request if the catalog has it
    (exact match), else ``default``."""
    pairs = [x for origin, topic in requested.items() for x in (F.lit(origin), F.lit(topic))]
    req = F.create_map(*pairs)[F.col("origin")] if pairs else F.lit(None).cast("string")
    known = bounded_broadcast(catalog.select(F.col("topic").alias("_known")).distinct())
    d = messages.withColumn("requested_topic", req.cast("string"))
    return (d.join(known, d["requested_topic"] == known["_known"], "left")
            .withColumn("topic", F.when(F.col("_known").isNotNull(), F.col("requested_topic"))
                        .otherwise(F.lit(default)))
            .drop("_known"))
