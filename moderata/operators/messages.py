"""Decoding log records into messages, and reports over the landed log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderata.functions.timefn import utc_trunc
from moderata.functions.jsontext import decode_failure_reason, message_text, value_string
from moderata.functions.text import cut, is_blank
from moderata.operators.ordered import bounded_broadcast, with_previous
from moderata.session import shared_root
from moderata.sources.schemas import KEY

# Topics that carry chat messages; other topics (heartbeats) are not decoded.
CHAT_TOPICS = ("s3-source", "internet-sources")


def decode_messages(records: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """text, kafka_timestamp, topic, partition, offset, processed_at for every record whose
    value carries a text member; other records are dropped. Repeats stay."""
    text = message_text(value_string(F.col("value")))
    return (records.select(
                text.alias("text"),
                F.col("timestamp").alias("kafka_timestamp"),
                "topic", "partition", "offset",
                (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"))
            .filter(F.col("text").isNotNull()))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); landed copies are identical."""
    return df.dropDuplicates(KEY)


def flag_blank(decoded: DataFrame) -> DataFrame:
    """Adds is_blank: null, empty or white-space-only text (never scored, counted failed)."""
    return decoded.withColumn("is_blank", is_blank("text"))


def decode_failures(records: DataFrame) -> DataFrame:
    """One row per distinct record that yields no message, with the reason and a preview."""
    v = value_string(F.col("value"))
    # Only failures and their short previews are shuffled, not the message bodies.
    return distinct_records(records.select(*KEY, decode_failure_reason(v).alias("reason"), cut(v, 100).alias("preview"))
                            .filter(F.col("reason").isNotNull()))


def topic_partitions(records: DataFrame) -> DataFrame:
    """Each topic with the ascending distinct partitions that hold records."""
    return (records.groupBy("topic")
            .agg(F.sort_array(F.collect_set("partition")).alias("partitions")))


def attribute_source(decoded: DataFrame, source_map: DataFrame) -> DataFrame:
    """Adds source: the mapped name of (topic, partition), else the topic name."""
    names = source_map.select("topic", "partition", F.col("source").alias("_mapped")) \
                      .dropDuplicates(["topic", "partition"])
    return (decoded.join(bounded_broadcast(names), ["topic", "partition"], "left")
            .withColumn("source", F.coalesce("_mapped", "topic")).drop("_mapped"))


def redelivered_records(records: DataFrame) -> DataFrame:
    """Records landed more than once, with their number of copies."""
    return (records.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def log_offset_audit(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Per topic partition: offset range, distinct records, repeats, missing offsets and
    the number of runs of missing offsets. Offsets are compared in ranges of
    ``bucket_size`` so a large partition is not sorted in one task."""
    per = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("_landed"))
    offs = records.select("topic", "partition", "offset").distinct()
    prev = with_previous(offs, ["topic", "partition"], "offset", [],
                         F.floor(F.col("offset") / bucket_size))
    runs = (prev.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("offset") - F.col("prev_offset") > 1).alias("gaps")))
    return (per.join(runs, ["topic", "partition"])
            .select("topic", "partition", "first_offset", "last_offset", "records",
                    (F.col("_landed") - F.col("records")).alias("repeats"),
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
                    "gaps"))


def log_volume_by_minute(records: DataFrame) -> DataFrame:
    """Distinct records and value bytes per topic partition and minute."""
    return (distinct_records(records.select(*KEY, "timestamp", F.octet_length("value").alias("_bytes")))
            .groupBy("topic", "partition", utc_trunc("minute", "timestamp").alias("minute"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes")))


def repeated_texts(decoded_distinct: DataFrame) -> DataFrame:
    """Texts held by two or more distinct records, with their spread. Grouping on the text
    aggregates partially on each task, so a spam text that fills much of the log costs
    one row per task before the shuffle."""
    return (decoded_distinct.groupBy("text").agg(
                F.count(F.lit(1)).alias("records"),
                F.count_distinct("topic", "partition").cast("int").alias("partitions"),
                F.min("kafka_timestamp").alias("first_seen"),
                F.max("kafka_timestamp").alias("last_seen"))
            .filter(F.col("records") >= 2))


def text_counts(decoded_distinct: DataFrame) -> DataFrame:
    """Records per text (partial aggregation on each task before the shuffle)."""
    return decoded_distinct.groupBy("text").agg(F.count(F.lit(1)).alias("est_records"))


def frequent_texts(decoded_distinct: DataFrame, support: float = 0.01) -> DataFrame:
    """Texts held by at least ``support`` of the distinct records, with their counts.

    The records are read once: the per-text counts are checkpointed to the shared folder
    (cutting the lineage, so a lost executor does not recompute the decode), and the total
    is summed from them."""
    shared_root(decoded_distinct.sparkSession)
    counts = text_counts(decoded_distinct).checkpoint()
    total = counts.agg(F.sum("est_records")).first()[0] or 0
    return counts.filter(F.col("est_records") >= F.lit(support * total))


def approx_distinct_texts(decoded_distinct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic and hour: exact record count and a HyperLogLog++ estimate of distinct texts,
    never above the record count."""
    g = decoded_distinct.groupBy("topic", utc_trunc("hour", "kafka_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("text", rsd).alias("_est"))
    return g.select("topic", "hour", "records",
                    F.least("_est", "records").cast("long").alias("distinct_texts"))
