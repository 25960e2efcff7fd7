"""Jobs over the landed message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moderata.operators import messages as M
from moderata.session import work_dir
from moderata.sources.log import log_scan
from moderata.sources.tables import read_table

CHAT = ",".join(M.CHAT_TOPICS)


def chat_records(spark: SparkSession, root: str) -> DataFrame:
    return log_scan(read_table(spark, root, "message_log"), CHAT)


def decoded_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Decoded chat messages, one per record key."""
    return M.distinct_records(M.decode_messages(chat_records(spark, root)))


def log_scan_job(spark: SparkSession, root: str, topics: str = CHAT) -> DataFrame:
    return log_scan(read_table(spark, root, "message_log"), topics)


def decode_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return M.decode_messages(chat_records(spark, root))


def flag_blank_job(spark: SparkSession, root: str) -> DataFrame:
    return M.flag_blank(M.decode_messages(chat_records(spark, root))).select(
        "topic", "partition", "offset", "text", "is_blank")


def decode_failures_job(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Undecodable chat records, written to a quarantine table and read back."""
    out = quarantine or work_dir(spark, "decode_failures")
    M.decode_failures(chat_records(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def topic_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    return M.topic_partitions(read_table(spark, root, "message_log"))


def attribute_source_job(spark: SparkSession, root: str) -> DataFrame:
    d = M.decode_messages(chat_records(spark, root))
    return M.attribute_source(d, read_table(spark, root, "source_map")).select(
        "topic", "partition", "offset", "source")


def log_offset_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return M.log_offset_audit(read_table(spark, root, "message_log"))


def redelivered_records_job(spark: SparkSession, root: str) -> DataFrame:
    return M.redelivered_records(read_table(spark, root, "message_log"))


def log_volume_by_minute_job(spark: SparkSession, root: str) -> DataFrame:
    return M.log_volume_by_minute(read_table(spark, root, "message_log"))


def repeated_texts_job(spark: SparkSession, root: str) -> DataFrame:
    return M.repeated_texts(decoded_distinct(spark, root))


def frequent_texts_job(spark: SparkSession, root: str) -> DataFrame:
    return M.frequent_texts(decoded_distinct(spark, root))


def approx_distinct_texts_job(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_distinct_texts(decoded_distinct(spark, root))


# Reference SQL (DuckDB dialect, tables as views under their names) for the jobs above
# whose results plain SQL states exactly.

REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM message_log GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

TOPIC_PARTITIONS_SQL = """
SELECT topic, list_sort(list(DISTINCT "partition")) AS partitions FROM message_log GROUP BY topic
"""

LOG_OFFSET_AUDIT_SQL = """
WITH per AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS landed
  FROM message_log GROUP BY topic, "partition"),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
l AS (SELECT topic, "partition", "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS step
      FROM d),
r AS (SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE step > 1) AS gaps FROM l
      GROUP BY topic, "partition")
SELECT per.topic, per."partition", first_offset, last_offset, records, landed - records AS repeats,
       last_offset - first_offset + 1 - records AS missing, gaps
FROM per JOIN r ON per.topic = r.topic AND per."partition" = r."partition"
"""

LOG_VOLUME_BY_MINUTE_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
           FROM message_log)
SELECT topic, "partition", date_trunc('minute', "timestamp") AS minute, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes
FROM d GROUP BY topic, "partition", date_trunc('minute', "timestamp")
"""
