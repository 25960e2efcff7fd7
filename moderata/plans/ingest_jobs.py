"""Ingest jobs: landed feed polls and CSV exports turned into log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderata.functions.jsontext import encode_text
from moderata.operators import ingest as I
from moderata.operators.ordered import bounded_broadcast
from moderata.session import work_dir
from moderata.sources import csv_exports as CSV
from moderata.sources import listings as L
from moderata.sources.log import publish
from moderata.sources.tables import read_table

OBJECT_STORE_TOPIC = "s3-source"
COMMENT_TOPIC = "internet-sources"


def _listings(spark, root):
    return read_table(spark, root, "listings")


def listing_comments_job(spark: SparkSession, root: str) -> DataFrame:
    return L.listing_comments(_listings(spark, root))


def listing_payload_check_job(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    d = L.listing_payload_check(_listings(spark, root))
    bad = _listings(spark, root).join(d.filter(F.col("status") != "ok"), ["feed", "fetched_at"], "left_semi")
    bad.write.mode("overwrite").parquet(quarantine or work_dir(spark, "listing_quarantine"))
    return d


def clean_comments_job(spark: SparkSession, root: str) -> DataFrame:
    return I.clean_comments(L.listing_comments(_listings(spark, root)))


def dedup_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return I.dedup_messages(clean_comments_job(spark, root))


def ingest_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return I.ingest_progress(dedup_messages_job(spark, root))


def poll_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return I.poll_coverage(L.listing_comments(_listings(spark, root)))


def comment_messages(comments: DataFrame, source_map: DataFrame) -> DataFrame:
    """Distinct comments as messages for the comment topic. A feed's partition is the lowest that the
    source map names 'feed:<name>', else 0."""
    parts = bounded_broadcast(source_map.filter(F.col("topic") == COMMENT_TOPIC)
                              .groupBy(F.col("source").alias("_src")).agg(F.min("partition").alias("_p")))
    return (comments.withColumn("_src", F.concat(F.lit("feed:"), F.col("feed"))).join(parts, "_src", "left")
            .select(F.lit(COMMENT_TOPIC).alias("topic"), F.coalesce("_p", F.lit(0)).cast("int").alias("partition"),
                    "text", "feed", "fetched_at", "pos", "comment_id", encode_text(F.col("text")).alias("value")))


def comment_ingest(spark: SparkSession, listings: DataFrame, source_map: DataFrame, log_path: str,
                   batch_id: int, work: str) -> DataFrame:
    """New, cleaned, deduplicated comments published to the comment topic: each feed's
    partition comes from the source map ('feed:<name>'), else 0. Bad payloads are
    quarantined."""
    check = L.listing_payload_check(listings)
    (listings.join(check.filter(F.col("status") != "ok"), ["feed", "fetched_at"], "left_semi")
     .write.mode("overwrite").parquet(f"{work}/quarantine"))
    msgs = comment_messages(I.dedup_messages(I.clean_comments(L.listing_comments(listings))), source_map)
    return publish(spark, msgs, log_path, ["fetched_at", "feed", "pos"], batch_id, f"{work}/staged_{batch_id}")


def comment_ingest_job(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    work = work_dir(spark, "comment_ingest")
    out = comment_ingest(spark, _listings(spark, root), read_table(spark, root, "source_map"),
                         log_path or f"{work}/log", 0, work)
    return out.select("topic", "partition", "offset", "text", "feed", "fetched_at", "pos", "comment_id", "value")


# ---------------------------------------------------------------- CSV exports (a folder of files)

def parsed_exports(spark: SparkSession, csv_root: str) -> DataFrame:
    """The CSV exports under ``csv_root``, parsed once into a staged table."""
    return CSV.csv_rows(spark, csv_root, stage=work_dir(spark, "csv_rows"))


def csv_text_source_job(spark: SparkSession, csv_root: str) -> DataFrame:
    return CSV.csv_text_source(parsed_exports(spark, csv_root)).select("object_key", "row_number", "text_raw")


def drop_empty_job(spark: SparkSession, csv_root: str) -> DataFrame:
    return I.drop_empty(csv_text_source_job(spark, csv_root))


def encode_messages_job(spark: SparkSession, csv_root: str) -> DataFrame:
    return I.encode_messages(drop_empty_job(spark, csv_root)).select("object_key", "row_number", "value")


def assign_batches_job(spark: SparkSession, csv_root: str) -> DataFrame:
    return I.assign_batches(drop_empty_job(spark, csv_root)).select("object_key", "row_number", "batch_num")


def csv_schema_check_job(spark: SparkSession, csv_root: str, quarantine: str | None = None,
                         objects: DataFrame | None = None) -> DataFrame:
    d = CSV.csv_schema_check(parsed_exports(spark, csv_root), objects=objects)
    d.filter(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine or work_dir(spark, "csv_quarantine"))
    return d


def merge_sources_job(spark: SparkSession, csv_root: str, root: str) -> DataFrame:
    return I.merge_sources(drop_empty_job(spark, csv_root), dedup_messages_job(spark, root))


def route_topics_job(spark: SparkSession, csv_root: str, root: str, requested: dict[str, str | None],
                     default: str) -> DataFrame:
    return I.route_topics(merge_sources_job(spark, csv_root, root), read_table(spark, root, "topic_catalog"),
                          requested, default).select("origin", "text", "requested_topic", "topic")


def csv_publishable(rows: DataFrame) -> DataFrame:
    """Kept CSV texts, batched by ten per object and encoded for the object-store topic."""
    kept = I.assign_batches(I.drop_empty(CSV.csv_text_source(rows)))
    return kept.select(F.lit(OBJECT_STORE_TOPIC).alias("topic"), F.lit(0).alias("partition"),
                       "uploaded_at", "object_key", "row_number", "batch_num",
                       F.col("text_raw").alias("text"), encode_text(F.col("text_raw")).alias("value"))


def csv_ingest(spark: SparkSession, rows: DataFrame, log_path: str, batch_id: int, work: str) -> DataFrame:
    """Publishes the kept texts of the CSV exports in ``rows`` (see ``csv_rows``); objects
    without the text column are quarantined. Offsets follow (uploaded_at, object_key,
    row_number)."""
    check = CSV.csv_schema_check(rows)
    check.filter(F.col("status") == "no_text_column").write.mode("overwrite").parquet(
        f"{work}/quarantine/batch_id={batch_id}")
    return publish(spark, csv_publishable(rows), log_path, ["uploaded_at", "object_key", "row_number"],
                   batch_id, f"{work}/staged_{batch_id}")


def csv_ingest_job(spark: SparkSession, csv_root: str, log_path: str | None = None) -> DataFrame:
    work = work_dir(spark, "csv_ingest")
    out = csv_ingest(spark, parsed_exports(spark, csv_root), log_path or f"{work}/log", 0, work)
    return out.select("topic", "partition", "offset", "object_key", "row_number", "batch_num", "text", "value")
