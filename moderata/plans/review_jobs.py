"""Jobs over stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moderata.operators import review as R
from moderata.session import work_dir
from moderata.sources.tables import read_table
from moderata.sources.versioned import read_current, replace


def _hist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_history")


def _map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_map")


def merge_predictions(spark: SparkSession, updates: DataFrame, table: str) -> DataFrame:
    """Merges ``updates`` into the keyed current table at ``table`` (latest scoring per record
    wins) and returns it. The merge is associative and idempotent; readers see the old table or the new one
    (see ``sources.versioned``)."""
    stored = read_current(spark, table, updates.schema)  # a topic such as 007 stays text
    merged = R.prediction_upsert(updates if stored is None else stored.unionByName(updates))
    return replace(merged, table, partition_by=["topic"])


def prediction_upsert_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    out = table or work_dir(spark, "current_predictions")
    hist = _hist(spark, root)
    merge_predictions(spark, hist, out)
    return merge_predictions(spark, hist, out).select(
        "topic", "partition", "offset", "id", "timestamp", "source", "text", "prediction",
        "prediction_label", "processing_time_ms", "text_length", "batch_id")


def recent_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    return R.recent_predictions(_hist(spark, root))


def recent_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return R.recent_by_source(_hist(spark, root), _map(spark, root))


def review_table_job(spark: SparkSession, root: str) -> DataFrame:
    return R.review_table(_hist(spark, root), _map(spark, root), {"prediction": {"TOXIC"}})


def recent_toxic_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return R.recent_toxic_messages(_hist(spark, root))


def source_toxicity_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return R.source_toxicity_hourly(_hist(spark, root), _map(spark, root))


def predictions_json_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    d = R.predictions_json(_hist(spark, root))
    d.select("json").write.mode("overwrite").text(out or work_dir(spark, "predictions_json"))
    return d


def review_export_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    d = R.review_export(_hist(spark, root), _map(spark, root))
    d.select("line").coalesce(1).write.mode("overwrite").text(out or work_dir(spark, "review_export"))
    return d


def consumer_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return R.consumer_lag(read_table(spark, root, "message_log"), _hist(spark, root))


def end_to_end_delay_job(spark: SparkSession, root: str) -> DataFrame:
    return R.end_to_end_delay(_hist(spark, root), read_table(spark, root, "message_log"), _map(spark, root))


# Reference SQL (DuckDB dialect, tables as views under their names).

_UPSERT = """
SELECT topic, "partition", "offset", id, "timestamp", source, text, prediction, prediction_label,
       processing_time_ms, text_length, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset"
                                   ORDER BY "timestamp" DESC, id DESC) AS rn
      FROM prediction_history) WHERE rn = 1
"""

_MAPPED = 'SELECT DISTINCT topic, "partition", source AS mapped FROM source_map'

PREDICTION_UPSERT_SQL = _UPSERT

RECENT_PREDICTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM prediction_history)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank, id, "timestamp", topic,
         "partition", "offset", source, text, prediction, prediction_label, processing_time_ms, text_length, batch_id
  FROM d) WHERE rank <= 200
"""

RECENT_BY_SOURCE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM prediction_history),
m AS ({_MAPPED}),
s AS (SELECT d.id, d."timestamp", d.text, d.prediction_label, d.processing_time_ms,
             coalesce(d.source, m.mapped, d.topic) AS rsource
      FROM d LEFT JOIN m ON d.topic = m.topic AND d."partition" = m."partition")
SELECT rsource AS source, rank, id, "timestamp", text, prediction_label, processing_time_ms FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY rsource ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank
  FROM s) WHERE rank <= 50
"""

REVIEW_TABLE_TOXIC_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM prediction_history),
m AS ({_MAPPED})
SELECT d.id, d."timestamp", coalesce(d.source, m.mapped, d.topic) AS source, d."partition", d.text,
       CASE d.prediction_label WHEN 'toxic' THEN 'TOXIC' WHEN 'non_toxic' THEN 'OK' END AS prediction,
       round(d.processing_time_ms, 1) AS processing_time_ms, d.text_length, d.batch_id
FROM d LEFT JOIN m ON d.topic = m.topic AND d."partition" = m."partition"
WHERE d.prediction_label = 'toxic'
"""

RECENT_TOXIC_MESSAGES_SQL = f"""
WITH u AS ({_UPSERT})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, topic, "partition", "offset") AS INTEGER) AS rank,
         topic, "partition", "offset", "timestamp", source, text, processing_time_ms
  FROM u WHERE prediction_label = 'toxic') WHERE rank <= 100
"""

SOURCE_TOXICITY_HOURLY_SQL = f"""
WITH u AS ({_UPSERT}),
m AS ({_MAPPED}),
s AS (SELECT u.*, coalesce(u.source, m.mapped, u.topic) AS rsource
      FROM u LEFT JOIN m ON u.topic = m.topic AND u."partition" = m."partition")
SELECT rsource AS source, date_trunc('hour', "timestamp") AS hour, count(*) AS predictions,
       count(*) FILTER (WHERE prediction_label = 'toxic') AS toxic,
       count(*) FILTER (WHERE prediction IS NULL) AS null_predictions,
       CAST(count(*) FILTER (WHERE prediction_label = 'toxic') AS DOUBLE) / count(*) AS toxic_share,
       avg(processing_time_ms) AS mean_processing_ms, max(processing_time_ms) AS max_processing_ms
FROM s GROUP BY rsource, date_trunc('hour', "timestamp")
"""

CONSUMER_LAG_SQL = """
WITH l AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log
           WHERE topic IN ('s3-source', 'internet-sources')),
e AS (SELECT topic, "partition", max("offset") AS log_end FROM l GROUP BY topic, "partition"),
s AS (SELECT topic, "partition", max("offset") AS last_scored FROM prediction_history GROUP BY topic, "partition"),
u AS (SELECT l.topic, l."partition", count(*) AS unscored
      FROM l LEFT JOIN s ON l.topic = s.topic AND l."partition" = s."partition"
      WHERE s.last_scored IS NULL OR l."offset" > s.last_scored GROUP BY l.topic, l."partition")
SELECT e.topic, e."partition", e.log_end, s.last_scored, e.log_end - s.last_scored AS lag,
       coalesce(u.unscored, 0) AS unscored
FROM e LEFT JOIN s ON e.topic = s.topic AND e."partition" = s."partition"
       LEFT JOIN u ON e.topic = u.topic AND e."partition" = u."partition"
"""


def toxicity_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return R.toxicity_drift(_hist(spark, root), _map(spark, root))


def scorer_latency_by_length_job(spark: SparkSession, root: str) -> DataFrame:
    return R.scorer_latency_by_length(_hist(spark, root))

END_TO_END_DELAY_SQL = f"""
WITH u AS ({_UPSERT}),
m AS ({_MAPPED}),
l AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS logged FROM message_log),
d AS (SELECT coalesce(u.source, m.mapped, u.topic) AS source,
             make_timestamp(CAST(floor(epoch_us(l.logged) / 3600000000) AS BIGINT) * 3600000000) AS hour,
             (epoch_us(u."timestamp") - epoch_us(l.logged)) / 1000000.0 AS delay_s
      FROM u JOIN l ON u.topic = l.topic AND u."partition" = l."partition" AND u."offset" = l."offset"
      LEFT JOIN m ON u.topic = m.topic AND u."partition" = m."partition"),
k AS (SELECT *, count(*) OVER (PARTITION BY source, hour ORDER BY delay_s
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
             count(*) OVER (PARTITION BY source, hour) AS n
      FROM d)
SELECT source, hour, count(*) AS scored,
       min(delay_s) FILTER (WHERE at_or_below >= 0.5 * n) AS p50_s,
       min(delay_s) FILTER (WHERE at_or_below >= 0.95 * n) AS p95_s,
       max(delay_s) AS max_s
FROM k GROUP BY source, hour
"""

SCORER_LATENCY_BY_LENGTH_SQL = f"""
WITH u AS ({_UPSERT}),
b AS (SELECT CASE WHEN text_length IS NULL THEN NULL
                  WHEN text_length >= 10000 THEN '10000+' WHEN text_length >= 2000 THEN '2000-9999'
                  WHEN text_length >= 500 THEN '500-1999' WHEN text_length >= 100 THEN '100-499'
                  ELSE '<100' END AS length_band, processing_time_ms FROM u),
k AS (SELECT *, count(processing_time_ms) OVER (PARTITION BY length_band ORDER BY processing_time_ms
                                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
             count(processing_time_ms) OVER (PARTITION BY length_band) AS n
      FROM b)
SELECT length_band, count(*) AS predictions, avg(processing_time_ms) AS mean_ms,
       min(processing_time_ms) FILTER (WHERE at_or_below >= 0.5 * n) AS p50_ms,
       min(processing_time_ms) FILTER (WHERE at_or_below >= 0.95 * n) AS p95_ms,
       max(processing_time_ms) AS max_ms
FROM k GROUP BY length_band
"""

TOXICITY_DRIFT_SQL = f"""
WITH u AS ({_UPSERT}),
m AS ({_MAPPED}),
s AS (SELECT coalesce(u.source, m.mapped, u.topic) AS source,
             CAST(floor(epoch_us(u."timestamp") / 86400000000) AS BIGINT) AS day_no, u.prediction_label
      FROM u LEFT JOIN m ON u.topic = m.topic AND u."partition" = m."partition"),
d AS (SELECT source, day_no, count(*) AS predictions, count(*) FILTER (WHERE prediction_label = 'toxic') AS toxic
      FROM s GROUP BY source, day_no),
w AS (SELECT *, sum(toxic) OVER (PARTITION BY source ORDER BY day_no RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS t7,
             sum(predictions) OVER (PARTITION BY source ORDER BY day_no RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS n7
      FROM d)
SELECT source, make_timestamp(day_no * 86400000000) AS day, predictions, toxic,
       CAST(toxic AS DOUBLE) / predictions AS toxic_share,
       CAST(t7 AS DOUBLE) / n7 AS trailing_share,
       CAST(toxic AS DOUBLE) / predictions - CAST(t7 AS DOUBLE) / n7 AS drift
FROM w
"""
