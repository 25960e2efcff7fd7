"""Stored predictions: the current table, review views, exports and consumer health."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moderata.functions.timefn import iso_utc, utc_trunc
from moderata.operators.messages import CHAT_TOPICS, distinct_records
from moderata.operators.ordered import bounded_broadcast, top_n
from moderata.operators.quantiles import nearest_rank
from moderata.sources.schemas import KEY, PREDICTION

PREDICTION_COLUMNS = [f.name for f in PREDICTION.fields]


def prediction_upsert(history: DataFrame) -> DataFrame:
    """One row per scored record: the latest scoring, ties to the larger id. Grouping is
    by record key with partial aggregation; merging any split of the input in any
    order gives the same rows."""
    rest = [c for c in history.columns if c not in (*KEY, "timestamp", "id")]
    best = history.groupBy(*KEY).agg(F.max(F.struct("timestamp", "id", *rest)).alias("_b"))
    return best.select(*KEY, "_b.id", "_b.timestamp", *[f"_b.{c}" for c in rest])


def resolve_source(df: DataFrame, source_map: DataFrame) -> DataFrame:
    """source = stored source, else the mapped name of (topic, partition), else the topic."""
    names = bounded_broadcast(
        source_map.select("topic", "partition", F.col("source").alias("_mapped"))
        .dropDuplicates(["topic", "partition"]))
    return (df.join(names, ["topic", "partition"], "left")
            .withColumn("source", F.coalesce("source", "_mapped", "topic")).drop("_mapped"))


def review_rows(df: DataFrame) -> DataFrame:
    """The review table's form: display labels and latency rounded to 1 decimal."""
    shown = (F.when(F.col("prediction_label") == "toxic", F.lit("TOXIC"))
              .when(F.col("prediction_label") == "non_toxic", F.lit("OK")))
    return df.select("id", "timestamp", "source", "partition", "text", shown.alias("prediction"),
                     F.round("processing_time_ms", 1).alias("processing_time_ms"),
                     "text_length", "batch_id")


def review_table(history: DataFrame, source_map: DataFrame,
                 filters: Mapping[str, Iterable] | None = None) -> DataFrame:
    """Distinct stored predictions in review form; ``filters`` maps output columns to
    allowed values (null never passes). Copies of a row are alike, so rows are filtered before
    the copies are dropped and only those that pass are shuffled."""
    out = review_rows(resolve_source(history, source_map))
    for col, allowed in (filters or {}).items():
        out = out.filter(F.col(col).isin(list(allowed)))
    return out.dropDuplicates(["id"])


def recent_predictions(history: DataFrame, n: int = 200) -> DataFrame:
    """The newest ``n`` distinct stored predictions, ranked newest first (larger id on ties)."""
    ranked = top_n(history, n, [F.col("timestamp").desc(), F.col("id").desc()], dedupe=["id"])
    return ranked.select("rank", *PREDICTION_COLUMNS)


def recent_by_source(history: DataFrame, source_map: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` distinct predictions of each resolved source."""
    d = resolve_source(history, source_map)
    ranked = top_n(d, n, [F.col("timestamp").desc(), F.col("id").desc()], partition=["source"],
                   dedupe=["id"])
    return ranked.select("source", "rank", "id", "timestamp", "text", "prediction_label",
                         "processing_time_ms")


def recent_toxic_messages(history: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` records whose latest scoring is toxic."""
    cur = prediction_upsert(history).filter(F.col("prediction_label") == "toxic")
    ranked = top_n(cur, n, [F.col("timestamp").desc(), F.col("topic"), F.col("partition"), F.col("offset")])
    return ranked.select("rank", "topic", "partition", "offset", "timestamp", "source", "text",
                         "processing_time_ms")


def source_toxicity_hourly(history: DataFrame, source_map: DataFrame) -> DataFrame:
    """Per resolved source and scoring hour over current predictions: volume, toxic share,
    missing predictions and classifier latency."""
    cur = resolve_source(prediction_upsert(history), source_map)
    return (cur.groupBy("source", utc_trunc("hour", "timestamp").alias("hour")).agg(
                F.count(F.lit(1)).alias("predictions"),
                F.count_if(F.col("prediction_label") == "toxic").alias("toxic"),
                F.count_if(F.col("prediction").isNull()).alias("null_predictions"),
                F.mean("processing_time_ms").alias("mean_processing_ms"),
                F.max("processing_time_ms").alias("max_processing_ms"))
            .withColumn("toxic_share", F.col("toxic") / F.col("predictions"))
            .select("source", "hour", "predictions", "toxic", "null_predictions", "toxic_share",
                    "mean_processing_ms", "max_processing_ms"))


def _json(*cols) -> F.Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def predictions_json(history: DataFrame) -> DataFrame:
    """id and one JSON object per stored prediction; nulls kept, non-ASCII unescaped."""
    return history.select("id", _json(
        "text", "partition", "topic", "prediction", "prediction_label", "processing_time_ms",
        iso_utc("timestamp").alias("timestamp"), "batch_id").alias("json"))


def review_export(history: DataFrame, source_map: DataFrame, n: int = 200) -> DataFrame:
    """id and one JSON line in review form for each of the newest ``n`` predictions."""
    rows = review_rows(resolve_source(recent_predictions(history, n), source_map))
    return rows.select("id", _json(
        iso_utc("timestamp").alias("timestamp"), "source", "partition", "text",
        "prediction", "processing_time_ms", "batch_id").alias("line"))


def consumer_lag(records: DataFrame, history: DataFrame) -> DataFrame:
    """Per chat topic partition: log end, last scored offset, lag and unscored records."""
    log = records.filter(F.col("topic").isin(*CHAT_TOPICS)).select("topic", "partition", "offset")
    ends = log.groupBy("topic", "partition").agg(F.max("offset").alias("log_end"))
    # One row per topic partition; AQE broadcasts it from its measured size.
    scored = history.groupBy("topic", "partition").agg(F.max("offset").alias("last_scored"))
    pending = (log.join(scored, ["topic", "partition"], "left")
               .filter(F.col("last_scored").isNull() | (F.col("offset") > F.col("last_scored")))
               .groupBy("topic", "partition").agg(F.count_distinct("offset").alias("unscored")))
    return (ends.join(scored, ["topic", "partition"], "left")
            .join(pending, ["topic", "partition"], "left")
            .select("topic", "partition", "log_end", "last_scored",
                    (F.col("log_end") - F.col("last_scored")).alias("lag"),
                    F.coalesce("unscored", F.lit(0)).alias("unscored")))


def end_to_end_delay(history: DataFrame, records: DataFrame, source_map: DataFrame) -> DataFrame:
    """Per resolved source and log hour: scored records, nearest-rank p50 and p95 delay from
    log time to scoring, and the largest delay, in seconds."""
    cur = prediction_upsert(history).select(*KEY, "timestamp", "source")
    logged = distinct_records(records.select(*KEY, F.col("timestamp").alias("_logged")))
    d = (cur.join(logged, KEY)
         .withColumn("delay_s", (F.unix_micros("timestamp") - F.unix_micros("_logged")) / F.lit(1e6))
         .withColumn("hour", utc_trunc("hour", "_logged")))
    d = resolve_source(d, source_map)
    stats = d.groupBy("source", "hour").agg(F.count(F.lit(1)).alias("scored"),
                                            F.max("delay_s").alias("max_s"))
    q = nearest_rank(d, ["source", "hour"], "delay_s", {"p50_s": 0.5, "p95_s": 0.95},
                     F.floor(F.col("delay_s") / 60))
    return (stats.join(q, ["source", "hour"], "left")
            .select("source", "hour", "scored", "p50_s", "p95_s", "max_s"))


def toxicity_drift(history: DataFrame, source_map: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Per resolved source and scoring day over current predictions: toxic share, the share
    over the previous ``trailing_days`` days (null without history) and their difference,
    to flag a source whose mix changes suddenly. The trailing window runs over one row per
    source and day, so its size is bounded by time."""
    cur = resolve_source(prediction_upsert(history), source_map)
    daily = cur.groupBy("source", utc_trunc("day", "timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("prediction_label") == "toxic").alias("toxic"))
    day_no = F.floor(F.unix_seconds("day") / 86400)
    w = Window.partitionBy("source").orderBy(day_no).rangeBetween(-trailing_days, -1)
    trailing = F.sum("toxic").over(w) / F.sum("predictions").over(w)
    return (daily.withColumn("toxic_share", F.col("toxic") / F.col("predictions"))
            .withColumn("trailing_share", trailing)
            .withColumn("drift", F.col("toxic_share") - F.col("trailing_share")))


# Text-length bands for latency reports: (label, lower bound inclusive), ascending.
LENGTH_BANDS = (("<100", 0), ("100-499", 100), ("500-1999", 500), ("2000-9999", 2000), ("10000+", 10000))


def length_band(length: F.Column) -> F.Column:
    out = F.when(length.isNull(), F.lit(None).cast("string"))
    for label, low in reversed(LENGTH_BANDS):
        out = out.when(length >= F.lit(low), F.lit(label))
    return out


def scorer_latency_by_length(history: DataFrame) -> DataFrame:
    """Classifier processing time of current predictions by text-length band: count, mean,
    nearest-rank p50 and p95, and maximum, in milliseconds."""
    cur = prediction_upsert(history).withColumn("length_band", length_band(F.col("text_length")))
    stats = cur.groupBy("length_band").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.mean("processing_time_ms").alias("mean_ms"),
        F.max("processing_time_ms").alias("max_ms"))
    q = nearest_rank(cur, ["length_band"], "processing_time_ms", {"p50_ms": 0.5, "p95_ms": 0.95},
                     F.floor(F.col("processing_time_ms") / 10))
    return stats.join(q, "length_band", "left").select(
        "length_band", "predictions", "mean_ms", "p50_ms", "p95_ms", "max_ms")
