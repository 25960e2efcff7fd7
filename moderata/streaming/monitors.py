"""Streams that keep counters and snapshots current: log volume, scorer metrics, scraped
counters and the newest predictions.

Windowed counts run in update mode: every micro-batch appends the windows it changed,
tagged with its batch id, so finished windows are final and open ones stay visible;
readers take each window's newest row (``latest_windows``). From time to time the versions
are merged into one table. The watermark bounds state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moderata.operators import metrics as MT
from moderata.operators.ordered import top_n
from moderata.session import path_exists
from moderata.sources.schemas import KEY
from moderata.sources.versioned import read_current, replace
from moderata.streaming.common import start

LATENCY_BOUNDS_MS = (100, 250, 500, 1000, 2500)
VOLUME_KEYS = ["topic", "partition", "minute"]
MINUTE_KEYS = [*MT.SERIES, "minute"]
WINDOW_KEYS = ["window_start", "window_end", "instance", "handler", "method"]


#: Batches after which the windows they changed are merged into one table.
MERGE_EVERY = 100


def _append_versions(out: str, keys: list[str], combined=None):
    """Writes each micro-batch into ``out``. ``combined`` makes one row per key of the rows of several batches; if it is
    not given, the newest row stays."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        merged = _merged(spark, out)
        if batch_id - (merged.first()["upto"] if merged else -1) >= MERGE_EVERY:
            replace((combined or _newest)(_versions(spark, out), keys).withColumn("upto", F.lit(batch_id).cast("long")), f"{out}/_merged")
    return each_batch


def _merged(spark: SparkSession, out: str) -> DataFrame | None:
    d = read_current(spark, f"{out}/_merged")
    return None if d is None or d.isEmpty() else d


def _versions(spark: SparkSession, out: str) -> DataFrame:
    """The merged windows and those of the batches since, with the batch that wrote them. What a reader opens does not
    grow with the number of batches."""
    merged = _merged(spark, out)
    if merged is None:
        return spark.read.parquet(out).withColumn("batch_id", F.col("batch_id").cast("long"))
    later, batch_id = [], merged.first()["upto"] + 1
    while path_exists(spark, path := f"{out}/batch_id={batch_id}"):
        later.append(path)
        batch_id += 1
    merged = merged.drop("upto")
    if not later:
        return merged
    since = spark.read.option("basePath", out).parquet(*later)
    return merged.unionByName(since.withColumn("batch_id", F.col("batch_id").cast("long")))


def _newest(versions: DataFrame, keys: list[str]) -> DataFrame:
    rest = [c for c in versions.columns if c not in keys and c != "batch_id"]
    best = versions.groupBy(*keys).agg(F.max(F.struct("batch_id", *rest)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in rest], "_b.batch_id")


def latest_windows(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest version of every window row written by a monitor stream."""
    return _newest(_versions(spark, out), keys).drop("batch_id")


def counter_minutes_stream(samples: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the samples of every metric series by minute, so that rates and quantiles need not read the scraped history
    again: each run reads only files that came since the last one. Late and repeated samples find their minute."""
    append = _append_versions(out, MINUTE_KEYS, _joined_points)
    return start(samples.writeStream.foreachBatch(lambda batch, batch_id: append(MT.minute_points(batch), batch_id)),
                 checkpoint, trigger)


def _joined_points(versions: DataFrame, keys: list[str]) -> DataFrame:
    return MT.merge_points(versions).withColumn("batch_id", F.lit(None).cast("long"))


def counter_minutes(spark: SparkSession, out: str) -> DataFrame:
    """The table kept by ``counter_minutes_stream``, for use in place of raw samples."""
    return MT.merge_points(_versions(spark, out))


def log_volume_stream(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                      watermark: str = "10 minutes") -> StreamingQuery:
    """Records per topic partition and minute; a landed copy counts once."""
    d = (records.withWatermark("timestamp", watermark)
         .dropDuplicates([*KEY, "timestamp"])
         .groupBy(F.window("timestamp", "1 minute"), "topic", "partition")
         .agg(F.count(F.lit(1)).alias("records"))
         .select("topic", "partition", F.col("window.start").alias("minute"), "records"))
    return start(d.writeStream.outputMode("update").foreachBatch(_append_versions(out, VOLUME_KEYS)), checkpoint, trigger)


def metrics_stream(requests: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                   watermark: str = "30 minutes", window: str = "5 minutes",
                   slide: str = "1 minute") -> StreamingQuery:
    """Requests, server errors, mean latency and latency-bucket counts per sliding window and
    (instance, handler, method). A request id shipped twice counts once."""
    dur = F.col("duration_ms")
    d = (requests.withWatermark("ts", watermark)
         .dropDuplicates(["request_id", "ts"])
         .groupBy(F.window("ts", window, slide), "instance", "handler", "method")
         .agg(F.count(F.lit(1)).alias("requests"),
              F.count_if(F.col("status").startswith("5")).alias("errors"),
              F.avg(dur).alias("mean_duration_ms"),
              *[F.count_if(dur <= b).alias(f"le_{b}") for b in LATENCY_BOUNDS_MS])
         .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                 "instance", "handler", "method", "requests", "errors", "mean_duration_ms",
                 *[f"le_{b}" for b in LATENCY_BOUNDS_MS]))
    return start(d.writeStream.outputMode("update").foreachBatch(_append_versions(out, WINDOW_KEYS)), checkpoint, trigger)


def recent_stream(spark: SparkSession, predictions: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None, n: int = 200) -> StreamingQuery:
    """Keeps the newest ``n`` stored predictions: each micro-batch replaces the snapshot by the newest of it and the
    new rows. A batch that runs again changes nothing."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stored = read_current(spark, out, batch.schema)
        rows = batch if stored is None else batch.unionByName(stored)
        replace(top_n(rows, n, [F.col("timestamp").desc(), F.col("id").desc()], dedupe=["id"]).drop("rank"), out)

    return start(predictions.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    return read_current(spark, out)
