"""The message log: bounded scans, streams, and a file-backed log that can be appended to.

A Kafka cluster is the production log; a folder of Parquet laid out by
``topic=/partition=`` with the same record schema is the file-backed one, used for
landed copies and for publishing where no broker is reachable.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderata.session import path_exists
from moderata.sources.schemas import LOG_RECORD
from moderata.sources.tables import stream_parquet
from moderata.sources.versioned import read_current, replace

LOG_COLUMNS = [f.name for f in LOG_RECORD.fields]


def topic_list(topics: str | Iterable[str]) -> list[str]:
    """Topics given as a list or one comma-separated string; names are not trimmed."""
    return topics.split(",") if isinstance(topics, str) else list(topics)


def log_scan(records: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Every record of the listed topics, columns unchanged, repeats kept."""
    return records.filter(F.col("topic").isin(topic_list(topics))).select(*LOG_COLUMNS)


def read_log(spark: SparkSession, path: str, topics: str | Iterable[str]) -> DataFrame:
    """Bounded read of a file-backed log; a topic-partitioned layout is pruned by folder."""
    return log_scan(spark.read.schema(LOG_RECORD).parquet(path), topics)


def file_log_stream(spark: SparkSession, path: str, topics: str | Iterable[str],
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a file-backed log with the fixed record schema; offsets may have gaps."""
    return log_scan(stream_parquet(spark, path, LOG_RECORD, max_files_per_trigger), topics)


def kafka_log_stream(spark: SparkSession, bootstrap_servers: str, topics: str | Iterable[str],
                     max_offsets_per_trigger: int | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Stream of a Kafka log: several topics, headers included, missing offsets tolerated.
    Needs the Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topic_list(topics)))
              .option("includeHeaders", "true")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*LOG_COLUMNS)


def kafka_log_scan(spark: SparkSession, bootstrap_servers: str,
                   topics: str | Iterable[str]) -> DataFrame:
    """Bounded read of the same topics from Kafka, earliest to latest."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topic_list(topics)))
            .option("includeHeaders", "true")
            .option("startingOffsets", "earliest").option("endingOffsets", "latest")
            .load().select(*LOG_COLUMNS))


_ENDS = "topic string, partition int, end long"


def _commit_path(log_path: str, batch_id: int) -> str:
    return f"{log_path.rstrip('/')}/_publish_batches/batch_id={batch_id}"


def publish(spark: SparkSession, messages: DataFrame, log_path: str, order: Sequence[str],
            batch_id: int, staging_path: str) -> DataFrame:
    """Append ``messages`` (``topic``, ``partition``, ``value`` and any other columns) to a
    file-backed log and return the appended records with their offsets.

    Each topic partition continues from its largest offset, in ``order`` (which must be unique per
    partition). A ``batch_id`` already recorded for a topic partition appends nothing, so a replayed
    publish adds no duplicates. ``staging_path`` belongs to the batch: once it is written, a run of the
    batch that follows takes records and offsets from there, appends what the log lacks and returns them all.

    A small table beside the log holds the largest offset of each topic partition. Offsets are entered there
    before records are appended, so an append reads nothing of earlier batches. Only the first one to a
    partition that others have filled reads that partition. After that, this function is its one writer; a batch
    that was interrupted is run again before the next one.
    """
    ends_path = f"{log_path.rstrip('/')}/_ends"
    known = read_current(spark, ends_path, _ENDS)
    ends = {} if known is None else {(r.topic, r.partition): r.end for r in known.collect()}
    resumed = path_exists(spark, f"{staging_path}/_SUCCESS")
    if not resumed:
        msgs = messages
        if path_exists(spark, _commit_path(log_path, batch_id)):
            done = spark.read.schema("topic string, partition int").parquet(_commit_path(log_path, batch_id))
            msgs = msgs.join(done, ["topic", "partition"], "left_anti")
        # The staged table is written once, so the offsets seen by the log and by the
        # caller are the same even if a task is retried.
        (_numbered(spark, msgs, order, f"{staging_path}_in_order", log_path, ends)
         .withColumn("timestamp", F.current_timestamp()).write.mode("overwrite").parquet(staging_path))
    staged = spark.read.parquet(staging_path)
    new_ends = {(r.topic, r.partition): r.end for r in staged.groupBy("topic", "partition").agg(F.max("offset").alias("end")).collect()}
    ends |= {k: max(end, ends.get(k, end)) for k, end in new_ends.items()}
    replace(_small_table(spark, [(*k, end) for k, end in ends.items()], "end"), ends_path)
    _append(spark, staged, log_path, resumed)
    _small_table(spark, list(new_ends)).write.mode("overwrite").parquet(_commit_path(log_path, batch_id))
    return staged


def _small_table(spark: SparkSession, rows: list[tuple], *numbers: str) -> DataFrame:
    """A table of topic, partition and ``numbers``, in one file; for a few rows of each topic partition."""
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), *((name, pa.int64()) for name in numbers)])
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)).coalesce(1)


def _add_stored_ends(spark: SparkSession, wanted: set[tuple[str, int]], log_path: str, ends: dict[tuple[str, int], int]) -> None:
    """Adds to ``ends`` the largest offsets of the topic partitions in ``wanted`` that it lacks, as far as the log has them."""
    unknown = wanted - ends.keys()
    if not unknown or not path_exists(spark, log_path):
        return
    among = F.lit(False)
    for topic, partition in unknown:
        among = among | ((F.col("topic") == topic) & (F.col("partition") == partition))
    stored = spark.read.schema(LOG_RECORD).parquet(log_path).filter(among).groupBy("topic", "partition").agg(F.max("offset").alias("end"))
    ends |= {(r.topic, r.partition): r.end for r in stored.collect()}


def _numbered(spark: SparkSession, messages: DataFrame, order: Sequence[str], path: str, log_path: str,
              ends: dict[tuple[str, int], int]) -> DataFrame:
    """Adds ``offset``: within each topic partition, messages follow its largest offset in ``order``.

    All messages are dealt by ranges of (topic, partition, order), so the messages of one partition are
    sorted by many tasks. Sorted and written to ``path``, each has a number in its range; what the
    earlier ranges of its partition hold comes on top. One row per range and topic partition comes to the driver.
    """
    by = ["topic", "partition", *order]
    (messages.repartitionByRange(*by).sortWithinPartitions(*by)
     .withColumn("_at", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path))
    # The upper bits of such an id are the task's number, the lower 33 the row's number in it.
    placed = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    ranges = sorted(placed.where("topic is not null and partition is not null").groupBy("topic", "partition", "_range")
                    .agg(F.min("_at").alias("first"), F.count("*").alias("n")).collect())
    ends = dict(ends)
    _add_stored_ends(spark, {(r.topic, r.partition) for r in ranges}, log_path, ends)
    shifts = []
    for topic, partition, at, first, n in ranges:
        end = ends.get((topic, partition), -1)
        shifts.append((topic, partition, at, end + 1 - first))
        ends[topic, partition] = end + n
    shift = _small_table(spark, shifts, "_range", "_shift")
    return (placed.join(F.broadcast(shift), ["topic", "partition", "_range"])
            .withColumn("offset", F.col("_at") + F.col("_shift")).drop("_range", "_at", "_shift"))


def _append(spark: SparkSession, staged: DataFrame, log_path: str, resumed: bool) -> None:
    """Appends the staged records. Only a ``resumed`` batch may have left some of them in the
    log; then records from its smallest offset on are looked at."""
    record = staged.select(
        (F.col("key") if "key" in staged.columns else F.lit(None).cast("binary")).alias("key"),
        "value", "topic", "partition", "offset", "timestamp",
        F.lit(1).alias("timestampType"),
        (F.col("headers") if "headers" in staged.columns
         else F.lit(None).cast(LOG_RECORD["headers"].dataType)).alias("headers"))
    if resumed and path_exists(spark, log_path):
        first = staged.agg(F.min("offset")).first()[0]
        stored = (spark.read.schema(LOG_RECORD).parquet(log_path).where(F.col("offset") >= F.lit(first))
                  .select("topic", "partition", "offset"))
        record = record.join(stored, ["topic", "partition", "offset"], "left_anti").select(*LOG_COLUMNS)
    record.write.mode("append").partitionBy("topic", "partition").parquet(log_path)


def kafka_publish(messages: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Writes ``messages`` (``topic``, ``value`` and optionally ``partition``, ``key``,
    ``headers``) to Kafka; each row goes to its own topic and, when given, partition.
    Needs the Kafka connector on the classpath."""
    cols = [c for c in ("key", "value", "topic", "partition", "headers") if c in messages.columns]
    w = messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def kafka_publish_stream(messages: DataFrame, bootstrap_servers: str, checkpoint: str,
                         trigger: dict | None = None):
    """Streaming form of ``kafka_publish`` with a checkpoint (at-least-once delivery)."""
    cols = [c for c in ("key", "value", "topic", "partition", "headers") if c in messages.columns]
    return (messages.select(*cols).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
