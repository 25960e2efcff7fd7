"""The moderation core shared by the stream, the backfill and the batch jobs: decode,
judge blanks, score, attribute a source, and split the outcome into predictions,
dead letters and per-batch tallies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderata.functions.text import cut
from moderata.operators import messages as M
from moderata.operators import scoring as S
from moderata.operators.ordered import spread_for_cpu, top_n
from moderata.sources.schemas import KEY

PREDICTION_COLUMNS = ["topic", "partition", "offset", "source", "text", "text_length", "prediction",
                      "prediction_label", "processing_time_ms", "timestamp", "batch_id"]
# Schema of the stored prediction table (batch_id is its partition column).
PREDICTION_TABLE = ("topic string, partition int, offset bigint, source string, text string, text_length int, "
                    "prediction int, prediction_label string, processing_time_ms double, timestamp timestamp, "
                    "batch_id bigint")


def flagged_messages(records: DataFrame) -> DataFrame:
    """Decoded messages of the records, one per key, with is_blank."""
    return M.distinct_records(M.flag_blank(M.decode_messages(records)))


def score_records(records: DataFrame, scorer, source_map: DataFrame) -> DataFrame:
    """Outcome of every decoded record: key, text, kafka_timestamp, source, is_blank and the
    scorer's outcome columns."""
    flagged = flagged_messages(records).select(*KEY, "text", "kafka_timestamp", "is_blank")
    scored = S.classify_with_retry(flagged, scorer)
    return M.attribute_source(scored, source_map)


def stored_predictions(scored: DataFrame, batch_id: Column | int | None,
                       scored_at: Column | None = None) -> DataFrame:
    return S.prediction_records(scored, batch_id, scored_at).select(*PREDICTION_COLUMNS)


def write_outputs(spark: SparkSession, scored: DataFrame, out_root: str, batch_id: Column | int,
                  scored_at: Column | None = None, replace_all: bool = False) -> None:
    """Writes predictions, dead letters and tallies, each partitioned by batch_id. By default
    only the written batch's partition is replaced, so writing a batch again replaces it
    instead of adding rows; ``replace_all`` replaces the whole tables (a full rebuild)."""
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id).cast("long")
    staged = scored.withColumn("batch_id", bid)
    mode = "static" if replace_all else "dynamic"

    def write(df: DataFrame, name: str) -> None:
        if not replace_all and not isinstance(batch_id, Column):
            # The batch's own folder: a replay also clears it where the batch now has no rows.
            df.drop("batch_id").write.mode("overwrite").parquet(f"{out_root}/{name}/batch_id={batch_id}")
            return
        (df.write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy("batch_id").parquet(f"{out_root}/{name}"))
    write(stored_predictions(staged, None, scored_at), "predictions")
    write(S.failed_messages(staged).withColumn("batch_id", bid), "dead_letters")
    write(S.batch_outcomes(staged), "batch_outcomes")


def current_predictions(spark: SparkSession, out_root: str) -> DataFrame:
    """Stored predictions, one per record: the earliest batch that stored it."""
    d = spark.read.schema(PREDICTION_TABLE).parquet(f"{out_root}/predictions")
    best = d.groupBy(*KEY).agg(F.min(F.struct("batch_id", *[c for c in PREDICTION_COLUMNS
                                                              if c not in (*KEY, "batch_id")])).alias("_b"))
    return best.select(*KEY, *[F.col(f"_b.{c}").alias(c) for c in PREDICTION_COLUMNS if c not in KEY])


def recent_moderation(records: DataFrame, source_map: DataFrame, scorer, n: int = 200) -> DataFrame:
    """The ``n`` newest non-blank messages by log time (ties by key) with source and label.

    The newest rows are chosen first, with per-task limits before any shuffle, and only
    those ``n`` rows are scored: the score does not decide which rows are newest. Landed
    copies share a rank and collapse after the limit.
    """
    flagged = M.flag_blank(M.decode_messages(spread_for_cpu(records))).filter(~F.col("is_blank"))
    newest = top_n(flagged, n, [F.col("kafka_timestamp").desc(), F.col("topic"), F.col("partition"),
                                F.col("offset")], dedupe=KEY)
    scored = M.attribute_source(scorer.score(newest), source_map)
    return scored.select("topic", "partition", "offset", F.col("kafka_timestamp").alias("timestamp"),
                         "source", cut("text", 200).alias("text"),
                         S.prediction_label(F.col("prediction")).alias("prediction_label"))
