"""Jobs that score the landed log with the recorded classifier replies as the scorer."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderata.functions.jsontext import message_text, value_string
from moderata.functions.timefn import utc_trunc
from moderata.functions.text import is_blank
from moderata.operators import scoring as S
from moderata.operators.messages import distinct_records
from moderata.operators.model import fit_toxicity_model, score_texts
from moderata.operators.ordered import spread_for_cpu
from moderata.plans import moderation as MOD
from moderata.plans.log_jobs import chat_records
from moderata.session import path_exists, work_dir
from moderata.sources.log import log_scan
from moderata.sources.schemas import KEY
from moderata.sources.tables import read_table
from moderata.sources.versioned import read_current, replace


RECORD_COLUMNS = [*KEY, "text", "text_length", "prediction", "prediction_label", "processing_time_ms",
                  "timestamp", "batch_id"]


def script_scorer(spark: SparkSession, root: str) -> S.ReplyScriptScorer:
    return S.ReplyScriptScorer(read_table(spark, root, "reply_scripts"))


def scored_messages(spark: SparkSession, root: str) -> DataFrame:
    """classify_with_retry over every decoded chat record (one per key), with text and log time."""
    flagged = MOD.flagged_messages(chat_records(spark, root)).select(*KEY, "text", "kafka_timestamp", "is_blank")
    return S.classify_with_retry(flagged, script_scorer(spark, root))


def classify_job(spark: SparkSession, root: str) -> DataFrame:
    msgs = MOD.flagged_messages(chat_records(spark, root)).filter(~F.col("is_blank")).select(*KEY, "text")
    return S.classify(msgs, script_scorer(spark, root)).select(
        *KEY, "code", "prediction", "processing_time_ms")


def classify_with_retry_job(spark: SparkSession, root: str) -> DataFrame:
    return scored_messages(spark, root).select(*KEY, *S.OUTCOME_COLUMNS)


def failed_messages_job(spark: SparkSession, root: str, dead_letters: str | None = None) -> DataFrame:
    """Dead letters appended to a dead-letter table and read back."""
    out = dead_letters or work_dir(spark, "dead_letters")
    S.failed_messages(scored_messages(spark, root)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def prediction_records_job(spark: SparkSession, root: str) -> DataFrame:
    return S.prediction_records(scored_messages(spark, root), batch_id=0).select(*RECORD_COLUMNS)


def batch_outcomes_job(spark: SparkSession, root: str, batch_origin: str, batch_width_s: int = 10) -> DataFrame:
    """Tallies of stand-in micro-batches: records grouped by log time in fixed periods."""
    scored = scored_messages(spark, root).withColumn(
        "batch_id", S.batch_by_time(F.col("kafka_timestamp"), batch_origin, batch_width_s))
    return S.batch_outcomes(scored)


def store_batches(predictions: DataFrame, table: str) -> None:
    """Writes batches to a table partitioned by batch_id, where each replaces only what was stored of that batch.

    Most batches are small, so the time goes into creating their files. With a fixed number of tasks all cores share
    that, however few bytes there are. Dealt by ranges, a small batch is one file or two and a large one is many tasks' work."""
    tasks = int(predictions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (predictions.repartitionByRange(tasks, "batch_id", *KEY).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))


def prediction_sink_job(spark: SparkSession, root: str, batch_origin: str, batch_width_s: int = 10,
                        table: str | None = None) -> DataFrame:
    """Writes every stand-in batch of predictions to a batch-partitioned table twice (a replay)
    and reads the table back."""
    out = table or work_dir(spark, "prediction_sink")
    scored = scored_messages(spark, root).withColumn(
        "batch_id", S.batch_by_time(F.col("kafka_timestamp"), batch_origin, batch_width_s))
    preds = S.prediction_records(scored).select(*RECORD_COLUMNS)
    staged = work_dir(spark, "prediction_sink_staged")
    preds.write.parquet(staged)
    for _ in range(2):
        store_batches(spark.read.parquet(staged), out)
    # Read with its schema: a partition column's type would be guessed from the folder names.
    return spark.read.schema(preds.schema).parquet(out)


def lexicon_scoring_job(spark: SparkSession, root: str, words=S.TEST_LEXICON) -> DataFrame:
    msgs = MOD.flagged_messages(chat_records(spark, root)).filter(~F.col("is_blank"))
    d = S.LexiconScorer(words).hits(msgs)
    return d.select(*KEY, "hits", "prediction", S.prediction_label(F.col("prediction")).alias("prediction_label"))


def moderation_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Per chat topic partition and day: landed, decoded, blank, ok, exhausted, errors, toxic."""
    text = message_text(value_string(F.col("value")))
    recs = distinct_records(chat_records(spark, root).select(
        *KEY, "timestamp", F.when(text.isNotNull(), is_blank(text)).alias("is_blank")))
    decoded = recs.filter(F.col("is_blank").isNotNull()).select(*KEY, "is_blank")
    scored = S.classify_with_retry(decoded, script_scorer(spark, root))
    d = recs.select(*KEY, "timestamp").join(scored.select(*KEY, "status", "prediction"), KEY, "left")
    st = F.col("status")
    return (d.groupBy("topic", "partition", utc_trunc("day", "timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(st.isNotNull()).alias("decoded"),
        F.count_if(st == S.BLANK).alias("blank"),
        F.count_if(st == S.OK).alias("ok"),
        F.count_if(st == S.EXHAUSTED).alias("exhausted"),
        F.count_if(st == S.ERROR).alias("errors"),
        F.count_if((st == S.OK) & (F.col("prediction") == 1)).alias("toxic")))


def scorer_attempt_stats_job(spark: SparkSession, root: str) -> DataFrame:
    d = scored_messages(spark, root).filter(F.col("status") != S.BLANK)
    st, att = F.col("status"), F.col("attempts")
    return d.groupBy("topic", "partition", utc_trunc("hour", "kafka_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if((st == S.OK) & (att == 1)).alias("first_try"),
        F.count_if((st == S.OK) & (att > 1)).alias("retried"),
        F.count_if(st == S.EXHAUSTED).alias("exhausted"),
        F.count_if(st == S.ERROR).alias("errors"),
        F.sum(att).cast("long").alias("calls"))


def dead_letter_retry_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """A later run over the exhausted dead letters: replies 4 to 6 of each script decide.
    Recovered rows are appended to the prediction table and removed from the dead letters."""
    out = out_root or work_dir(spark, "dead_letter_retry")
    scored = scored_messages(spark, root)
    replace(S.failed_messages(scored), f"{out}/dead_letters")
    S.prediction_records(scored, batch_id=0).select(*RECORD_COLUMNS).write.mode("overwrite").parquet(
        f"{out}/predictions")
    result = retry_dead_letters(spark, f"{out}/dead_letters", f"{out}/predictions",
                                MOD.flagged_messages(chat_records(spark, root)), script_scorer(spark, root),
                                batch_id=1, staging=work_dir(spark, "retry"))
    return result


def retry_dead_letters(spark: SparkSession, dead_letters: str, predictions: str, messages: DataFrame,
                       scorer, batch_id: int, staging: str) -> DataFrame:
    """Second round of up to three attempts for exhausted dead letters (later replies of a
    replayed script; a live scorer simply calls again). Blank and errored letters stay.

    ``dead_letters`` is a table as in ``sources.versioned``. ``staging`` belongs to the round: if a run stops, the next
    one with the same folder takes the outcomes from there, calls no message again and finishes what is left."""
    letters = read_current(spark, dead_letters)
    outcomes = f"{staging}/outcomes"
    if not path_exists(spark, f"{outcomes}/_SUCCESS"):
        todo = letters.filter(F.col("status") == S.EXHAUSTED).select(*KEY)
        msgs = messages.join(todo, KEY, "left_semi").select(*KEY, "text", "is_blank")
        S.classify_with_retry(msgs, scorer, first_reply=S.MAX_ATTEMPTS + 1).write.mode("overwrite").parquet(outcomes)
    round2 = spark.read.parquet(outcomes)
    recovered = round2.filter(F.col("status") == S.OK)
    # Anti-joined on the records stored already, so a run repeated after a crash adds none twice.
    new = S.prediction_records(recovered, batch_id=batch_id).select(*RECORD_COLUMNS)
    new.join(spark.read.parquet(predictions).select(*KEY), KEY, "left_anti").select(*RECORD_COLUMNS).write.mode(
        "append").parquet(predictions)
    # A letter goes only after its prediction is stored.
    replace(letters.join(recovered.select(*KEY), KEY, "left_anti"), dead_letters)
    return round2.select(*KEY, *S.OUTCOME_COLUMNS)


def moderation_backfill_job(spark: SparkSession, root: str, topics: str = "s3-source,internet-sources",
                            out_root: str | None = None) -> DataFrame:
    """Scores the whole landed log in one bounded run and rebuilds the prediction, dead-letter
    and tally tables (overwritten, so a rerun leaves them unchanged)."""
    out = out_root or work_dir(spark, "moderation_backfill")
    records = log_scan(read_table(spark, root, "message_log"), topics)
    scored = MOD.score_records(records, script_scorer(spark, root), read_table(spark, root, "source_map"))
    staged = f"{out}/_scored"
    scored.write.mode("overwrite").parquet(staged)
    scored = spark.read.parquet(staged)
    MOD.write_outputs(spark, scored, out, 0, replace_all=True)
    return MOD.current_predictions(spark, out).select(*MOD.PREDICTION_COLUMNS)


def learned_toxicity_scoring_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fits the learned scorer on labelled documents whose doc_id % 5 != 0 (the rest are held
    out), saves it for the scoring job, and scores every document in one pass. Only the labelled
    documents are tokenised for fitting."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(spread_for_cpu(docs.join(labels.filter(F.col("doc_id") % 5 != 0), "doc_id")))
    path = model_path or work_dir(spark, "toxicity_model")
    model.write().overwrite().save(path)
    return score_texts(PipelineModel.load(path), spread_for_cpu(docs))
