"""Messages without a prediction: open dead letters, and messages the consumer passed over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderata.operators.messages import decode_messages
from moderata.operators.ordered import bounded_broadcast
from moderata.sources.schemas import KEY


def dead_letter_age(runs: DataFrame) -> DataFrame:
    """Open dead letters, oldest first, from one row per message and scoring run.

    A letter is open if all its runs ended ``exhausted``. Its age counts from its first failure to the
    newest row of the whole table. Landed copies of a row change no minimum, maximum or set of runs, so
    nothing is deduplicated before the one shuffle.
    """
    now = runs.agg(F.max("finished_at")).scalar()
    letters = runs.groupBy(*KEY).agg(
        F.min("finished_at").alias("first_failed_at"), F.max("finished_at").alias("last_tried_at"),
        F.size(F.collect_set(F.when(F.col("job") == "retry", F.col("run_id")))).cast("long").alias("retry_rounds"),
        F.bool_and(F.col("status") == "exhausted").alias("_open"))
    age = (F.unix_micros(now) - F.unix_micros("first_failed_at")) / 1e6
    return (letters.where("_open")
            .select(*KEY, "first_failed_at", "last_tried_at", age.alias("age_s"), "retry_rounds")
            .orderBy("first_failed_at", *KEY))


def lost_messages(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys of the messages in ``records`` that have no row in ``stored`` (keys with an outcome) though
    a later message of their topic partition has one. Messages past the last outcome are still to come."""
    ends = stored.groupBy("topic", "partition").agg(F.max("offset").alias("_end"))
    return (decode_messages(records).join(bounded_broadcast(ends), ["topic", "partition"])
            .where(F.col("offset") < F.col("_end")).select(*KEY).distinct()
            .join(stored.select(*KEY), KEY, "left_anti"))
