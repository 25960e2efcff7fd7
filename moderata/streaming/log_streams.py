"""Copying a log stream into a table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moderata.streaming.common import start


def land_stream(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends every record of the stream to a Parquet table; the file sink's log and the
    checkpoint make each record land once even across restarts."""
    return start(records.writeStream.format("parquet").option("path", out).outputMode("append"),
                 checkpoint, trigger)
