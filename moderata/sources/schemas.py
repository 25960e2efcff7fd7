"""Explicit schemas of every landed table, so streams and readers never infer."""

from pyspark.sql import types as T

LOG_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType())]))),
])

REPLY_SCRIPT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("replies", T.ArrayType(T.StructType([
        T.StructField("code", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("processing_time_ms", T.DoubleType())]))),
])

LISTING = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# What the jobs read from a comment-listing payload: data.children[].data.{id, body}.
LISTING_PAYLOAD = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("children", T.ArrayType(T.StructType([
            T.StructField("kind", T.StringType()),
            T.StructField("data", T.StructType([
                T.StructField("id", T.StringType()),
                T.StructField("body", T.VariantType())]))]))),
    ])),
])

HTTP_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("instance", T.StringType()),
    T.StructField("handler", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
])

METRIC_SAMPLE = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("handler", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("le", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

PREDICTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("prediction_label", T.StringType()),
    T.StructField("processing_time_ms", T.DoubleType()),
    T.StructField("text_length", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])

SCHEMAS = {
    "message_log": LOG_RECORD,
    "reply_scripts": REPLY_SCRIPT,
    "listings": LISTING,
    "http_requests": HTTP_REQUEST,
    "metric_samples": METRIC_SAMPLE,
    "prediction_history": PREDICTION,
}

KEY = ["topic", "partition", "offset"]
