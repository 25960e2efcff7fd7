"""The classifier service's access log: error rates, exact and approximate latency
percentiles, and scraped-style metric series rebuilt from raw requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moderata.functions.timefn import UNIT_MICROS, utc_trunc
from moderata.operators.quantiles import nearest_rank

CLASSIFY_HANDLER = "/forward"
# Histogram bucket bounds of the latency metric, in seconds; the last is +Infinity.
LATENCY_BUCKETS_S = (0.1, 0.25, 0.5, 1.0, 2.5, float("inf"))
SCRAPE_INTERVAL_S = 15


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; shipped copies are identical."""
    return requests.dropDuplicates(["request_id"])


def classify_requests(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests.filter(F.col("handler") == CLASSIFY_HANDLER))


def error_rate_by_instance(requests: DataFrame) -> DataFrame:
    """Per instance and hour of classify requests: server and client errors, timeouts, share."""
    return (classify_requests(requests)
            .groupBy("instance", utc_trunc("hour", "ts").alias("hour")).agg(
                F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("status").startswith("5")).alias("server_errors"),
                F.count_if(F.col("status").startswith("4")).alias("client_errors"),
                F.count_if(F.col("status") == "504").alias("timeouts"))
            .withColumn("error_share", (F.col("server_errors") + F.col("client_errors")) / F.col("requests")))


def request_log_quantiles(requests: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Per instance and aligned window: requests and exact nearest-rank p50/p95/p99 of the
    known durations (null when none is known)."""
    d = classify_requests(requests).withColumn("window_start", F.window("ts", window)["start"])
    counts = d.groupBy("instance", "window_start").agg(F.count(F.lit(1)).alias("requests"))
    q = nearest_rank(d, ["instance", "window_start"], "duration_ms",
                     {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
                     F.floor(F.col("duration_ms") / 100))
    return counts.join(q, ["instance", "window_start"], "left").select(
        "instance", "window_start", "requests", "p50_ms", "p95_ms", "p99_ms")


def approx_latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per instance and hour: exact count and approximate p50/p95/p99 (rank error about
    1/accuracy of the group), computed with mergeable sketches."""
    d = classify_requests(requests).filter(F.col("duration_ms").isNotNull())
    g = d.groupBy("instance", utc_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return g.select("instance", "hour", "n", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def request_concurrency(requests: DataFrame) -> DataFrame:
    """Per instance and UTC hour in which a classify request starts: the most requests in flight at one
    instant, and the first such instant. A request is in flight from its start until just before its end.

    Requests are cut at whole minutes, so a busy instance is counted minute by minute in many tasks and
    nothing has to be carried from one minute to the next. Starts and ends at the same instant are added up
    before the shuffle.
    """
    minute, hour = UNIT_MICROS["minute"], UNIT_MICROS["hour"]
    d = classify_requests(requests).where("duration_ms > 0").select(
        "instance", F.unix_micros("ts").alias("t0"), (F.unix_micros("ts") + F.col("duration_ms") * 1000).alias("t1"))
    first, last = F.floor(F.col("t0") / minute), F.floor((F.col("t1") - 1) / minute)
    pieces = d.select("instance", "t0", "t1", F.explode(F.sequence(first, last)).alias("m"))
    begins = F.struct(F.greatest("t0", F.col("m") * minute).alias("t"), F.lit(1).alias("step"),
                      (F.col("t0") >= F.col("m") * minute).cast("int").alias("starts"))
    ends = F.struct(F.col("t1").alias("t"), F.lit(-1).alias("step"), F.lit(0).alias("starts"))
    inside = F.col("t1") < (F.col("m") + 1) * minute
    steps = (pieces.select("instance", "m", F.explode(F.when(inside, F.array(begins, ends)).otherwise(F.array(begins))).alias("e"))
             .groupBy("instance", "m", "e.t").agg(F.sum("e.step").alias("step"), F.sum("e.starts").alias("starts")))
    level = F.sum("step").over(Window.partitionBy("instance", "m").orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    return (steps.withColumn("level", level)
            .groupBy("instance", F.floor(F.col("m") * minute / hour).alias("h"))
            .agg(F.max(F.struct("level", (-F.col("t")).alias("before"))).alias("top"), F.sum("starts").alias("starts"))
            .where("starts > 0")
            .select("instance", F.timestamp_micros(F.col("h") * hour).alias("hour"), F.col("top.level").alias("peak"),
                    F.timestamp_micros(-F.col("top.before")).alias("peak_at")))


def _instant(ts_col: str, step_s: int) -> F.Column:
    step = step_s * 1_000_000
    return (F.ceil(F.unix_micros(ts_col) / F.lit(step)) * F.lit(step)).cast("long")


def _fill_forward(per_instant: DataFrame, series: Sequence[str], values: Sequence[str], end_us: int,
                  step_s: int) -> DataFrame:
    """Cumulative ``values`` at every instant from a series' first through ``end_us``.

    Running totals are taken on the sparse table of instants that have requests, and each
    row is then repeated forward until the series' next such instant, so the dense grid is
    generated without a join or a shuffle. A series has at most one sparse row per
    instant, so its window is bounded by its lifetime, not by request volume.
    """
    step = step_s * 1_000_000
    w = Window.partitionBy(*series).orderBy("_i")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = per_instant.select(*series, "_i", *[F.sum(c).over(run).alias(c) for c in values],
                           F.lead("_i").over(w).alias("_next"))
    last = F.coalesce(F.col("_next") - F.lit(step), F.lit(end_us))
    return d.withColumn("_i", F.explode(F.sequence("_i", last, F.lit(step)))).drop("_next")


def metric_series(requests: DataFrame, end_ts_us: int, buckets_s: Sequence[float] = LATENCY_BUCKETS_S,
                  step_s: int = SCRAPE_INTERVAL_S) -> DataFrame:
    """Cumulative counters as a scraper would sample them every ``step_s`` seconds:
    http_requests_total per (instance, handler, method, status) and the latency histogram
    (``_bucket`` per bound, ``_count``, ``_sum`` in seconds) per (instance, handler, method).
    Instants run from the first at or after a series' first request through the first at
    or after ``end_ts_us``."""
    step = step_s * 1_000_000
    end_us = -(-end_ts_us // step) * step
    reqs = distinct_requests(requests).withColumn("_i", _instant("ts", step_s))

    tot_series = ["instance", "handler", "method", "status"]
    tot = reqs.groupBy(*tot_series, "_i").agg(F.count(F.lit(1)).alias("value"))
    tot = _fill_forward(tot, tot_series, ["value"], end_us, step_s)
    totals = tot.select(F.lit("http_requests_total").alias("metric"), *tot_series,
                        F.lit(None).cast("double").alias("le"), "_i", F.col("value").cast("double"))

    h_series = ["instance", "handler", "method"]
    dur_s = F.col("duration_ms") / F.lit(1000.0)
    known = F.col("duration_ms").isNotNull()
    aggs = [F.count_if(known).alias("_count"), F.sum(dur_s).alias("_sum")]
    aggs += [F.count_if(known & (dur_s <= F.lit(le))).alias(f"_b{i}") for i, le in enumerate(buckets_s)]
    cols = ["_count", "_sum"] + [f"_b{i}" for i in range(len(buckets_s))]
    hist = reqs.groupBy(*h_series, "_i").agg(*aggs).select(
        *h_series, "_i", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"c{c}") for c in cols])
    hist = _fill_forward(hist, h_series, [f"c{c}" for c in cols], end_us, step_s)
    parts = [F.struct(F.lit("http_request_duration_seconds_count").alias("metric"),
                      F.lit(None).cast("double").alias("le"), F.col("c_count").alias("value")),
             F.struct(F.lit("http_request_duration_seconds_sum").alias("metric"),
                      F.lit(None).cast("double").alias("le"), F.col("c_sum").alias("value"))]
    parts += [F.struct(F.lit("http_request_duration_seconds_bucket").alias("metric"),
                       F.lit(float(le)).alias("le"), F.col(f"c_b{i}").alias("value"))
              for i, le in enumerate(buckets_s)]
    hist = hist.select(*h_series, "_i", F.explode(F.array(*parts)).alias("_m"))
    hists = hist.select("_m.metric", *h_series, F.lit(None).cast("string").alias("status"),
                        "_m.le", "_i", "_m.value")
    out = totals.unionByName(hists)
    return out.select("metric", "instance", "handler", "method", "status", "le",
                      F.timestamp_micros("_i").alias("ts"), "value")
