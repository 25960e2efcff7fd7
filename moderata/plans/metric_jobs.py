"""Jobs over the scorer's access log and scraped metrics.

Jobs that compare counters over time take ``kept``, a folder that they own from run to run. It holds the samples by
minute, and a run reads only the samples that came since the last one. Several jobs may share a folder, one at a time.
Without it, the whole history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moderata.operators import metrics as MT
from moderata.operators import requests as RQ
from moderata.session import work_dir
from moderata.sources.tables import read_table, stream_table
from moderata.streaming.common import DRAIN, run_to_end
from moderata.streaming.monitors import counter_minutes, counter_minutes_stream


def _req(spark, root):
    return read_table(spark, root, "http_requests")


def _samples(spark, root):
    return read_table(spark, root, "metric_samples")


def _history(spark: SparkSession, root: str, kept: str | None) -> tuple[DataFrame, int]:
    """Scraped samples, raw or by minute, and the time of the newest."""
    if kept is None:
        s = _samples(spark, root)
        return s, last_ts_us(s)
    run_to_end(counter_minutes_stream(stream_table(spark, root, "metric_samples"), f"{kept}/minutes", f"{kept}/_checkpoint", DRAIN))
    minutes = counter_minutes(spark, f"{kept}/minutes")
    return minutes, MT.last_sample_us(minutes)


def last_ts_us(df: DataFrame, col: str = "ts") -> int:
    """Largest timestamp of a table in microseconds (one scalar back to the driver); 0 if it has no rows."""
    return df.agg(F.max(F.unix_micros(col))).first()[0] or 0


def error_rate_by_instance_job(spark: SparkSession, root: str) -> DataFrame:
    return RQ.error_rate_by_instance(_req(spark, root))


def request_log_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return RQ.request_log_quantiles(_req(spark, root))


def approx_latency_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return RQ.approx_latency_quantiles(_req(spark, root))


def request_concurrency_job(spark: SparkSession, root: str) -> DataFrame:
    return RQ.request_concurrency(_req(spark, root))


def metric_series_job(spark: SparkSession, root: str) -> DataFrame:
    r = _req(spark, root)
    return RQ.metric_series(r, last_ts_us(r))


def counter_resets_job(spark: SparkSession, root: str) -> DataFrame:
    return MT.counter_resets(_samples(spark, root))


def scrape_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return MT.scrape_gaps(_samples(spark, root))


def instance_lifetimes_job(spark: SparkSession, root: str) -> DataFrame:
    return MT.instance_lifetimes(_samples(spark, root))


def total_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    return MT.total_predictions(_samples(spark, root))


def latest_values_job(spark: SparkSession, root: str) -> DataFrame:
    s = _samples(spark, root)
    return MT.latest_values(s, F.timestamp_micros(F.lit(last_ts_us(s))))


def histogram_consistency_job(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Checks every histogram scrape; failing scrapes go to a quarantine table."""
    d = MT.histogram_consistency(_samples(spark, root))
    full = F.max("buckets").over(Window.partitionBy("instance", "handler", "method"))
    bad = d.withColumn("_full", full).filter(~F.col("monotone") | ~F.coalesce("inf_equals_count", F.lit(False)) | ~F.col("has_sum")
                   | (F.col("buckets") < F.col("_full"))).drop("_full")
    bad.write.mode("overwrite").parquet(quarantine or work_dir(spark, "histogram_quarantine"))
    return d


def request_rate_job(spark: SparkSession, root: str, kept: str | None = None) -> DataFrame:
    return MT.request_rate(*_history(spark, root, kept))


def avg_latency_job(spark: SparkSession, root: str, kept: str | None = None) -> DataFrame:
    return MT.avg_latency(*_history(spark, root, kept))


def latency_band_job(spark: SparkSession, root: str, kept: str | None = None) -> DataFrame:
    d = avg_latency_job(spark, root, kept)
    return d.withColumn("band", MT.latency_band(F.col("avg_latency_s")))


def latency_quantiles_job(spark: SparkSession, root: str, kept: str | None = None) -> DataFrame:
    return MT.latency_quantiles(*_history(spark, root, kept))


def latency_heatmap_job(spark: SparkSession, root: str, kept: str | None = None) -> DataFrame:
    return MT.latency_heatmap(*_history(spark, root, kept))


def status_breakdown_job(spark: SparkSession, root: str, kept: str | None = None) -> DataFrame:
    return MT.status_breakdown(*_history(spark, root, kept))


def dashboard_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """All panels at the last whole minute of the scraped data."""
    s = _samples(spark, root)
    end = last_ts_us(s)
    at = end // 60_000_000 * 60_000_000
    return MT.dashboard_snapshot(s, at, end)


# Reference SQL (DuckDB dialect, tables as views under their names).

_FORWARD_REQUESTS = "SELECT DISTINCT ON (request_id) * FROM http_requests WHERE handler = '/forward'"

ERROR_RATE_BY_INSTANCE_SQL = f"""
WITH r AS ({_FORWARD_REQUESTS})
SELECT instance, date_trunc('hour', ts) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE starts_with(status, '5')) AS server_errors,
       count(*) FILTER (WHERE starts_with(status, '4')) AS client_errors,
       count(*) FILTER (WHERE status = '504') AS timeouts,
       CAST(count(*) FILTER (WHERE starts_with(status, '5') OR starts_with(status, '4')) AS DOUBLE) / count(*)
         AS error_share
FROM r GROUP BY instance, date_trunc('hour', ts)
"""

REQUEST_LOG_QUANTILES_SQL = f"""
WITH r AS ({_FORWARD_REQUESTS}),
w AS (SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS window_start FROM r),
c AS (SELECT instance, window_start, count(*) AS requests FROM w GROUP BY instance, window_start),
k AS (SELECT instance, window_start, duration_ms,
             count(*) OVER (PARTITION BY instance, window_start ORDER BY duration_ms
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
             count(*) OVER (PARTITION BY instance, window_start) AS n
      FROM w WHERE duration_ms IS NOT NULL),
q AS (SELECT instance, window_start,
             min(duration_ms) FILTER (WHERE at_or_below >= 0.5 * n) AS p50_ms,
             min(duration_ms) FILTER (WHERE at_or_below >= 0.95 * n) AS p95_ms,
             min(duration_ms) FILTER (WHERE at_or_below >= 0.99 * n) AS p99_ms
      FROM k GROUP BY instance, window_start)
SELECT c.instance, c.window_start, c.requests, q.p50_ms, q.p95_ms, q.p99_ms
FROM c LEFT JOIN q ON c.instance = q.instance AND c.window_start = q.window_start
"""

_SERIES = "metric, instance, handler, method, status, le"

COUNTER_RESETS_SQL = f"""
WITH d AS (SELECT {_SERIES}, ts, max(value) AS value FROM metric_samples GROUP BY {_SERIES}, ts),
l AS (SELECT *, lag(value) OVER (PARTITION BY {_SERIES} ORDER BY ts) AS before FROM d)
SELECT {_SERIES}, ts, before, value AS after FROM l WHERE value < before
"""

SCRAPE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT {_SERIES}, ts FROM metric_samples),
l AS (SELECT *, lag(ts) OVER (PARTITION BY {_SERIES} ORDER BY ts) AS prev FROM d)
SELECT {_SERIES}, prev AS gap_start, ts AS gap_end,
       CAST(round((epoch_us(ts) - epoch_us(prev)) / 15000000.0) - 1 AS BIGINT) AS missed
FROM l WHERE (epoch_us(ts) - epoch_us(prev)) / 1000000.0 > 22.5
"""

TOTAL_PREDICTIONS_SQL = """
SELECT instance, handler, method, status, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY instance, handler, method, status ORDER BY ts DESC, value DESC) AS rn
  FROM metric_samples WHERE metric = 'http_requests_total' AND handler = '/forward' AND method = 'POST')
WHERE rn = 1
"""

LATEST_VALUES_SQL = f"""
WITH b AS (SELECT max(ts) AS now FROM metric_samples),
d AS (SELECT s.* FROM metric_samples s, b
      WHERE s.ts <= b.now AND s.ts > b.now - INTERVAL 1 HOUR AND s.value IS NOT NULL AND NOT isnan(s.value))
SELECT {_SERIES}, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY {_SERIES} ORDER BY ts DESC, value DESC) AS rn FROM d)
WHERE rn = 1
"""

INSTANCE_LIFETIMES_SQL = """
WITH span AS (SELECT instance, min(ts) AS first_ts, max(ts) AS last_ts FROM metric_samples GROUP BY instance),
s AS (SELECT instance, ts, max(value) AS value FROM metric_samples
      WHERE metric = 'http_requests_total' AND handler = '/forward' AND method = 'POST' AND status = '2xx'
      GROUP BY instance, ts),
l AS (SELECT *, lag(value) OVER (PARTITION BY instance ORDER BY ts) AS prev,
             lag(ts) OVER (PARTITION BY instance ORDER BY ts) AS prev_ts FROM s),
g AS (SELECT instance,
             count(*) FILTER (WHERE value < prev) AS restarts,
             coalesce(sum(CASE WHEN (epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0 > 22.5
                               THEN round((epoch_us(ts) - epoch_us(prev_ts)) / 15000000.0) - 1 END), 0) AS missed,
             arg_max(value, ts) - arg_min(value, ts) + coalesce(sum(prev) FILTER (WHERE value < prev), 0) AS requests
      FROM l GROUP BY instance)
SELECT span.instance, first_ts, last_ts, restarts, CAST(missed AS BIGINT) AS missed_scrapes, requests
FROM span LEFT JOIN g ON span.instance = g.instance
"""


def _range_delta_sql(metric: str, window_s: int, where: str = "TRUE") -> str:
    """Reference SQL for the extrapolated, reset-corrected increase of every classify series of
    ``metric`` over (t - window, t] at each whole minute t of the table's time span."""
    w = window_s * 1_000_000
    keys = "instance, handler, method, status, le"
    return f"""
WITH s AS (SELECT {keys}, epoch_us(ts) AS us, max(value) AS v FROM metric_samples
           WHERE metric = '{metric}' AND handler = '/forward' AND {where} GROUP BY {keys}, epoch_us(ts)),
p AS (SELECT *, lag(v) OVER (PARTITION BY {keys} ORDER BY us) AS pv FROM s),
c AS (SELECT *, v + sum(CASE WHEN v < pv THEN pv ELSE 0 END) OVER (PARTITION BY {keys} ORDER BY us
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS corr FROM p),
b AS (SELECT min(epoch_us(ts)) AS lo, max(epoch_us(ts)) AS hi FROM metric_samples),
t AS (SELECT unnest(generate_series(CAST(ceil(lo / 60000000.0) AS BIGINT) * 60000000, hi, 60000000)) AS t FROM b),
g AS (SELECT t.t, {keys}, count(*) AS n, arg_min(c.corr, c.us) AS c0, arg_max(c.corr, c.us) AS c1,
             arg_min(c.v, c.us) AS v0, min(c.us) AS u0, max(c.us) AS u1
      FROM t JOIN c ON c.us > t.t - {w} AND c.us <= t.t
      GROUP BY t.t, {keys} HAVING count(*) >= 2),
x AS (SELECT *, c1 - c0 AS raw, (u1 - u0) / 1e6 AS sp, (u1 - u0) / 1e6 / (n - 1) AS a,
             (u0 - (t - {w})) / 1e6 AS ds0, (t - u1) / 1e6 AS de FROM g),
y AS (SELECT *, CASE WHEN raw > 0 AND v0 >= 0 THEN least(ds0, sp * v0 / raw) ELSE ds0 END AS ds FROM x)
SELECT make_timestamp(t) AS t, {keys},
       raw * (sp + CASE WHEN ds < 1.1 * a THEN ds ELSE a / 2 END + CASE WHEN de < 1.1 * a THEN de ELSE a / 2 END) / sp
         AS delta
FROM y"""


REQUEST_RATE_SQL = f"""
SELECT t, instance, handler, method, status, delta / 60 AS rate
FROM ({_range_delta_sql("http_requests_total", 60)})
"""

STATUS_BREAKDOWN_SQL = f"""
WITH d AS ({_range_delta_sql("http_requests_total", 3600)})
SELECT t, instance, method, status, delta AS increase,
       CASE WHEN sum(delta) OVER (PARTITION BY t) != 0 THEN delta / sum(delta) OVER (PARTITION BY t) END AS share
FROM d
"""

AVG_LATENCY_SQL = f"""
WITH s AS ({_range_delta_sql("http_request_duration_seconds_sum", 300)}),
c AS ({_range_delta_sql("http_request_duration_seconds_count", 300)})
SELECT s.t, s.instance, s.handler, s.method, CASE WHEN c.delta != 0 THEN s.delta / c.delta END AS avg_latency_s
FROM s JOIN c ON s.t = c.t AND s.instance = c.instance AND s.handler = c.handler AND s.method = c.method
              AND s.status IS NOT DISTINCT FROM c.status AND s.le IS NOT DISTINCT FROM c.le
"""

LATENCY_BAND_SQL = f"""
SELECT *, CASE WHEN avg_latency_s IS NULL THEN NULL WHEN avg_latency_s >= 1 THEN 'red'
               WHEN avg_latency_s >= 0.5 THEN 'yellow' ELSE 'green' END AS band
FROM ({AVG_LATENCY_SQL})
"""

_BUCKET_KEY = "t, instance, handler, method"

LATENCY_HEATMAP_SQL = f"""
WITH d AS ({_range_delta_sql("http_request_duration_seconds_bucket", 300, "le IS NOT NULL")})
SELECT t, instance, handler, method, le,
       delta / 300 - coalesce(lag(delta / 300) OVER (PARTITION BY {_BUCKET_KEY} ORDER BY le, status NULLS FIRST), 0)
         AS rate
FROM d
"""


def _quantile_sql(q: float) -> str:
    rank = f"({q} * total)"
    value = (f"CASE WHEN le = 'Infinity'::DOUBLE THEN lower_le "
             f"ELSE coalesce(lower_le, 0) + (le - coalesce(lower_le, 0)) * ({rank} - coalesce(below, 0)) "
             f"/ (cm - coalesce(below, 0)) END")
    return (f"CASE WHEN max(total) IS NULL OR max(total) = 0 THEN NULL "
            f"ELSE arg_min({value}, rn) FILTER (WHERE cm >= {rank}) END")


LATENCY_QUANTILES_SQL = f"""
WITH d AS ({_range_delta_sql("http_request_duration_seconds_bucket", 300, "le IS NOT NULL")}),
r AS (SELECT *, max(delta) OVER (PARTITION BY {_BUCKET_KEY} ORDER BY le, status NULLS FIRST, delta
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cm,
             row_number() OVER (PARTITION BY {_BUCKET_KEY} ORDER BY le, status NULLS FIRST, delta) AS rn FROM d),
r2 AS (SELECT *, lag(le) OVER (PARTITION BY {_BUCKET_KEY} ORDER BY rn) AS lower_le,
              lag(cm) OVER (PARTITION BY {_BUCKET_KEY} ORDER BY rn) AS below,
              CASE WHEN max(le) OVER (PARTITION BY {_BUCKET_KEY}) = 'Infinity'::DOUBLE
                   THEN max(cm) OVER (PARTITION BY {_BUCKET_KEY}) END AS total
       FROM r)
SELECT {_BUCKET_KEY}, {_quantile_sql(0.5)} AS p50, {_quantile_sql(0.95)} AS p95, {_quantile_sql(0.99)} AS p99
FROM r2 GROUP BY {_BUCKET_KEY}
"""

HISTOGRAM_CONSISTENCY_SQL = """
WITH h AS (SELECT DISTINCT metric, instance, handler, method, status, le, ts, value FROM metric_samples
           WHERE starts_with(metric, 'http_request_duration_seconds')),
k AS (SELECT DISTINCT instance, handler, method, ts FROM h),
b AS (SELECT instance, handler, method, ts, le, value,
             lag(value) OVER (PARTITION BY instance, handler, method, ts ORDER BY le, value) AS pv
      FROM h WHERE metric = 'http_request_duration_seconds_bucket' AND le IS NOT NULL),
bs AS (SELECT instance, handler, method, ts, count(DISTINCT le) AS buckets,
              bool_and(pv IS NULL OR value >= pv) AS monotone,
              max(value) FILTER (WHERE le = 'Infinity'::DOUBLE) AS inf
       FROM b GROUP BY instance, handler, method, ts),
o AS (SELECT instance, handler, method, ts,
             max(value) FILTER (WHERE metric = 'http_request_duration_seconds_count') AS cnt,
             bool_or(metric = 'http_request_duration_seconds_sum') AS has_sum
      FROM h GROUP BY instance, handler, method, ts)
SELECT k.instance, k.handler, k.method, k.ts, CAST(coalesce(bs.buckets, 0) AS INTEGER) AS buckets,
       coalesce(bs.monotone, true) AS monotone, bs.inf = o.cnt AS inf_equals_count, o.has_sum
FROM k
LEFT JOIN bs ON k.instance = bs.instance AND k.handler = bs.handler AND k.method = bs.method AND k.ts = bs.ts
JOIN o ON k.instance = o.instance AND k.handler = o.handler AND k.method = o.method AND k.ts = o.ts
"""

# Requests in flight can only rise at a start or, seen within the hour, at the hour's first instant.
REQUEST_CONCURRENCY_SQL = """
WITH r AS (SELECT DISTINCT request_id, instance, ts AS t0, ts + to_milliseconds(duration_ms) AS t1
           FROM http_requests WHERE handler = '/forward' AND duration_ms > 0),
hours AS (SELECT DISTINCT instance, date_trunc('hour', t0) AS hour FROM r),
instants AS (SELECT instance, hour, hour AS t FROM hours
             UNION SELECT instance, date_trunc('hour', t0), t0 FROM r),
levels AS (SELECT i.instance, i.hour, i.t, count(r.request_id) AS n
           FROM instants i LEFT JOIN r ON r.instance = i.instance AND r.t0 <= i.t AND r.t1 > i.t GROUP BY ALL)
SELECT instance, hour, max(n) AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_at FROM levels GROUP BY instance, hour
"""
