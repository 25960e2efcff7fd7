"""Log and metric reports against plain-Python computations over the same tables."""

import datetime as dt
import math
import random

import duckdb
import pytest

from moderata.plans import log_jobs as LJ
from moderata.plans import metric_jobs as MJ
from moderata.plans import review_jobs as RJ
from tests.test_decode_and_retry_brute_force import python_text

EPOCH = dt.datetime(1970, 1, 1)


def _con():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


def _decoded(root):
    rows = _con().execute(f"SELECT DISTINCT ON (topic, \"partition\", \"offset\") topic, \"partition\", \"offset\", "
                          f"epoch_us(\"timestamp\"), value FROM '{root}/message_log.parquet' "
                          f"WHERE topic IN ('s3-source', 'internet-sources')").fetchall()
    return [(t, p, o, us, x) for t, p, o, us, v in rows if (x := python_text(v)) is not None]


def _us(ts):
    return int((ts - EPOCH).total_seconds() * 1_000_000)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_repetition_reports(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    dec = _decoded(root)
    by_text = {}
    for t, p, o, us, x in dec:
        by_text.setdefault(x, []).append((t, p, us))
    want = {x: (len(v), len({(a, b) for a, b, _ in v}), min(u for *_, u in v), max(u for *_, u in v))
            for x, v in by_text.items() if len(v) >= 2}
    got = {r.text: (r.records, r.partitions, _us(r.first_seen), _us(r.last_seen))
           for r in LJ.repeated_texts_job(spark, root).collect()}
    assert got == want
    n = len(dec)
    freq = {r.text: r.est_records for r in LJ.frequent_texts_job(spark, root).collect()}
    for x, v in by_text.items():
        if len(v) >= 0.01 * n:
            assert x in freq
        if x in freq:
            assert len(v) >= 0.005 * n and abs(freq[x] - len(v)) <= 0.005 * n
    exact = {}
    for t, p, o, us, x in dec:
        hour = us // 3_600_000_000
        exact.setdefault((t, hour), [set(), set()])
        exact[(t, hour)][0].add((p, o))
        exact[(t, hour)][1].add(x)
    rows = LJ.approx_distinct_texts_job(spark, root).collect()
    assert len(rows) == len(exact)
    for r in rows:
        recs, texts = exact[(r.topic, _us(r.hour) // 3_600_000_000)]
        assert r.records == len(recs) and r.distinct_texts <= r.records
        assert abs(r.distinct_texts - len(texts)) <= 0.10 * len(texts)


def test_approx_latency_quantiles_rank_error(spark, sf001):
    rows = _con().execute(f"SELECT DISTINCT ON (request_id) instance, epoch_us(ts) // 3600000000, duration_ms "
                          f"FROM '{sf001}/http_requests.parquet' WHERE handler = '/forward' "
                          f"AND duration_ms IS NOT NULL").fetchall()
    groups = {}
    for i, h, d in rows:
        groups.setdefault((i, h), []).append(d)
    for r in MJ.approx_latency_quantiles_job(spark, sf001).collect():
        vals = sorted(groups[(r.instance, _us(r.hour) // 3_600_000_000)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            tol = 0.01 * n + 1
            assert lo - tol <= q * n <= hi + tol


def test_end_to_end_delay(spark, sf001):
    con = _con()
    up = con.execute(f"SELECT topic, \"partition\", \"offset\", epoch_us(\"timestamp\"), source FROM "
                     f"({RJ.PREDICTION_UPSERT_SQL.replace('prediction_history', chr(39) + sf001 + '/prediction_history.parquet' + chr(39))})").fetchall()
    logt = dict(((t, p, o), us) for t, p, o, us in con.execute(
        f"SELECT DISTINCT topic, \"partition\", \"offset\", epoch_us(\"timestamp\") FROM '{sf001}/message_log.parquet'").fetchall())
    smap = dict(((t, p), s) for t, p, s in con.execute(f"SELECT topic, \"partition\", source FROM '{sf001}/source_map.parquet'").fetchall())
    groups = {}
    for t, p, o, us, src in up:
        if (t, p, o) not in logt:
            continue
        src = src or smap.get((t, p)) or t
        groups.setdefault((src, logt[(t, p, o)] // 3_600_000_000), []).append((us - logt[(t, p, o)]) / 1e6)

    def nr(vals, q):
        vals = sorted(vals)
        return vals[max(math.ceil(q * len(vals) - 1e-9), 1) - 1]
    got = {(r.source, _us(r.hour) // 3_600_000_000): r for r in RJ.end_to_end_delay_job(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        r = got[k]
        assert r.scored == len(v)
        assert math.isclose(r.p50_s, nr(v, 0.5), abs_tol=1e-6) and math.isclose(r.p95_s, nr(v, 0.95), abs_tol=1e-6)
        assert math.isclose(r.max_s, max(v), abs_tol=1e-6)


def test_histogram_consistency(spark, sf001):
    rows = _con().execute(f"SELECT DISTINCT metric, instance, handler, method, le, epoch_us(ts), value "
                          f"FROM '{sf001}/metric_samples.parquet' "
                          f"WHERE metric LIKE 'http_request_duration_seconds%'").fetchall()
    g = {}
    for m, i, h, me, le, us, v in rows:
        g.setdefault((i, h, me, us), []).append((m, le, v))
    got = {(r.instance, r.handler, r.method, _us(r.ts)): (r.buckets, r.monotone, r.inf_equals_count, r.has_sum)
           for r in MJ.histogram_consistency_job(spark, sf001).collect()}
    assert set(got) == set(g)
    for k, v in g.items():
        b = sorted((le, val) for m, le, val in v if m.endswith("_bucket") and le is not None)
        inf = [val for le, val in b if le == float("inf")]
        cnt = [val for m, le, val in v if m.endswith("_count")]
        mono = all(b2[1] >= b1[1] for b1, b2 in zip(b, b[1:]))
        ieq = None if not inf or not cnt else max(inf) == max(cnt)
        assert got[k] == (len({le for le, _ in b}), mono, ieq, any(m.endswith("_sum") for m, _, _ in v))


def test_instance_lifetimes(spark, sf001):
    rows = _con().execute(f"SELECT instance, metric, handler, method, status, epoch_us(ts), value "
                          f"FROM '{sf001}/metric_samples.parquet'").fetchall()
    span, series = {}, {}
    for i, m, h, me, st, us, v in rows:
        lo, hi = span.get(i, (us, us))
        span[i] = (min(lo, us), max(hi, us))
        if (m, h, me, st) == ("http_requests_total", "/forward", "POST", "2xx"):
            d = series.setdefault(i, {})
            d[us] = max(v, d.get(us, v))
    got = {r.instance: r for r in MJ.instance_lifetimes_job(spark, sf001).collect()}
    assert set(got) == set(span)
    for i, (lo, hi) in span.items():
        r = got[i]
        assert (_us(r.first_ts), _us(r.last_ts)) == (lo, hi)
        if i not in series:
            assert r.restarts is None and r.missed_scrapes is None and r.requests is None
            continue
        ts = sorted(series[i])
        vals = [series[i][t] for t in ts]
        falls = [a for a, b in zip(vals, vals[1:]) if b < a]
        missed = sum(round((b - a) / 15e6) - 1 for a, b in zip(ts, ts[1:]) if (b - a) / 1e6 > 22.5)
        assert r.restarts == len(falls) and r.missed_scrapes == missed
        assert math.isclose(r.requests, vals[-1] - vals[0] + sum(falls), abs_tol=1e-6)


def test_metric_series_sampled(spark, sf001):
    reqs = _con().execute(f"SELECT DISTINCT ON (request_id) instance, handler, method, status, epoch_us(ts), duration_ms "
                          f"FROM '{sf001}/http_requests.parquet'").fetchall()
    out = MJ.metric_series_job(spark, sf001)
    rng = random.Random(1)
    sample = out.sample(fraction=0.0005, seed=3).collect()
    assert sample
    for r in rng.sample(sample, min(len(sample), 300)):
        t = _us(r.ts)
        mine = [q for q in reqs if (q[0], q[1], q[2]) == (r.instance, r.handler, r.method) and q[4] <= t]
        if r.metric == "http_requests_total":
            want = sum(1 for q in mine if q[3] == r.status)
        elif r.metric.endswith("_count"):
            want = sum(1 for q in mine if q[5] is not None)
        elif r.metric.endswith("_sum"):
            want = sum(q[5] / 1000 for q in mine if q[5] is not None)
        else:
            want = sum(1 for q in mine if q[5] is not None and q[5] / 1000 <= r.le)
        assert math.isclose(r.value, want, abs_tol=1e-6), r


def _current(root):
    sql = RJ.PREDICTION_UPSERT_SQL.replace("prediction_history", f"'{root}/prediction_history.parquet'")
    return _con().execute(f"SELECT topic, \"partition\", epoch_us(\"timestamp\"), source, prediction_label, "
                          f"processing_time_ms, text_length FROM ({sql})").fetchall()


def test_toxicity_drift(spark, sf001):
    smap = dict(((t, p), s) for t, p, s in _con().execute(
        f"SELECT topic, \"partition\", source FROM '{sf001}/source_map.parquet'").fetchall())
    daily = {}
    for t, p, us, src, label, _, _ in _current(sf001):
        k = (src or smap.get((t, p)) or t, us // 86_400_000_000)
        n, x = daily.get(k, (0, 0))
        daily[k] = (n + 1, x + (label == "toxic"))
    got = {(r.source, _us(r.day) // 86_400_000_000): r for r in RJ.toxicity_drift_job(spark, sf001).collect()}
    assert set(got) == set(daily)
    for (src, day), (n, x) in daily.items():
        prev = [daily[(src, d)] for d in range(day - 7, day) if (src, d) in daily]
        trail = sum(b for _, b in prev) / sum(a for a, _ in prev) if prev else None
        r = got[(src, day)]
        assert (r.predictions, r.toxic) == (n, x)
        assert (r.trailing_share is None and trail is None) or math.isclose(r.trailing_share, trail, abs_tol=1e-12)


def test_scorer_latency_by_length(spark, sf001):
    bands = {}
    for *_, ms, length in _current(sf001):
        label = None if length is None else next(b for b, lo in reversed(RJ.R.LENGTH_BANDS) if length >= lo)
        bands.setdefault(label, []).append(ms)
    got = {r.length_band: r for r in RJ.scorer_latency_by_length_job(spark, sf001).collect()}
    assert set(got) == set(bands)
    for band, vals in bands.items():
        known = sorted(v for v in vals if v is not None)
        r = got[band]
        assert r.predictions == len(vals)
        if known:
            nr = lambda q: known[max(math.ceil(q * len(known) - 1e-9), 1) - 1]
            assert (r.p50_ms, r.p95_ms, r.max_ms) == (nr(0.5), nr(0.95), known[-1])
