"""Range deltas against a direct Python reading of the rule, over the scraped samples."""

import bisect
import datetime as dt
import math

import duckdb
from moderata.plans import metric_jobs as MJ


def _python_deltas(root, window_s, metric="http_requests_total"):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT metric, instance, handler, method, status, le, epoch_us(ts), value "
                       f"FROM '{root}/metric_samples.parquet'").fetchall()
    t_first = min(r[6] for r in rows)
    t_last = max(r[6] for r in rows)
    series = {}
    for m, i, h, me, st, le, us, v in rows:
        if m == metric and h == "/forward":
            d = series.setdefault((i, h, me, st) if le is None else (i, h, me, le), {})
            d[us] = max(v, d.get(us, v))
    step = 60_000_000
    first_t = -(-t_first // step) * step
    out = {}
    for key, pts in series.items():
        ts = sorted(pts)
        for t in range(first_t, t_last + 1, step):
            lo = bisect.bisect_right(ts, t - window_s * 1_000_000)
            hi = bisect.bisect_right(ts, t)
            win = ts[lo:hi]
            if len(win) < 2:
                continue
            vals = [pts[x] for x in win]
            raw = vals[-1] - vals[0] + sum(a for a, b in zip(vals, vals[1:]) if b < a)
            s = (win[-1] - win[0]) / 1e6
            avg = s / (len(win) - 1)
            ds = (win[0] - (t - window_s * 1_000_000)) / 1e6
            de = (t - win[-1]) / 1e6
            if raw > 0 and vals[0] >= 0:
                ds = min(ds, s * vals[0] / raw)
            ext = s + (ds if ds < 1.1 * avg else avg / 2) + (de if de < 1.1 * avg else avg / 2)
            out[(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t),) + key] = raw * ext / s
    return out


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_request_rate_matches_python(spark, sf001):
    want = {k: v / 60 for k, v in _python_deltas(sf001, 60).items()}
    got = {(r.t, r.instance, r.handler, r.method, r.status): r.rate
           for r in MJ.request_rate_job(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(_close(got[k], want[k]) for k in want)


def test_avg_latency_matches_python(spark, sf001):
    sums = _python_deltas(sf001, 300, "http_request_duration_seconds_sum")
    counts = _python_deltas(sf001, 300, "http_request_duration_seconds_count")
    want = {k[:4]: (sums[k] / counts[k] if counts[k] != 0 else None) for k in sums if k in counts}
    got = {(r.t, r.instance, r.handler, r.method): r.avg_latency_s for r in MJ.avg_latency_job(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all((got[k] is None and want[k] is None) or _close(got[k], want[k]) for k in want)


def _bucket_deltas(root):
    """{(t, instance, handler, method): [(le, delta)]} of the classify latency buckets (w = 300 s)."""
    out = {}
    for (t, i, h, me, le), v in _python_deltas(root, 300, "http_request_duration_seconds_bucket").items():
        if le is None:
            continue
        out.setdefault((t, i, h, me), []).append((le, v))
    return {k: sorted(v) for k, v in out.items()}


def test_latency_quantiles_match_python(spark, sf001):
    want = {}
    for k, b in _bucket_deltas(sf001).items():
        counts, run = [], 0.0
        for le, v in b:
            run = max(run, v)
            counts.append(run)
        total = counts[-1] if b[-1][0] == float("inf") else None
        res = []
        for q in (0.5, 0.95, 0.99):
            if not total:
                res.append(None)
                continue
            rank = q * total
            idx = next(j for j, c in enumerate(counts) if c >= rank)
            if b[idx][0] == float("inf"):
                res.append(b[idx - 1][0] if idx > 0 else None)
                continue
            lower, below = (0.0, 0.0) if idx == 0 else (b[idx - 1][0], counts[idx - 1])
            res.append(lower + (b[idx][0] - lower) * (rank - below) / (counts[idx] - below))
        want[k] = tuple(res)
    got = {(r.t, r.instance, r.handler, r.method): (r.p50, r.p95, r.p99)
           for r in MJ.latency_quantiles_job(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert all((a is None and b is None) or _close(a, b) for a, b in zip(got[k], w)), (k, got[k], w)


def test_latency_heatmap_matches_python(spark, sf001):
    want = {}
    for (t, i, h, me), b in _bucket_deltas(sf001).items():
        prev = 0.0
        for le, v in b:
            want[(t, i, h, me, le)] = v / 300 - prev
            prev = v / 300
    got = {(r.t, r.instance, r.handler, r.method, r.le): r.rate for r in MJ.latency_heatmap_job(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(_close(got[k], want[k]) for k in want)
