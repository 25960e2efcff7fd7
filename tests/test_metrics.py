"""Range deltas, histogram quantiles, heatmap, bands and the ordered helpers against
brute-force answers on made-up series."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from moderata.operators.ordered import running_sum, top_n, with_previous
from moderata.operators.quantiles import nearest_rank
from moderata.plans import metric_jobs as MJ
from moderata.sources.schemas import METRIC_SAMPLE, SCHEMAS

T0 = dt.datetime(2025, 6, 2, 0, 0, 0)


def _samples(spark, rows):
    return spark.createDataFrame(rows, METRIC_SAMPLE)


def _total(values, start_s=5, step_s=15, status="2xx", instance="i"):
    return [("http_requests_total", instance, "/forward", "POST", status, None,
             T0 + dt.timedelta(seconds=start_s + k * step_s), float(v)) for k, v in enumerate(values)]


def _buckets(spark, counts_by_le, t_prev_counts=None):
    rows = []
    for le, c in counts_by_le.items():
        prev = (t_prev_counts or {}).get(le, 0.0)
        for k, v in enumerate([prev, c]):
            rows.append(("http_request_duration_seconds_bucket", "i", "/forward", "POST", None, le,
                         T0 + dt.timedelta(seconds=10 + 280 * k), float(v)))
    return _samples(spark, rows)


def test_with_previous_matches_plain_lag_across_buckets(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), k, rng.random()) for k in rng.sample(range(5000), 600)]
    df = spark.createDataFrame(rows, "g string, o long, v double")
    got = with_previous(df, ["g"], "o", ["v"], F.floor(F.col("o") / 97))
    want = df.withColumn("pv", F.lag("v").over(Window.partitionBy("g").orderBy("o")))
    a = sorted((r.g or "", r.o, r.prev_v) for r in got.collect())
    b = sorted((r.g or "", r.o, r.pv) for r in want.collect())
    assert a == b


def test_running_sum_matches_plain_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y"]), k, rng.randint(0, 9)) for k in rng.sample(range(10_000), 800)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = running_sum(df, ["g"], ["o"], F.col("v"), F.floor(F.col("o") / 333), "c")
    want = df.withColumn("c", F.sum("v").over(Window.partitionBy("g").orderBy("o")))
    assert sorted((r.g, r.o, r.c) for r in got.collect()) == sorted((r.g, r.o, r.c) for r in want.collect())


def test_nearest_rank_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.choice("pq"), rng.choice([None, rng.randint(0, 300)])) for _ in range(700)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.p50, r.p95) for r in nearest_rank(df, ["g"], "v", {"p50": 0.5, "p95": 0.95},
                                                     F.floor(F.col("v") / 37)).collect()}
    for g in "pq":
        vals = sorted(v for k, v in rows if k == g and v is not None)
        want = tuple(next(x for x in vals if sum(1 for y in vals if y <= x) >= q * len(vals)) for q in (0.5, 0.95))
        assert got[g] == want


def test_top_n_collapses_copies(spark):
    rows = [(i, i // 3) for i in range(30)] + [(29, 9), (28, 9)]
    df = spark.createDataFrame(rows, "id long, ts long")
    got = top_n(df, 5, [F.col("ts").desc(), F.col("id").desc()], dedupe=["id"]).orderBy("rank").collect()
    assert [(r.rank, r.id) for r in got] == [(1, 29), (2, 28), (3, 27), (4, 26), (5, 25)]


def test_top_n_ranks_few_rows_at_the_end(spark):
    """100,000 rows in 200 partitions, each row twice; the last ranking reads no more than its limit per slice."""
    df = spark.range(50_000).select((F.col("id") * 7919 % 50_000).alias("id"), (F.col("id") % 3).alias("kind"))
    df = df.union(df).repartition(200)
    assert [(r["rank"], r.id) for r in top_n(df, 30, [F.col("id").desc()], dedupe=["id"]).orderBy("rank").collect()] == [
        (i + 1, 49_999 - i) for i in range(30)]
    seen = spark.sparkContext.accumulator(0)
    ranked = top_n(df, 30, [F.col("id").desc()], partition=["kind"], dedupe=["id"])
    ranked.foreach(lambda row: seen.add(1))
    assert seen.value == 90
    plan = ranked._jdf.queryExecution().toString()
    assert plan.count("WindowGroupLimit") >= 4 and "_slice" in plan


def test_reset_corrected_matches_python(spark):
    from moderata.operators.ordered import reset_corrected
    rng = random.Random(9)
    rows, state = [], {}
    for k in sorted(rng.sample(range(20_000), 900)):
        g = rng.choice(["a", "b", None])
        v = 0.0 if rng.random() < 0.05 else state.get(g, 0.0) + rng.randint(0, 5)
        state[g] = v
        rows.append((g, k, v))
    df = spark.createDataFrame(rows, "g string, o long, value double")
    got = {(r.g, r.o): (r.prev_value, r.corrected) for r in
           reset_corrected(df, ["g"], "o", "value", F.floor(F.col("o") / 701)).collect()}
    for g in ["a", "b", None]:
        pts = [(o, v) for gg, o, v in rows if gg == g]
        total, prev = 0.0, None
        for o, v in pts:
            if prev is not None and v < prev:
                total += prev
            assert got[(g, o)] == (prev, v + total)
            prev = v


JOBS = [job for name, job in vars(MJ).items() if name.endswith("_job")]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tables_without_rows_give_no_rows(spark, tmp_path_factory, job):
    root = tmp_path_factory.getbasetemp() / "no-rows"
    for name in "http_requests", "metric_samples":
        spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(f"{root}/{name}.parquet")
    assert job(spark, str(root)).collect() == []
