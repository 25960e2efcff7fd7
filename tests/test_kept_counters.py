"""Counter reports from minutes kept between runs, against reports that read the whole history."""

from pyspark.sql import functions as F

from moderata.plans import metric_jobs as MJ
from moderata.sources.tables import read_table
from moderata.streaming import monitors as SM


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else str(v) for v in r) for r in df.collect()), key=str)


def test_a_later_run_reads_only_new_samples(spark, sf001, tmp_dir, monkeypatch):
    """The scraped table lands in four parts, cut across minutes, one of them late and some samples twice."""
    monkeypatch.setattr(SM, "MERGE_EVERY", 2)
    samples = read_table(spark, sf001, "metric_samples").where("handler = '/forward'")
    part_of = F.floor(F.unix_micros("ts") / 2_410e6) % 4
    root, kept = f"{tmp_dir}/tables", f"{tmp_dir}/kept"
    for batch_id, k in enumerate((0, 2, 1, 3)):
        part = samples.where((part_of == k) | ((part_of == 0) & (F.minute("ts") == k)))
        part.coalesce(1).write.mode("append").parquet(f"{root}/metric_samples.parquet")
        for job in (MJ.request_rate_job, MJ.latency_quantiles_job):
            got = _rows(job(spark, root, kept))
            assert got and got == _rows(job(spark, root))
        read = spark.read.parquet(f"{kept}/minutes/batch_id={batch_id}").agg(F.sum(F.size("points"))).first()[0]
        assert read == part.distinct().count()
