"""Physical plans have the shape the jobs rely on at scale."""

from moderata.plans import log_jobs as LJ
from moderata.plans import review_jobs as RJ
from moderata.plans import scoring_jobs as SJ


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_paths_have_no_python(spark, sf001):
    for df in (LJ.decode_messages_job(spark, sf001), SJ.classify_with_retry_job(spark, sf001),
               SJ.lexicon_scoring_job(spark, sf001), LJ.repeated_texts_job(spark, sf001)):
        p = plan(df)
        assert "Python" not in p and "MapInPandas" not in p and "ArrowEval" not in p


def test_scan_prunes_columns_and_pushes_topic_filter(spark, sf001):
    df = LJ.decode_messages_job(spark, sf001)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(topic" in p
    scan = [line for line in p.split("\n") if "ReadSchema" in line][0]
    assert "headers" not in scan and "key" not in scan.split("ReadSchema")[1]


def test_top_k_limits_per_task_before_the_shuffle(spark, sf001):
    p = plan(RJ.recent_by_source_job(spark, sf001))
    assert "WindowGroupLimit" in p


def test_lookup_joins_are_broadcast(spark, sf001):
    p = plan(LJ.attribute_source_job(spark, sf001))
    assert "BroadcastHashJoin" in p


def test_text_grouping_aggregates_partially(spark, sf001):
    p = plan(LJ.repeated_texts_job(spark, sf001))
    assert p.count("HashAggregate") >= 2
