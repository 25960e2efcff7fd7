"""Reports group by UTC minutes, hours and days whatever the session's time zone is."""

import pytest

from moderata.plans import log_jobs as LJ
from moderata.plans import metric_jobs as MJ
from moderata.plans import review_jobs as RJ
from moderata.plans import scoring_jobs as SJ
from tests.compare import spark_rows

JOBS = [MJ.error_rate_by_instance_job, LJ.log_volume_by_minute_job, SJ.moderation_funnel_job,
        RJ.source_toxicity_hourly_job, RJ.predictions_json_job, RJ.toxicity_drift_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, job):
    utc = spark_rows(job(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = spark_rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
