"""Exact nearest-rank percentiles without collecting a group's values in one place."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderata.operators.ordered import running_sum


def nearest_rank(df: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, float],
                 bucket: Column) -> DataFrame:
    """Per group: for each ``name -> q``, the smallest non-null ``value`` with at least a
    share ``q`` of the group's values at or below it.

    Values are first counted per (group, value) with partial aggregation, then a
    running count in value order is taken per (group, ``bucket``) and carried across
    buckets, so a group with many rows is never sorted in one task. ``bucket`` must be
    a coarse, order-preserving function of ``value``. Groups with no non-null value
    get no row; join to your group counts to keep them.
    """
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c")))
    totals = counts.groupBy(*group).agg(F.sum("_c").alias("_n"))
    cum = running_sum(counts.withColumn("_b", bucket), list(group), [value],
                      F.col("_c"), F.col("_b"), "_cum").drop("_b")
    cum = cum.join(totals, list(group))
    aggs = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col(value))).alias(name)
            for name, q in quantiles.items()]
    return cum.groupBy(*group).agg(*aggs)
