"""Ordered computations that stay parallel when one group holds a large share of the rows.

A plain ``Window.partitionBy(group).orderBy(t)`` sorts a whole group in one task, so a
hot topic partition or metric series would land on a single executor. These helpers
sort per ``(group, bucket)`` instead, where ``bucket`` is a coarse, order-preserving
function of the ordering column (an hour, a day, an offset range). A small table with
one row per ``(group, bucket)`` carries what crosses bucket edges: the previous
bucket's last row, or the running total before the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SK = "_grp_key"
_BK = "_grp_bucket"


def _group_key(keys: Sequence[str]) -> Column:
    # A struct keeps null labels equal to each other in joins and window partitions.
    return F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("_all"))


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each of ``cols``: the value on the preceding row of
    the same ``keys`` group in ``order``. The first row of a group gets nulls.
    ``order`` must be unique within a group."""
    carried = [order, *cols]
    d = df.withColumn(_SK, _group_key(keys)).withColumn(_BK, bucket)
    w = Window.partitionBy(_SK, _BK).orderBy(order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in carried:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = (d.groupBy(_SK, _BK)
             .agg(F.max(F.struct(*[F.col(c) for c in carried])).alias("_last")))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(_SK).orderBy(_BK)))
    d = d.join(carry.select(_SK, _BK, "_carry"), [_SK, _BK], "left")
    for c in carried:
        d = d.withColumn(f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col("_carry")[c])
                                          .otherwise(F.col(f"_lag_{c}")))
    return d.drop(_SK, _BK, "_rn", "_carry", *[f"_lag_{c}" for c in carried])


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` within ``keys`` in ``order`` (inclusive).
    ``order`` must be unique within a group for the result to be deterministic."""
    d = df.withColumn(_SK, _group_key(keys)).withColumn(_BK, bucket).withColumn("_v", value)
    w = (Window.partitionBy(_SK, _BK).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_within", F.sum("_v").over(w))
    totals = d.groupBy(_SK, _BK).agg(F.sum("_v").alias("_t"))
    before = (Window.partitionBy(_SK).orderBy(_BK)
              .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.withColumn("_before", F.coalesce(F.sum("_t").over(before), F.lit(0)))
    d = d.join(totals.select(_SK, _BK, "_before"), [_SK, _BK], "left")
    return (d.withColumn(out, F.col("_within") + F.col("_before"))
             .drop(_SK, _BK, "_v", "_within", "_before"))


#: Groups of tasks whose rows are ranked on their own before the rows left are ranked together.
SLICES = 64


def top_n(df: DataFrame, n: int, order: Sequence[Column], partition: Sequence[str] = (),
          dedupe: Sequence[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n by ``order`` within ``partition``.

    ``order`` must separate distinct rows; identical copies (same ``dedupe`` key) share a
    dense rank and are collapsed after the limit, so the full input is never deduplicated.

    The limit holds at three levels: in each task before the shuffle (Spark plans the rank filter
    so), in each slice of tasks, and over all. So the last task reads at most ``n`` distinct rows per slice,
    however many tasks there were.
    """
    def ranked(rows: DataFrame, by: Sequence[str]) -> DataFrame:
        w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
        return rows.withColumn(rank_col, F.dense_rank().over(w)).filter(F.col(rank_col) <= n)
    some = ranked(df.withColumn("_slice", F.spark_partition_id() % SLICES), [*partition, "_slice"]).drop("_slice")
    if dedupe:
        some = some.dropDuplicates([*partition, *dedupe])
    return ranked(some, partition).withColumn(rank_col, F.col(rank_col).cast("int"))


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint for a lookup table, only after checking it holds at most ``max_rows``.
    Larger tables are returned as they are and joined by shuffle."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: dict[str, Column], bucket: Column) -> DataFrame:
    """``running_sum`` for several columns at once: ``values`` maps output names to columns."""
    d = df.withColumn(_SK, _group_key(keys)).withColumn(_BK, bucket)
    tmp = {name: f"_v_{i}" for i, name in enumerate(values)}
    for name, c in values.items():
        d = d.withColumn(tmp[name], c)
    w = (Window.partitionBy(_SK, _BK).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in values:
        d = d.withColumn(f"_w_{tmp[name]}", F.sum(tmp[name]).over(w))
    totals = d.groupBy(_SK, _BK).agg(*[F.sum(tmp[n]).alias(f"_t_{tmp[n]}") for n in values])
    before = (Window.partitionBy(_SK).orderBy(_BK)
              .rowsBetween(Window.unboundedPreceding, -1))
    for n in values:
        totals = totals.withColumn(f"_b_{tmp[n]}", F.coalesce(F.sum(f"_t_{tmp[n]}").over(before), F.lit(0)))
    d = d.join(totals.select(_SK, _BK, *[f"_b_{tmp[n]}" for n in values]), [_SK, _BK], "left")
    for n in values:
        d = d.withColumn(n, F.col(f"_w_{tmp[n]}") + F.col(f"_b_{tmp[n]}"))
    drop = [_SK, _BK] + [x for n in values for x in (tmp[n], f"_w_{tmp[n]}", f"_b_{tmp[n]}")]
    return d.drop(*drop)


def reset_corrected(df: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column,
                    out: str = "corrected") -> DataFrame:
    """Adds ``prev_<value>`` (the preceding row's value in the group) and ``out``: the value
    plus every earlier value at which the series fell (a counter reset), so differences of
    ``out`` are reset-corrected increases. One sort per (group, bucket) and one small
    per-bucket table carry both the previous value and the adjustments across buckets."""
    d = df.withColumn(_SK, _group_key(keys)).withColumn(_BK, bucket)
    w = Window.partitionBy(_SK, _BK).orderBy(order)
    d = (d.withColumn("_rn", F.row_number().over(w))
          .withColumn("_lag", F.lag(value).over(w)))
    d = d.withColumn("_adj_in", F.when(F.col(value) < F.col("_lag"), F.col("_lag")).otherwise(F.lit(0.0)))
    d = d.withColumn("_run_in", F.sum("_adj_in").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    b = d.groupBy(_SK, _BK).agg(
        F.min(F.struct(order, value)).alias("_f"), F.max(F.struct(order, value)).alias("_l"),
        F.sum("_adj_in").alias("_tot_in"))
    wb = Window.partitionBy(_SK).orderBy(_BK)
    b = b.withColumn("_carry", F.lag(F.col("_l")[value]).over(wb))
    b = b.withColumn("_adj_first", F.when(F.col("_f")[value] < F.col("_carry"), F.col("_carry")).otherwise(F.lit(0.0)))
    b = b.withColumn("_before", F.coalesce(
        F.sum(F.col("_tot_in") + F.col("_adj_first")).over(wb.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0)))
    d = d.join(b.select(_SK, _BK, "_carry", "_adj_first", "_before"), [_SK, _BK], "left")
    return (d.withColumn(f"prev_{value}", F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")))
             .withColumn(out, F.col(value) + F.col("_before") + F.col("_adj_first") + F.col("_run_in"))
             .drop(_SK, _BK, "_rn", "_lag", "_adj_in", "_run_in", "_carry", "_adj_first", "_before"))


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Before CPU-heavy per-row work (tokenising, JSON parsing, regular expressions): an input
    read as fewer partitions than the cluster has task slots is spread over all of them.
    Inputs that are already wide enough are returned as they are, with no shuffle."""
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD view (Spark Connect) keep the input's layout.
        return df
    return df.repartition(slots) if parts < slots else df
