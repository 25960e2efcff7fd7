"""Mixing sources to target weights by systematic sampling.

Every source has a target number of words. Its documents each get the same expected number of
copies, target over size. Laid end to end in a fixed order these expectations form a line; with
one random offset per source, a document is emitted once for every whole number that its stretch
of the line crosses. Documents lie in order of size, so every range of sizes is drawn alike and
the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moderata.llm.shared import SPACE, staged, whole_text


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and divide ``share`` times
    all words. A target stops at ``most`` times its source's size; what is over goes to the others
    by weight. So each target is the smaller of its cap and weight times one common level, and the
    level is the largest that follows from any number of capped sources. The windows here see one
    row per source, not per document.
    """
    in_order, by_cap = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", "rank")
    every, earlier = Window.partitionBy(), by_cap.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    return (sizes.withColumn("rank", F.row_number().over(in_order) - 1)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("rank") % len(weights) + 1).cast("int")))
            .withColumn("cap", most * F.col("source_size").cast("double"))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(every) - before("cap"))
                        / (F.sum("weight").over(every) - before("weight")))
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every)))
            .select("source", "source_size", "target"))


def sample_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                  seed: int = 42, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                  order: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (its source's, in words) and ``copies``, how often the mix takes it.

    Sizes are whole texts in words; null texts have none. Null is a source like any other. A source
    without words has target 0 and none of its documents is taken. The order and the offsets depend on
    the rows and ``seed`` alone, so reruns agree. Rows alike in doc_id and size are interchangeable. ``order`` names a
    column to use for the order where ``doc_id`` changes from run to run.
    """
    words = F.regexp_count(whole_text(text), F.lit(SPACE.replace("[", "[^") + "+")).cast("long")
    rows = staged(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.alias("size"),
                              F.xxhash64(F.lit(seed), order or doc_id).alias("mixed")), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(totals, weights, share, most), "targets")
    # Ranks within a source, however large: cut the order into ranges, count each, add up the earlier ones.
    ranged = staged(rows.repartitionByRange("source", "size", "mixed")
                    .withColumn("part", F.spark_partition_id()), "size-order")
    ahead = ranged.groupBy("source", "part").count().withColumn("ahead", F.coalesce(F.sum("count").over(
        Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("source", "part").orderBy("size", "mixed", "doc_id")
    per_source = ahead.alias("a").join(targets.alias("t"), F.col("a.source").eqNullSafe(F.col("t.source"))).select(
        F.col("a.source").alias("source_"), F.col("part").alias("part_"), "ahead", "source_size", "target")
    placed = ranged.withColumn("n", F.row_number().over(within)).join(
        per_source, F.col("source").eqNullSafe(F.col("source_")) & (F.col("part") == F.col("part_")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), F.col("source").isNull()), F.lit(1 << 52)) / float(1 << 52)
    whole, part = F.floor("rate"), F.col("rate") - F.floor("rate")
    k = F.col("ahead") + F.col("n")
    crossed = F.floor(k * part + F.col("offset")) - F.floor((k - 1) * part + F.col("offset"))
    return (placed.withColumn("rate", rate).withColumn("offset", offset)
            .select("doc_id", "source", "size", "source_size", "target", (whole + crossed).alias("copies")))
