"""What a stream has already forwarded, kept in files so that memory stays bounded and the answer stays exact.

Every micro-batch stores the digests of its new rows as a run of its own. ``FANOUT`` runs of one level are merged into
one sorted run of the next, so few runs are open at a time and a digest is rewritten once per level. A merged
run has a Bloom filter beside it, in blocks of 32,768 bits; its digests are read only if the filter finds a
row that may be in it.

Which runs are open follows from the batch id alone. A batch that runs again meets the runs it met before and writes
the same ones, so nothing has to be undone after a failure. Merged runs stay on disk until the folder's owner
clears them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderata.session import path_exists

#: Runs of one level that are merged into one of the next.
FANOUT = 16
#: Bits of one block of the filter, as Spark's bitmap functions count them.
BLOCK_BITS = 32_768
#: Digests a block takes: 16 bits for each.
BLOCK_ROWS = 2_048
#: Bits set for a digest; with 16 bits each, about 1 in 400 new digests is looked up for nothing.
PROBES = 4

_RUN = "level int, run long, digest binary"
_FILTER = "level int, run long, blocks long, block long, bits binary"


def open_runs(batch_id: int) -> list[tuple[int, int]]:
    """(level, number) of the runs that hold all batches before ``batch_id``."""
    runs, level, n = [], 0, batch_id
    while n:
        runs += [(level, k) for k in range(n - n % FANOUT, n)]
        level, n = level + 1, n // FANOUT
    return runs


def unseen(rows: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Those of ``rows`` whose ``_digest`` no batch before ``batch_id`` stored in ``store``. ``rows`` is read several
    times, so it should be a stored table; two of its rows with the same digest are both kept."""
    spark, runs = rows.sparkSession, open_runs(batch_id)
    merged = [r for r in runs if r[0]]
    hit = _maybe_in(spark, rows.select("_digest"), store, merged) if merged else []
    stored = _read(spark, store, "digests", _RUN, [r for r in runs if not r[0]] + hit)
    return rows.join(stored.select(F.col("digest").alias("_digest")), "_digest", "left_anti")


def remember(rows: DataFrame, store: str, batch_id: int) -> None:
    """Stores the digests of a batch's new rows, and merges the runs that are due."""
    spark = rows.sparkSession
    rows.select(F.col("_digest").alias("digest")).write.mode("overwrite").parquet(_path(store, "digests", 0, batch_id))
    level, n = 0, batch_id + 1
    while n % FANOUT == 0:
        _merge(spark, store, level, range(n - FANOUT, n))
        level, n = level + 1, n // FANOUT


def _path(store: str, kind: str, level: int, run: int) -> str:
    return f"{store}/{kind}/level={level}/run={run}"


def _read(spark: SparkSession, store: str, kind: str, schema: str, runs: Iterable[tuple[int, int]]) -> DataFrame:
    paths = [p for r in runs if path_exists(spark, p := _path(store, kind, *r))]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{store}/{kind}").parquet(*paths)


def _merge(spark: SparkSession, store: str, level: int, runs: Iterable[int]) -> None:
    digests = _read(spark, store, "digests", _RUN, [(level, k) for k in runs]).select("digest")
    up = level + 1, runs[0] // FANOUT
    path = _path(store, "digests", *up)
    digests.repartitionByRange("digest").sortWithinPartitions("digest").write.mode("overwrite").parquet(path)
    run = spark.read.schema("digest binary").parquet(path)
    blocks = F.lit(run.count() // BLOCK_ROWS + 1).cast("long")
    bits = (run.select(_block("digest", blocks).alias("block"), F.explode(_probes("digest")).alias("bit"))
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bits.select(blocks.alias("blocks"), "block", "bits").write.mode("overwrite").parquet(_path(store, "filters", *up))


def _block(digest: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(digest), blocks)


def _probes(digest: str) -> Column:
    return F.array(*[F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(PROBES)])


def _maybe_in(spark: SparkSession, digests: DataFrame, store: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The merged runs whose filter finds at least one of ``digests``."""
    filters = _read(spark, store, "filters", _FILTER, runs)
    sizes = filters.select("level", "run", "blocks").distinct().collect()
    if not sizes:
        return []
    each = F.explode(F.array(*[F.struct(*[F.lit(r[c]).alias(c) for c in ("level", "run", "blocks")]) for r in sizes]))
    asked = (digests.select("_digest", each.alias("_r")).select("_digest", "_r.*")
             .withColumn("block", _block("_digest", F.col("blocks"))))
    found = (asked.join(filters.drop("blocks"), ["level", "run", "block"])
             .where(F.forall(_probes("_digest"), lambda p: _bit_is_set(F.col("bits"), p))))
    return [(r.level, r.run) for r in found.select("level", "run").distinct().collect()]


def _bit_is_set(bits: Column, p: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.floor(p / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.pmod(F.floor(byte / F.pow(F.lit(2), p % 8)), F.lit(2)) == 1
