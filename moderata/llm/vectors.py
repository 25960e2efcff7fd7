"""Near-duplicate embeddings by sign hashing and exact cosines.

A table hashes each vector to the sides it lies on of several random planes. Vectors with a small
angle between them often share all sides, so they meet in a bucket of at least one of several tables.
Within a bucket all cosines are computed in double precision. Each link is counted in the first table
in which its two vectors meet, so nothing has to list and deduplicate pairs: a bucket returns one row
per linked vector, with its number of links and one link that keeps the bucket's components together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderata.llm.shared import connected_components, local_roots, staged

#: Vectors of a bucket that one task compares at a time. Larger buckets are cut into blocks of this
#: size, and every two blocks are compared.
BLOCK = 2048
SLICE = 20_000  # rows of small buckets that share a task's batch


def _codes(x: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    planes = np.random.default_rng([seed, x.shape[1]]).standard_normal((x.shape[1], tables * bits))
    sides = (x @ planes > 0).reshape(len(x), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, tables: int = 20, bits: int = 14,
                           seed: int = 42, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors at ``min_cosine`` or more that were
    found), ``component_id`` (smallest vec_id that links reach, itself included) and ``kept``.

    With 20 tables of 14 planes two vectors at cosine 0.95 meet with probability 0.99, closer ones
    more surely. Equal vectors are compared once and link with each other. Vectors that are null, zero or
    hold null or non-finite components, rows without a vec_id, and vectors of different lengths have no link.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~odd & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    keyed = staged(rows.withColumn("key", F.when(usable, F.sha2(F.to_json(F.struct("v")), 256))), "vectors")
    # The smallest vec_id of equal vectors stands for all of them.
    distinct = staged(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"), F.any_value("v").alias("v")), "distinct-vectors")

    @F.pandas_udf("array<int>")
    def codes(v: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(v), dtype=object)
        for size in v.map(len).unique():
            at = np.flatnonzero(v.map(len) == size)
            x = np.stack(v.iloc[at].to_numpy()).astype(np.float64)
            for i, c in zip(at, _codes(x / np.abs(x).max(1, keepdims=True), tables, bits, seed)):
                out.iat[i] = c
        return out
    hashed = staged(distinct.select("node", "copies", "v", codes("v").alias("codes")), "sides")
    placed = hashed.select("*", F.size("v").alias("dim"), F.posexplode("codes").alias("table", "code"))
    bucket = ["dim", "table", "code"]
    # A vector alone in its bucket has nothing to meet.
    sizes = placed.groupBy(*bucket).agg(F.count("*").alias("rows")).where("rows > 1")
    sizes = staged(sizes.withColumn("blocks", F.ceil(F.col("rows") / BLOCK).cast("int")), "buckets")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    # A large bucket's rows are copied once per block.
    slices = (sizes.agg(F.sum(F.col("rows") * F.col("blocks"))).first()[0] or 0) // SLICE + 1
    part = [*bucket, "low", "high"]
    dealt = (placed.hint("merge").join(sizes, bucket).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(others))
             .select("node", "copies", "v", "codes", *bucket, "own",
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .withColumn("slice", F.pmod(F.xxhash64(*part), F.lit(slices))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for dim, g in rows.groupby("dim"):
            g = g.sort_values([*part, "node"], ignore_index=True)
            x = np.stack(g["v"].to_numpy()).astype(np.float64)
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            codes, copies, node = np.stack(g["codes"].to_numpy()), g["copies"].to_numpy(), g["node"].to_numpy()
            at = g[["table", "code", "low", "high", "own"]].to_numpy()
            edges = [0, *(np.flatnonzero((at[1:, :4] != at[:-1, :4]).any(1)) + 1), len(g)]
            for lo, hi in zip(edges, edges[1:]):
                linked = x[lo:hi] @ x[lo:hi].T >= min_cosine
                np.fill_diagonal(linked, False)
                table, _, low, high, _ = at[lo]
                if low != high:  # links inside a block are found where it meets itself
                    linked &= at[lo:hi, 4][:, None] != at[lo:hi, 4][None, :]
                a, b = np.nonzero(linked)
                if not len(a):
                    continue
                first = (codes[lo + a, :table] != codes[lo + b, :table]).all(1)
                links = np.bincount(a[first], copies[lo + b[first]], minlength=hi - lo).astype(np.int64)
                some = np.unique(a)
                out.append(np.stack([node[lo + some], node[lo + local_roots(linked)[some]], links[some]], 1))
        return pd.DataFrame(np.concatenate(out) if out else np.empty((0, 3), np.int64), columns=["node", "root", "links"])
    found = staged(dealt.groupBy("slice").applyInPandas(compare, "node long, root long, links long"), "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.select("key", "node", "copies").join(links, "node", "left")
               .join(connected_components(found, "node", "root"), "node", "left")
               .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                       F.coalesce("root", "node").alias("component")))
    return (keyed.select("vec_id", "key").join(classes, "key", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
