"""Pieces that several corpus operators use: staged tables and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderata.session import work_dir

#: The white space that separates words, as a character class for Java and Python patterns.
SPACE = r"[\x20\x09-\x0D]"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the cluster's shared folder and reads it back. The result has no
    lineage: a lost executor costs at most the tasks that were reading it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Position of the first member of each row's component in a square matrix of links."""
    roots = np.arange(len(linked))
    while True:
        low = np.where(linked, roots[None, :], len(linked)).min(1, initial=len(linked))
        new = np.minimum(roots, low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Components of an undirected graph given as one row per link.

    Alternates two steps until every node points at its component's smallest node: link all
    larger neighbours of a node to its smallest neighbour, then all smaller ones. Both group
    with a partial minimum, so a node with very many links costs one row per task. The number
    of rounds grows with the logarithm of the longest chain.

    Returns ``node`` and ``root`` for every node that has a link to another one. Links with a
    null end and links of a node to itself are ignored.
    """
    e = staged(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
               .where((F.col(a) != F.col(b))).distinct(), "links")
    while not _all_stars(e):
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        e = (both.where("v > u").join(low, "u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        low = e.groupBy("u").agg(F.min("v").alias("m"))
        pairs = F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        e = staged(e.join(low, "u").select(F.explode(pairs).alias("p")).select("p.u", "p.v")
                   .where("u != v").distinct(), "links")
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _all_stars(e: DataFrame) -> bool:
    """True if every node has one parent at most and no parent has a parent."""
    roles = e.select(F.col("u").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")).union(
        e.select("v", F.lit(0), F.lit(1)))
    odd = roles.groupBy("n").agg(F.sum("child").alias("c"), F.max("parent").alias("p")).where("c + p > 1")
    return odd.isEmpty()
