"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, the majority of the hashes of a text's word shingles. Texts that
differ little differ in few bits. To find fingerprints within ``max_bits`` of each other
without comparing all pairs, each is cut into so few segments that one of them differs by
one bit at most, and every segment is indexed once per bit with that bit masked out. Two such
segments then share a masked form exactly, which an equality join finds; the full distance is
checked inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from moderata.llm.shared import connected_components, staged

_BLOCK = 255  # rows whose bits an unsigned byte can count


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """Fingerprint of one text, as a signed 64-bit integer. A-Z are lower-cased; shingles are
    ``words`` consecutive words joined by a space, repeats included. A shorter text is one
    shingle; a text without words (or null) has fingerprint zero."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        hashes = xxhash.xxh64_digest(joined, seed)
    else:
        ends = (np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1).tolist()
        starts = [0, *(e + 1 for e in ends)]
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(joined[a:b], seed) for a, b in zip(starts, ends[words - 1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    n, full = len(bits), len(bits) // _BLOCK * _BLOCK
    ones = (bits[:full].reshape(-1, _BLOCK, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
            + bits[full:].sum(0, dtype=np.uint8))
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42, text: str = "text",
                 out: str = "fp") -> DataFrame:
    """Adds the fingerprint of every whole text as a long."""
    @F.pandas_udf(LongType())
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words, seed) for t in texts], dtype="int64")
    return docs.withColumn(out, simhash(text))


def near_pairs(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fp``) that differ in 1 to
    ``max_bits`` bits. A pair may come once per segment in which it was found."""
    n = max_bits // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    # One row per bit: the bit, and the segment it lies in, both as masks.
    table = F.array(*[F.struct(F.lit(_signed(1 << bit)).alias("bit"), F.lit(_signed((1 << hi) - (1 << lo))).alias("segment"))
                      for lo, hi in zip(edges, edges[1:]) for bit in range(lo, hi)])
    variants = fps.select("fp", F.explode(table).alias("x")).select(
        "fp", "x.bit", "x.segment",
        F.col("fp").bitwiseAND(F.col("x.segment")).bitwiseAND(F.bitwise_not("x.bit")).alias("masked"))
    a = variants.select(F.col("fp").alias("a"), "bit", "masked", "segment")
    # Spark sizes the variants by the table before they were made, which is 64 times too small to broadcast.
    b = variants.select(F.col("fp").alias("b"), "bit", "masked").hint("merge")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    inside = differ.bitwiseAND(F.col("segment"))
    # Equal segments share all masked forms; only the segment's lowest bit reports them.
    lowest = F.when(inside == 0, F.col("segment").bitwiseAND(-F.col("segment"))).otherwise(inside)
    return (a.join(b, (a.bit == b.bit) & (a.masked == b.masked) & (F.col("a") < F.col("b"))
                   & (F.bit_count(differ) <= max_bits) & (lowest == a.bit))
            .select("a", "b"))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, seed: int = 42,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``, the smallest doc_id that
    can be reached over fingerprints at most ``max_bits`` apart, the document itself included.

    Equal fingerprints are compared once, however many documents share them. Null texts count
    as empty. A document without a doc_id takes part and gets its component; it never names one
    unless no other document is in it (``component_id`` is null then).
    """
    rows = staged(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                               words, seed).select("doc_id", "fp"), "fingerprints")
    distinct = staged(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_pairs(distinct.select("fp"), max_bits), "a", "b")
    linked = roots.withColumnRenamed("node", "fp").join(distinct, "fp")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select("fp", "component_id", F.lit(True).alias("linked"))
    classes = distinct.join(named, "fp", "left").select(
        "fp", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first_id")).alias("component_id"))
    return rows.join(classes, "fp").select("doc_id", "fp", "component_id")
