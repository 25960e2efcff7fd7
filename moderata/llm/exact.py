"""Exact duplicate removal against an index of texts seen before.

Texts are compared by the SHA-256 digest of their white-space-normalised form. The digests of
earlier texts are kept in an index of shards; each shard is a minimal perfect hash function, so
its slots hold only the full digests and the document that won each of them, with no spare room
and no pointers. A lookup computes one slot and compares the digest's bytes. New texts that are
not in the index are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderata.llm.shared import SPACE, staged, whole_text

#: Digests per shard: about 10 MB of index, and as many new digests looked up at a time.
SHARD_ROWS = 200_000


def text_digest(text: str = "text") -> Column:
    """SHA-256 (binary) of the text after each run of white space became one space."""
    return F.unhex(F.sha2(F.regexp_replace(whole_text(text), SPACE + "+", " ").cast("binary"), 256))


# ---- the hash function --------------------------------------------------------------------------

def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """A position below ``size`` for every digest (rows of four 64-bit words)."""
    x = np.full(len(words), (level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1, np.uint64)
    for column in words.T:
        x = (x ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(31)
    return (x % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n distinct digests onto 0..n-1 without gaps.

    Each level is a bit set: a digest that has a position to itself takes it, the others go on to
    the next level. A digest's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x) - x for x in levels]

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        levels = []
        while len(words):
            size = 2 * len(words)
            at = _positions(words, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone.astype(np.int64))
            words = words[~alone[at]]
        return cls(levels)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of every digest; -1 or any slot for digests that the function was not built on."""
        found, left = np.full(len(words), -1), np.arange(len(words))
        for level, bits in enumerate(self.levels):
            at = _positions(words[left], level, len(bits))
            hit = bits[at] == 1
            found[left[hit]] = self.before[level] + self.ranks[level][at[hit]]
            left = left[~hit]
        return found

    def packed(self) -> list[bytes]:
        return [len(x).to_bytes(8, "little") + np.packbits(x.astype(np.uint8)).tobytes() for x in self.levels]

    @classmethod
    def unpacked(cls, packed: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8, offset=8), count=int.from_bytes(x[:8], "little"))
                    .astype(np.int64) for x in packed])


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


# ---- the index ----------------------------------------------------------------------------------

def _shard(shards: int) -> Column:
    """Digests are uniform, so their leading bits deal them out evenly."""
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def build_index(seen: DataFrame, shards: int) -> DataFrame:
    """One row per shard over the distinct digests of ``seen`` (``digest``, ``first_id``,
    ``copies``): the packed hash function and, in slot order, digests, winners and counts."""
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        words = _words(shard["digest"])
        function = PerfectHash.build(words)
        order = np.argsort(function.slots(words))
        return pd.DataFrame({
            "shard": [shard["shard"].iloc[0]], "levels": [function.packed()],
            "digests": [b"".join(shard["digest"].iloc[order])],
            "winners": [[None if pd.isna(x) else int(x) for x in shard["first_id"].iloc[order]]]})
    return (seen.select("digest", "first_id", _shard(shards).alias("shard")).groupBy("shard")
            .applyInPandas(build, "shard int, levels array<binary>, digests binary, winners array<long>"))


def look_up(index: DataFrame, new: DataFrame, shards: int) -> DataFrame:
    """Adds to the distinct digests of ``new`` whether the index holds them (``known``) and the
    document that won them (``winner``)."""
    schema = "digest binary, first_id long, copies long, known boolean, winner long"

    def match(shard: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = wanted[["digest", "first_id", "copies"]].astype({"first_id": "Int64"})
        known, winner = np.zeros(len(out), bool), [None] * len(out)
        if len(shard) and len(out):
            row = shard.iloc[0]
            slots = PerfectHash.unpacked(list(row["levels"])).slots(_words(out["digest"]))
            for i, (slot, digest) in enumerate(zip(slots, out["digest"])):
                if slot >= 0 and row["digests"][32 * slot:32 * slot + 32] == digest:
                    known[i], winner[i] = True, row["winners"][slot]
        return out.assign(known=known, winner=pd.array([None if pd.isna(x) else int(x) for x in winner], "Int64"))
    return (index.groupBy("shard").cogroup(new.withColumn("shard", _shard(shards)).groupBy("shard"))
            .applyInPandas(match, schema))


# ---- duplicates ---------------------------------------------------------------------------------

def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (smallest doc_id with an equal text),
    ``group_size``, ``kept`` and ``digest``.

    Documents in the lower half of the doc_id range are the history that gets indexed; the rest
    are looked up in it. Null texts count as empty. Rows without a doc_id come last: they win only
    where no other row has their text (``keep_id`` is null then, and all of them are kept). Rows
    that repeat the winner's doc_id are kept with it.
    """
    rows = staged(docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_digest(text).alias("digest")), "digests")
    ends = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = (ends[0] + ends[1]) // 2 if ends[0] is not None else 0
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    counted = [F.min("doc_id").alias("first_id"), F.count("*").alias("copies")]
    seen = staged(rows.where(earlier).groupBy("digest").agg(*counted), "seen-texts")
    new = staged(rows.where(~earlier).groupBy("digest").agg(*counted), "new-texts")
    shards = max(seen.count(), new.count()) // SHARD_ROWS + 1
    matched = look_up(staged(build_index(seen, shards), "text-index"), new, shards)
    classes = (seen.union(matched.select("digest", F.when(F.col("known"), F.col("winner")).otherwise(F.col("first_id")),
                                         "copies"))
               .groupBy("digest").agg(F.min("first_id").alias("keep_id"), F.sum("copies").alias("group_size")))
    return rows.join(classes, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without the repeats of a text. Of rows that repeat both doc_id and text one stays."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest")).distinct()
    d = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_digest().alias("digest"))
    return (d.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi")
            .dropDuplicates(["id", "digest"]).select("doc.*"))
