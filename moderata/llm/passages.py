"""Passages that repeat across documents, found by MinHash over content-defined paragraphs.

A passage is often copied into the middle of other text, where line breaks do not mark it off. So texts
are cut where their own words say so: before the word pair whose hash is the smallest within ``REACH``
words to either side. A copy is then cut at the same places wherever it stands. The paragraphs have 7
words or more, 13 on average, so a passage of 50 words holds whole ones. From these it is followed word
by word to its ends.

Paragraphs are sets of word shingles. One MinHash value is a band: five-word shingles are seldom shared
by chance, so bands of one value already tell texts apart and find nearly every pair at the wanted
similarity. Equal paragraphs are copies in any case. Different ones that share a band are joined by their
rarest shingles and linked if their exact Jaccard similarity is high enough, so a common phrase does not
bring all its paragraphs together; components of links are the groups of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moderata.llm.shared import connected_components, local_roots, staged

REACH = 6
_LONGEST = np.uint64(2 ** 64 - 1)
_AT_ONCE = 200  # documents that are cut at a time
_COLUMNS = 8192  # shingles that are counted at a time

#: Contents with a common shingle that are compared at a time. Larger groups are cut into blocks of about this size,
#: and every two blocks are compared.
BLOCK = 512
SLICE = 20_000  # rows of small groups that share a task's batch
COMMON = 100_000  # shingles whose numbers every task knows


# A random number for every byte at every place in a word; white space has none. Their sum is the word's hash.
_BYTES = np.random.default_rng(42).integers(0, 2 ** 64, (32, 256), np.uint64)
_BYTES[:, list(b" \t\n\v\f\r")] = 0


def _mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 2 ** 64 - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the lower-cased texts, one after the other, and the text of each."""
    data = [t.lower().encode("utf-8", "replace") + b" " for t in texts]
    b = np.frombuffer(b" " + b"".join(data), np.uint8)
    letter = _BYTES[0][b] != 0
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    place = np.arange(starts[0], len(b)) - np.repeat(starts, np.diff(starts, append=len(b)))
    hashes = np.add.reduceat(_BYTES[place & 31, b[starts[0]:]], starts - starts[0])
    ends = np.cumsum([len(d) for d in data])
    return hashes, np.searchsorted(ends, starts - 1, "right")


def _cuts(h: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where paragraphs start, for the word hashes of texts, the text of each word and whether it is the first there."""
    # Texts lie apart by REACH places, so that no text's words decide where another is cut.
    at = np.arange(len(h)) + (text + 1) * REACH
    pair = np.full(at[-1] + REACH + 1, _LONGEST)
    pair[at[1:]] = np.where(first[1:], _LONGEST, _mix(h[1:] + _mix(h[:-1], 1), 2))
    low = pair[REACH:-REACH] < _LONGEST
    for d in range(1, REACH + 1):
        low &= (pair[REACH:-REACH] < pair[REACH - d:-REACH - d]) & (pair[REACH:-REACH] <= pair[REACH + d:len(pair) - REACH + d])
    return np.flatnonzero(low[at - REACH] | first)


def paragraphs(texts: list[str], words: int, bands: int) -> dict[str, np.ndarray] | None:
    """Text number, start, length, content hash and band values of every paragraph with at least ``words``
    words; also all shingles and where each paragraph's begin and end. Case and white space do not count."""
    h, text = word_hashes(texts)
    n = len(h)
    if n < words:
        return None
    first = np.concatenate([[True], text[1:] != text[:-1]])
    starts = _cuts(h, text, first)
    sizes = np.diff(starts, append=n)
    shingles = np.zeros(n, np.uint64)
    for k in range(words):
        shingles[:n - words + 1] = _mix(shingles[:n - words + 1] + h[k:n - words + 1 + k], k + 3)
    inside = np.arange(n) + words <= np.repeat(starts + sizes, sizes)
    long = sizes >= words
    text_starts = np.flatnonzero(first)
    begin = text_starts[np.searchsorted(text_starts, starts[long], "right") - 1]
    return {
        "text": text[starts[long]], "start": starts[long] - begin, "n": sizes[long],
        "content": np.add.reduceat(np.where(inside, _mix(shingles, 20), np.uint64(0)), starts)[long],
        "bands": np.stack([np.minimum.reduceat(np.where(inside, _mix(shingles, 30 + b), _LONGEST), starts)[long]
                           for b in range(bands)], 1),
        "shingles": shingles[inside], "ends": np.concatenate([[0], np.cumsum(sizes[long] - words + 1)])}


def _paragraph_rows(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """``doc_id``, ``start``, ``n``, ``content`` and the band values ``b0``, ``b1``... of all paragraphs."""
    names = [f"b{k}" for k in range(bands)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(k, _AT_ONCE) for k in range(0, batch.num_rows, _AT_ONCE)):
                p = paragraphs(some.column(1).to_pylist(), words, bands)
                if p is None:
                    continue
                yield pa.RecordBatch.from_arrays([
                    some.column(0).take(pa.array(p["text"])), pa.array(p["start"].astype(np.int32)), pa.array(p["n"].astype(np.int32)),
                    pa.array(p["content"].view(np.int64)), *(pa.array(b.view(np.int64)) for b in np.ascontiguousarray(p["bands"].T))],
                    ["doc_id", "start", "n", "content", *names])
    return docs.mapInArrow(cut, "doc_id long, start int, n int, content long, " + ", ".join(f"{b} long" for b in names))


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``content`` and its distinct ``shingles``, for rows of ``content`` and a ``doc_id`` that holds it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(k, _AT_ONCE) for k in range(0, batch.num_rows, _AT_ONCE)):
                p = paragraphs(some.column(0).to_pylist(), words, 1)
                if p is None:
                    continue
                asked, content, out = [set(c) for c in some.column(1).to_pylist()], p["content"].view(np.int64).tolist(), {}
                for k, (text, c) in enumerate(zip(p["text"].tolist(), content)):
                    if c in asked[text]:
                        out[c] = np.unique(p["shingles"][p["ends"][k]:p["ends"][k + 1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(list(out), pa.int64()), pa.array(list(out.values()), pa.list_(pa.int64()))],
                                                 ["content", "shingles"])
    by_doc = wanted.groupBy("doc_id").agg(F.collect_set("content").alias("contents"))
    # Texts that share a doc_id may both hold the paragraph.
    return docs.join(by_doc, "doc_id").select("text", "contents").mapInArrow(cut, "content long, shingles array<long>").dropDuplicates(["content"])


def alike(sets: list[np.ndarray], min_jaccard: float) -> np.ndarray:
    """Which of the sets have at least this Jaccard similarity, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    _, which = np.unique(np.concatenate(sets), return_inverse=True)
    row, order = np.repeat(np.arange(len(sets)), sizes), np.argsort(which, kind="stable")
    row, which, common = row[order], which[order], np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, which[-1] + 1, _COLUMNS):
        lo, hi = np.searchsorted(which, [first, first + _COLUMNS])
        has = np.zeros((len(sets), min(_COLUMNS, which[-1] + 1 - first)), np.float32)
        has[row[lo:hi], which[lo:hi] - first] = 1
        common += has @ has.T
    return common / (sizes[:, None] + sizes - common) >= min_jaccard


def _rare_shingles(sets: DataFrame, min_jaccard: float) -> DataFrame:
    """``content`` and, as ``value``, the rarest shingles of its set: so many that two sets with at least this
    Jaccard similarity have one of them in common.

    Similar sets share all but a few of their shingles, whatever the order, so the first few of each must meet. Rare ones
    come first, as a common phrase would bring many different paragraphs together. Only the ``COMMON`` most frequent shingles
    are told apart by their number; this changes how much is compared, not what is found. Sets too small to resemble another one have their own hash instead.
    """
    often = (sets.select(F.explode("shingles").alias("value")).groupBy("value").agg(F.count("*").alias("often"))
             .where("often > 2").orderBy(F.desc("often"), "value").limit(COMMON).toPandas().sort_values("value"))
    common = sets.sparkSession.sparkContext.broadcast((np.append(often["value"].to_numpy(np.int64), 0), np.append(often["often"].to_numpy(np.int64), 0)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = common.value
        for batch in batches:
            sizes, each = batch.column(1).value_lengths().to_numpy(), batch.column(1).flatten().to_numpy()
            if not len(each):
                continue
            row, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            at = np.searchsorted(values[:-1], each)
            order = np.lexsort((each, np.where(values[at] == each, counts[at], 0), row))
            # What is just below a whole number is one that was rounded.
            first = sizes - np.ceil(sizes * min_jaccard - 1e-9).astype(np.int64) + 1
            alone = sizes / (sizes + 1) < min_jaccard
            taken = order[(np.arange(len(each)) - starts[row] < first[row]) & ~alone[row]]
            own = np.add.reduceat(_mix(each.view(np.uint64), 50), starts).view(np.int64)[alone]
            rows = np.concatenate([row[taken], np.flatnonzero(alone)])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(np.concatenate([each[taken], own]))], ["content", "value"])
    return sets.select("content", "shingles").mapInArrow(pick, "content long, value long")


def _near_links(docs: DataFrame, rows: DataFrame, words: int, min_jaccard: float, bands: int) -> DataFrame:
    """Links ``a``, ``b`` between different contents that are alike. Of the contents that share a band with another one,
    all that have a rare shingle in common are compared; such a group returns one link per member that keeps its
    components together."""
    contents = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id"), *(F.min(f"b{k}").alias(f"b{k}") for k in range(bands)))
    placed = contents.select("content", "doc_id", F.explode(F.array(*(f"b{k}" for k in range(bands)))).alias("value"))
    shared = placed.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    # Staged, so that its shuffles can go before texts are shuffled.
    wanted = staged(placed.join(shared, "value").select("doc_id", "content").distinct(), "wanted")
    sets = staged(_shingle_sets(docs, wanted, words), "shingles")
    rare = staged(_rare_shingles(sets, min_jaccard), "rare_shingles")
    members = staged(rare.join(rare.groupBy("value").agg(F.count("*").alias("members")).where("members > 1"), "value"), "colliding")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    part = ["value", "low", "high"]
    # The members of a large group are copied once per block.
    slices = (members.agg(F.sum(blocks)).first()[0] or 0) // SLICE + 1
    dealt = (members.withColumn("own", F.pmod(F.xxhash64("content"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("content", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .join(sets, "content").withColumn("slice", F.pmod(F.xxhash64(*part), F.lit(slices))))

    def compare(some: pd.DataFrame) -> pd.DataFrame:
        some = some.sort_values([*part, "content"], ignore_index=True)
        at, content, shingles = some[part].to_numpy(), some["content"].to_numpy(), some["shingles"].to_numpy()
        edges, out = [0, *(np.flatnonzero((at[1:] != at[:-1]).any(1)) + 1), len(some)], [np.empty((0, 2), np.int64)]
        for lo, hi in zip(edges, edges[1:]):
            if hi - lo > 1:
                roots = local_roots(alike(list(shingles[lo:hi]), min_jaccard))
                linked = np.flatnonzero(roots != np.arange(hi - lo))
                out.append(np.stack([content[lo + linked], content[lo + roots[linked]]], 1))
        return pd.DataFrame(np.concatenate(out), columns=["a", "b"])
    return dealt.groupBy("slice").applyInPandas(compare, "a long, b long")


def _surroundings(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The words on either ``side`` of the found paragraphs, nearest first, as far as ``before`` and ``after``
    allow. They reach over the next paragraph and the words that decide where it ends: if two texts agreed
    on all of them, that paragraph would be a copy as well."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(k, _AT_ONCE) for k in range(0, batch.num_rows, _AT_ONCE)):
                h, text = word_hashes(some.column(1).to_pylist())
                if not len(h):
                    continue
                first = np.concatenate([[True], text[1:] != text[:-1]])
                cuts = np.append(_cuts(h, text, first), len(h))
                edges, h, out = np.searchsorted(text, np.arange(some.num_rows + 1)), h.view(np.int64), []
                for k, (doc, places) in enumerate(zip(some.column(0).to_pylist(), some.column(2).to_pylist())):
                    for p in places:
                        start, end = edges[k] + p["start"], edges[k] + p["start"] + p["n"]
                        if end > edges[k + 1]:  # of another text with this doc_id
                            continue
                        low = cuts[max(np.searchsorted(cuts, start) - 1, 0)] - REACH - 1
                        high = cuts[min(np.searchsorted(cuts, end, "right"), len(cuts) - 1)] + REACH + 1
                        before = h[max(edges[k], low, start - p["before"]):start][::-1]
                        after = h[end:min(edges[k + 1], high, end + p["after"])]
                        out += [(doc, p["start"], p["root"], p["kept"], side, w[0], w) for side, w in enumerate((before, after)) if len(w)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    names = ["doc_id", "start", "root", "kept", "side", "next", "words"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
    places = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "root", "kept", "before", "after")).alias("places"))
    return docs.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(
        cut, "doc_id long, start int, root long, kept boolean, side int, next long, words array<long>")


def _extended(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Found paragraphs with ``start`` and ``end`` moved outwards, word by word, as long as a copy and the
    one that stays agree. Neither moves into another found paragraph."""
    by_doc = Window.partitionBy("doc_id").orderBy("start")
    gap_before = F.greatest(F.col("start") - F.coalesce(F.lag(F.col("start") + F.col("n")).over(by_doc), F.lit(0)), F.lit(0))
    gap_after = F.greatest(F.coalesce(F.lead("start").over(by_doc), F.lit(2 ** 31 - 1)) - F.col("start") - F.col("n"), F.lit(0))
    found = staged(found.select("*", gap_before.alias("gap_before"), gap_after.alias("gap_after"),
                                (F.col("kept") & F.coalesce(F.lag("kept").over(by_doc), F.lit(False))).alias("stays_before"),
                                (F.col("kept") & F.coalesce(F.lead("kept").over(by_doc), F.lit(False))).alias("stays_after")), "found")
    # A copy may begin or end in the midst of a passage that stays.
    free = [F.when(F.col(f"stays_{side}"), F.lit(2 ** 31 - 1)).otherwise(F.col(f"gap_{side}")).alias(side) for side in ("before", "after")]
    around = staged(_surroundings(docs, found.select("*", *free).where("before > 0 or after > 0")), "surroundings")
    copy, stays = (around.where(F.col("kept") == kept).select("root", "side", "next", F.struct("doc_id", "start").alias(name), F.col("words").alias(f"{name}_words"))
                   for kept, name in ((False, "copy"), (True, "stays")))
    differs = F.array_position(F.zip_with("copy_words", "stays_words", lambda a, b: a.eqNullSafe(b)), False)
    more = (copy.join(stays, ["root", "side", "next"])
            .select("side", F.when(differs > 0, differs - 1).otherwise(F.size("copy_words")).cast("int").alias("more"),
                    F.explode(F.array("copy", "stays")).alias("place"))
            .groupBy("place.doc_id", "place.start").agg(F.max(F.when(F.col("side") == 0, F.col("more"))).alias("more_before"),
                                                        F.max(F.when(F.col("side") == 1, F.col("more"))).alias("more_after")))
    moved = [F.least(F.coalesce(f"more_{side}", F.lit(0)), f"gap_{side}") for side in ("before", "after")]
    wide = found.join(more, ["doc_id", "start"], "left").select(
        "doc_id", "first_doc_id", "kept", (F.col("start") - moved[0]).alias("start"), (F.col("start") + F.col("n") + moved[1]).alias("end"))
    # What stays is not cut by a neighbour that goes.
    last, following = (F.when(~F.col("kept") & f("kept").over(by_doc), f(c).over(by_doc)) for f, c in ((F.lag, "end"), (F.lead, "start")))
    return wide.select("doc_id", "first_doc_id", "kept", F.greatest("start", last).alias("start"), F.least("end", following).alias("end"))


def repeated_passages(docs: DataFrame, words: int = 5, min_jaccard: float = 0.8, bands: int = 3, min_words: int = 16,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage that another document has too: ``doc_id``, ``start_word``, ``n_words``,
    ``first_doc_id`` (the smallest doc_id with a copy) and ``kept``, true where the passage stays and
    false where it may be removed.

    A passage is a run of repeated paragraphs and the words around it that the copies share, if these are
    at least ``min_words`` words together. Equal paragraphs are always
    linked; three bands find a pair at similarity 0.8 with probability 0.99. Null and empty texts have no
    passage. Rows without a doc_id cannot be named and are left out. Repeats within one document do not count.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).dropna()
    rows = staged(_paragraph_rows(docs, words, bands), "paragraphs")
    near = connected_components(_near_links(docs, rows, words, min_jaccard, bands), "a", "b")
    # Equal paragraphs are one node; a content that is like no other is its own root.
    contents = (rows.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .join(near.withColumnRenamed("node", "content"), "content", "left")
                .where("root is not null or first < last").withColumn("root", F.coalesce("root", "content")))
    contents = staged(contents, "contents")
    across = contents.groupBy("root").agg(F.min("first").alias("first_doc_id"), F.max("last").alias("last_doc_id")).where(
        "first_doc_id < last_doc_id").drop("last_doc_id")
    found = (rows.select("doc_id", "start", "n", "content").join(contents.select("content", "root").join(across, "root"), "content")
             .withColumn("kept", F.col("doc_id") == F.col("first_doc_id")))
    # Runs of paragraphs that follow each other and share their fate; a window holds one document.
    by_doc = Window.partitionBy("doc_id").orderBy("start")
    follows = (F.lag("end").over(by_doc) >= F.col("start")) & (F.lag("kept").over(by_doc) == F.col("kept"))
    return (_extended(docs, found).withColumn("begins", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("begins").over(by_doc))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start_word"), (F.max("end") - F.min("start")).alias("n_words"),
                                          F.min("first_doc_id").alias("first_doc_id"), F.first("kept").alias("kept"))
            .where(F.col("n_words") >= min_words).drop("run"))
