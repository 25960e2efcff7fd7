"""Prepares a document corpus for language-model training, stage by stage.

``run(spark, tables_dir)`` reads ``documents``, drops texts without a language, exact copies and near
copies, mixes the sources to their target weights, encodes what is left and decodes it again as a check. Each stage's result is
written to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from moderata.llm import byte_bpe, exact, language, mixing, simhash
from moderata.llm.shared import staged, whole_text
from moderata.sources.tables import read_table


def identified(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, which keeps its columns apart from those of the stages, and ``row``, which tells it from all
    others, even copies of it: the file it lies in and its number there. A frame that is not read from files is
    written first."""
    try:
        file = docs.metadataColumn("_metadata")
        return docs.select(F.struct("*").alias("doc"), F.struct(file["file_path"], file["row_index"]).alias("row"))
    except AnalysisException:
        return identified(staged(docs, "rows"))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents that have a language; texts that are null or have no letter go."""
    model = language.learn(docs.where(~language.held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language("text", model).getField("lang") != language.UNDETERMINED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of those with the same text, white space aside."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document, the smallest doc_id's, of each group whose fingerprints are linked. Rows
    without a doc_id come last."""
    rows = identified(docs)
    keyed = rows.select(F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row").alias("doc_id"), "doc.text")
    gone = simhash.near_duplicates(keyed, words=3, max_bits=2).where("doc_id != component_id")
    return rows.join(gone.select("doc_id.row"), "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks; copies are repeated rows. Which documents
    are taken depends on their doc_id, not on the files they lie in."""
    rows = identified(docs)
    copies = mixing.sample_copies(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), doc_id="row", order="doc_id")
    taken = copies.where("copies > 0").select(F.col("doc_id").alias("row"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("copies"))
    return rows.join(taken, "row").select("doc", F.explode("copies")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the bytes of its text; the texts are not kept."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = docs.select("doc_id", "source", "lang", "text", byte_bpe.round_trip("text", ranks).alias("t"))
    return ids.select("doc_id", "source", "lang", F.size("t.ids").cast("long").alias("n_tokens"), "t.ids",
                      (F.col("t.bytes") == whole_text().cast("binary")).alias("decodes"))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
