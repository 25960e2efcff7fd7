"""Jobs ``job(spark, tables_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderata.llm import byte_bpe, exact, html_text, language, mixing, passages, quality, simhash, token_counts, vectors, warc, whitening
from moderata.sources.tables import read_table


def _tokenizer(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names; a few hundred kB, sent with the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def near_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups documents whose 3-word SimHash fingerprints differ in two bits or fewer."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def mix_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of one and a half times the corpus takes from each document."""
    return mixing.sample_copies(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, white space aside, and which one stays."""
    return exact.exact_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Links embeddings at cosine 0.95 or more and keeps one of each component."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"), min_cosine=0.95)


def count_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document for a 32k-piece model, and which exceed a context of 4096."""
    n = token_counts.token_count("text", _tokenizer("piece_bpe_32k.model"))
    return (read_table(spark, root, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 4096))


def encode_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document to byte-level BPE ids, decodes them, and gives digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", byte_bpe.round_trip("text", ranks).alias("t")).select("doc_id", "t.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicts the language of every document with a model learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents")
    model = language.learn(docs.where(~language.held_out()))
    return docs.select("doc_id", language.held_out().alias("held_out"), language.language("text", model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page as WARC, equal pages once, and reads the archives back."""
    archives, folder = warc.archive_pages(read_table(spark, root, "pages"))
    return warc.read_archives(archives, folder)


def extract_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, by a block labeller trained on pages composed of the table's words."""
    pages = read_table(spark, root, "pages")
    return pages.select("page_id", "url", html_text.main_text("html", html_text.train(pages)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Passages that several documents share, and which copy stays."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def whiten_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the eight main components of all, each with variance one."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def judge_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep: those with 20 words or more, few repeated passages, and votes that speak for them."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality.judged(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("good") >= 0.5)).alias("kept"), "good", "votes")
