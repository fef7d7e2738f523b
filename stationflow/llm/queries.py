"""Queries over the corpus tables of a folder: documents, embeddings, pages, benchmark and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import fill_in_middle, language, main_text, mixing, nearest, prefix_tokens, repeats, sharding, token_files
from stationflow.llm.decontaminate import contaminated
from stationflow.llm.near_duplicates import near_duplicate_classes
from stationflow.session import fresh_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    network = language.fit(docs, trusted=~F.col("held_out"))
    return language.predict(docs.select("doc_id", "held_out", "text"), network).drop("text")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near-equal size."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return sharding.shard_documents(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and how much of it fits a context of 2,048."""
    return prefix_tokens.token_budgets(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), budget=2048)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into packed token files, and report what the files hold."""
    path = fresh_dir(spark, "token-ids")
    token_files.write_token_table(_table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_table(spark, path)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, in whole steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    # floor() turns NaN into a number, so such vectors are dropped beforehand
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _table(spark, root, "embeddings").filter(finite).select("vec_id", whole.cast("array<double>").alias("vector"))
    return nearest.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.main_texts(pages, main_text.fit(pages)).withColumn("n_chars", F.length("text").cast("long"))


#: The share of tokens that each domain should have.
MIX_TARGETS = {"good": 0.95, "plain": 0.05, "toxic": 0.0}


def quality_domains(labels: DataFrame) -> DataFrame:
    """Toxic documents are one domain; the others are good or plain by their quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return labels.select("doc_id", domain.alias("domain"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should be read for the domains to reach their target weights."""
    return mixing.mix(_table(spark, root, "documents"), quality_domains(_table(spark, root, "labels")), MIX_TARGETS).drop("text_hash")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(_table(spark, root, "documents")).drop("text_hash")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains, copied or paraphrased."""
    return contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark")).drop("text_hash")


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """How every document is arranged for learning to fill gaps, with digests of the output and of the text rebuilt from it."""
    docs = fill_in_middle.fill_in_middle(_table(spark, root, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have too."""
    docs = repeats.without_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return docs.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
