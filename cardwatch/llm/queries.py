"""The corpus operators applied to whole tables, as functions of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.archives import read_packages, write_packages
from cardwatch.llm.boilerplate import without_boilerplate
from cardwatch.llm.contamination import contamination
from cardwatch.llm.languages import languages_of
from cardwatch.llm.licenses import license_texts
from cardwatch.llm.mixing import mix_copies
from cardwatch.llm.near_duplicates import near_duplicate_groups
from cardwatch.llm.quality import quality_scores
from cardwatch.llm.resampling import importance_sample
from cardwatch.llm.sharding import shard_of, sharded
from cardwatch.llm.token_counts import token_counts
from cardwatch.llm.vector_search import top_k
from cardwatch.sources.tables import read_table

#: Relative weights that sources get in turn, in order of their names.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
SHARDS = 24
CONTEXT_TOKENS = 512


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard of 24 and slot in it, and its shard if there were 25."""
    docs = read_table(spark, tables, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    rows = docs.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    grown = shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1))
    placed = sharded(rows.withColumn("grown_shard", grown), "doc_id", [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """The share of benchmark passages in every document, with a digest of the items found, and items nearly found."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "near_item_ids")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Copies of every document in a mix of 150% of the corpus, with sources weighed 3, 1, 2 in turn."""
    return mix_copies(read_table(spark, tables, "documents"), SOURCE_WEIGHTS)


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document; a quarter of the labels, by hash of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = quality_scores(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Exact token counts of every document, whether it exceeds a context of 512 tokens, and how many characters fit."""
    counts = token_counts(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), budget=CONTEXT_TOKENS)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "n_fitting")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to packaged web archives and read back, one row per record."""
    return read_packages(write_packages(read_table(spark, tables, "pages")), payloads=False)


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that five sources or more share."""
    return without_boilerplate(read_table(spark, tables, "documents"), F.col("source"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence text and notice in the documents, with its place."""
    return license_texts(read_table(spark, tables, "documents"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn to use words as the benchmark does."""
    docs, target = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    return importance_sample(docs, target, "item_id", longest=1, seed="2024")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a third of the known ones, by hash of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = languages_of(read_table(spark, tables, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")
