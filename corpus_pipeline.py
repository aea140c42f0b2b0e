"""From raw documents to sharded training data, stage by stage.

Each stage takes (spark, docs, tables folder) and returns the documents it
keeps, with the columns of ``documents``; the last adds each row's shard and
slot. The folder also holds ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.contamination import contamination
from cardwatch.llm.mixing import mixed
from cardwatch.llm.near_duplicates import keep_one_of_each_group
from cardwatch.llm.quality import accepted
from cardwatch.llm.queries import SHARDS, SOURCE_WEIGHTS
from cardwatch.llm.sharding import sharded
from cardwatch.llm.tables import stored
from cardwatch.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    return accepted(docs, read_table(spark, sf_dir, "labels"), F.lit(True))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that contain ten words in a row, or a whole shorter item, of the benchmark."""
    found = contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated").select(F.col("doc_id").alias("__id"))
    return docs.join(found.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("__id")), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights."""
    return mixed(docs, SOURCE_WEIGHTS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's shard and its slot in it."""
    return sharded(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("drop_low_quality", drop_low_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mix_sources", mix_sources),
    ("assign_shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each stage's result is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
