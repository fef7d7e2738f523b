"""From raw documents to balanced training shards.

Each stage takes ``(spark, docs, root)`` and works on all documents that the one
before it kept; ``root`` is the folder of the tables that stages look things up
in.  :func:`run` writes every stage's result to shared storage before the next
one begins, so a stage that fails can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import language, mixing, sharding
from stationflow.llm.decontaminate import contaminated
from stationflow.llm.near_duplicates import without_near_duplicates
from stationflow.llm.queries import MIX_TARGETS, quality_domains
from stationflow.llm.tables import stored

#: Below this, no language is likelier than a guess among the known ones.
LEAST_LANGUAGE_SCORE = 0.3
SHARDS = 40


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those in no known language."""
    network = language.fit(docs)
    if network is None:
        return docs  # nothing to learn a language from
    # the documents may have columns of their own with the names of the prediction's
    judged = language.predict(docs.select("text", F.struct("*").alias("row")), network)
    return judged.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return without_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    # by text, as ids can be null or repeated
    leaks = stored(leaks.select(F.col("text_hash").alias("_text")).distinct(), "leaks")
    return docs.withColumn("_text", F.xxhash64("text")).join(leaks, "_text", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of unwanted domains; ``reads`` says how often training reads each other one."""
    labels = quality_domains(spark.read.parquet(f"{root}/labels.parquet"))
    rates = mixing.mix(docs, labels, MIX_TARGETS)
    # equal texts have equal rates
    rates = rates.groupBy(F.col("text_hash").alias("_text")).agg(F.max("rate").alias("_rate"))
    docs = docs.drop("reads").withColumn("_text", F.xxhash64("text"))
    luck = F.pmod(F.xxhash64("doc_id", "_text", F.lit("keep")), F.lit(1_000_000)) / 1e6
    reads = F.floor(F.col("_rate") + luck + 1e-9).cast("int")
    return docs.join(rates, "_text").withColumn("reads", reads).filter("reads > 0").drop("_text", "_rate")


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Spread the documents over shards of near-equal size."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing to target weights", mix_to_targets),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
