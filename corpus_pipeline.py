"""Prepare a text corpus for training: drop toxic texts, near duplicates and
benchmark leaks, mix the sources and cut the result into shards.

Each stage takes what the one before it kept and returns rows with the same
columns; the last one adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm.decontaminate import without_benchmark
from topiclens.llm.jobs import held_out
from topiclens.llm.mixing import mix_sources
from topiclens.llm.ngram_join import first_of_each_class
from topiclens.llm.sharding import shard_documents
from topiclens.llm.tables import stored
from topiclens.llm.toxicity import toxicity, train_field
from topiclens.session import read_table, spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below one half."""
    field = train_field(docs, read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    return spread(docs).where(toxicity(F.col("text"), field)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return first_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a benchmark passage."""
    return without_benchmark(spread(docs), read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    mixed = mix_sources(docs).where("mix.copies > 0")
    return mixed.withColumn("mix", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int")))).drop("mix")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every document with one of eight shards of nearly equal bytes."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. What each one keeps is
    written to the shared folder and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
