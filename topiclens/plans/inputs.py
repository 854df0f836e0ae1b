"""Typed readers of the service tables inside a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.session import read_table
from topiclens.sources.corpus import load_lexicon, load_stopwords


def articles(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    df = read_table(spark, base, "articles")
    return df.select(*cols) if cols else df


def stopwords(spark: SparkSession, base: str) -> DataFrame:
    return load_stopwords(read_table(spark, base, "stopword_lines"))


def lexicon(spark: SparkSession, base: str) -> DataFrame:
    return load_lexicon(read_table(spark, base, "lexicon"))


def blocked_terms(spark: SparkSession, base: str, per_app: bool = False) -> DataFrame:
    """Non-null blocked terms, exactly as stored; ``(app_id, term)`` pairs
    when ``per_app``, else terms blocked by any app."""
    df = read_table(spark, base, "blocked_terms").where(F.col("term").isNotNull())
    return (df.select("app_id", "term") if per_app else df.select("term")).distinct()


def segmented_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "segmented_lines")


def mixture_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mixture_lines")


def lda_topics(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lda_topics")
