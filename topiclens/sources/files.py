"""Plain text corpus files and database tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import split_tokens


def read_text_corpus(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One document per line of several text files: ``line`` and the
    space-separated ``tokens`` of a segmented corpus."""
    return spark.read.text(paths).select(F.col("value").alias("line"), split_tokens(F.col("value")).alias("tokens"))


def write_table_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None,
                     batch_size: int = 1000) -> None:
    """Write a result table to a database in batched inserts, one
    transaction per partition; ``mode`` decides replace or append."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode(mode).jdbc(url, table, properties=props)
