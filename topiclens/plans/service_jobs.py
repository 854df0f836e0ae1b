"""Service data jobs: reading the article store, decoding and ingesting the
request log, and applying blocklist replacement requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclens.operators import blocklists, store
from topiclens.session import read_table, scratch_dir, table_path
from topiclens.sources import messages

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("app_id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("subcontent", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)


def read_articles(spark: SparkSession, path: str, ranges: int = 10, schema: T.StructType = ARTICLE_SCHEMA) -> DataFrame:
    """The article store from Parquet with an explicit schema, read in
    ``ranges`` contiguous article_id ranges (the split never changes rows).

    Each range is a scan of its own with the range as a pushed-down filter, so
    files and row groups outside it are skipped and no text is shuffled. A store
    written by :func:`write_article_ranges` has files of one range each and is
    read in a single scan."""
    stored = spark.read.schema(schema).parquet(path)
    if any("/id_range=" in name for name, _, _ in store.file_state(spark, path)):
        return stored.select(schema.names)
    low, high = stored.agg(F.min("article_id"), F.max("article_id")).first()
    if low is None:
        return stored
    key = F.col("article_id")
    starts = sorted({low + (high - low + 1) * i // ranges for i in range(1, ranges)} - {low})
    first = stored.where((key < starts[0]) | key.isNull()) if starts else stored
    others = [stored.where((key >= a) & (key < b) if b is not None else key >= a) for a, b in zip(starts, [*starts[1:], None])]
    return reduce(DataFrame.unionAll, others, first)


def write_article_ranges(articles: DataFrame, path: str, ranges: int = 10) -> None:
    """Write ``articles`` to the new folder ``path`` by article_id: ``ranges``
    folders of equal id width, each with files sorted by id. Articles without
    an id get a folder of their own."""
    low, high = articles.agg(F.min("article_id"), F.max("article_id")).first()
    low, high = low or 0, high or 0
    number = F.expr(f"(CAST(article_id AS DECIMAL(20, 0)) - ({low})) * {ranges} DIV {high - low + 1}").cast("int")
    # Balanced by rows, so a crowded range is written by several tasks.
    dealt = articles.withColumn("id_range", number).repartitionByRange("article_id").sortWithinPartitions("id_range", "article_id")
    dealt.write.partitionBy("id_range").parquet(path)


def read_articles_jdbc(
    spark: SparkSession, url: str, table: str, ranges: int = 10, properties: dict | None = None
) -> DataFrame:
    """The article store from a database table, read in ``ranges`` parallel
    article_id ranges between the table's smallest and largest id."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(article_id) AS lo, MAX(article_id) AS hi FROM {table}) b", properties=props
    ).first()
    lo, hi = (int(bounds[0]), int(bounds[1])) if bounds and bounds[0] is not None else (0, 0)
    return spark.read.jdbc(
        url, table, column="article_id", lowerBound=lo, upperBound=hi + 1, numPartitions=ranges, properties=props
    )


def read_article_store(spark: SparkSession, base: str, ranges: int = 10) -> DataFrame:
    """Every stored article once, all seven columns unchanged."""
    return read_articles(spark, table_path(base, "articles"), ranges)


def lay_out_article_store(spark: SparkSession, base: str, ranges: int = 10, out_dir: str | None = None) -> DataFrame:
    """Rewrite the article store by article_id, so that later reads in id ranges
    touch every file once. Returns ``id_range, n_articles, first_id, last_id``
    of the store as written."""
    out = out_dir or scratch_dir(spark, "article-ranges")
    write_article_ranges(read_table(spark, base, "articles"), out, ranges)
    written = spark.read.parquet(out).groupBy(F.col("id_range").cast("int").alias("id_range"))
    return written.agg(
        F.count(F.lit(1)).alias("n_articles"), F.min("article_id").alias("first_id"), F.max("article_id").alias("last_id")
    )


def decode_article_messages(spark: SparkSession, base: str) -> DataFrame:
    """Typed article messages of the request log, one per accepted msg_id."""
    return messages.decode_article_messages(read_table(spark, base, "article_messages"))


def ingest_log(spark: SparkSession, base: str, store_dir: str | None = None):
    """Ingest the whole request log as one new batch into a store whose base is
    the article table; returns (appended, rejects)."""
    store_dir = store_dir or scratch_dir(spark, "article-store")
    arts = read_table(spark, base, "articles").select("article_id")
    return store.ingest_batch(spark, arts, store_dir, read_table(spark, base, "article_messages"))


def ingest_article_messages(spark: SparkSession, base: str) -> DataFrame:
    """Articles appended to the store from the request log (first write wins)."""
    appended, _ = ingest_log(spark, base)
    return appended.select(*store.APPENDED_COLUMNS)


def article_message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every request of the log not added to the store, with its reason."""
    _, rejects = ingest_log(spark, base)
    return rejects


def _blocklist_inputs(spark: SparkSession, base: str):
    return read_table(spark, base, "blocked_terms"), read_table(spark, base, "blocklist_updates")


def apply_blocklist_updates(spark: SparkSession, base: str, out_dir: str | None = None):
    """Apply every update: write the new blocklist snapshot whole, beside any
    earlier one, then the receipts; returns (snapshot, receipts) as written."""
    out = out_dir or scratch_dir(spark, "blocklists")
    terms, updates = _blocklist_inputs(spark, base)
    batch = max(store.complete_batches(spark, f"{out}/snapshots"), default=-1) + 1
    store.write_part(blocklists.replace_blocklists(terms, updates), f"{out}/snapshots", batch)
    store.write_part(blocklists.update_receipts(terms, updates), f"{out}/receipts", batch)
    return tuple(spark.read.parquet(f"{out}/{kind}/batch={batch}") for kind in ("snapshots", "receipts"))


def replace_blocklists(spark: SparkSession, base: str) -> DataFrame:
    """The blocklist after all replacement requests: ``app_id, term``."""
    return apply_blocklist_updates(spark, base)[0]


def blocklist_update_receipts(spark: SparkSession, base: str) -> DataFrame:
    """One receipt per update: applied or not, and the list size after it."""
    return apply_blocklist_updates(spark, base)[1]
