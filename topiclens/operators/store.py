"""The article store and idempotent ingestion of decoded messages.

A store is a read-only base table plus appended parts, one folder per
ingestion batch. A batch counts once its folder is written completely, and
appending overwrites that batch's folder, so a batch can be cut off or
replayed at any point without adding rows twice. Where batches hold messages
with the same article_id, the earliest message wins, whichever came first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.sources.messages import TEXT_FIELDS, decode_fields, distinct_messages

STORE_COLUMNS = ["article_id", "app_id", *TEXT_FIELDS]
APPENDED_COLUMNS = [*STORE_COLUMNS, "msg_id"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def file_state(spark: SparkSession, path: str) -> tuple:
    """Name, length and modification time of a file or of a folder's files."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files))


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the ``batch=<id>`` folders under ``root`` that were written to
    their end, in order."""
    if not path_exists(spark, root):
        return []
    folders = [name for name, _, _ in file_state(spark, root) if "/batch=" in name]
    return sorted(int(f.rpartition("=")[2]) for f in folders if path_exists(spark, f"{f}/_SUCCESS"))


def read_parts(spark: SparkSession, root: str, before_batch: int | None = None, keep_batch: bool = False) -> DataFrame | None:
    """Rows of the complete ``batch=<id>`` folders under ``root`` (those with an
    id below ``before_batch`` when given), or None when there are none."""
    batches = [b for b in complete_batches(spark, root) if before_batch is None or b < before_batch]
    if not batches:
        return None
    df = spark.read.option("basePath", root).parquet(*[f"{root}/batch={b}" for b in batches])
    return df if keep_batch else df.drop("batch")


def write_part(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def first_writes(
    accepted: DataFrame, known_ids: DataFrame, stored: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split accepted messages into appended articles and id rejects.

    A message wins when its article_id is not in ``known_ids`` and no other
    accepted message with that id is earlier by (received_at, msg_id). The
    earliest message per id is found by a grouped min (partial aggregation,
    so a hot id costs one row per partition), then matched back on the
    unique msg_id. Against an article that an earlier batch appended
    (``stored``), a message wins only if it is the earlier one.

    Both tables are looked up for the ids of ``accepted`` only, and files and
    row groups outside their range are not read.
    """
    span = accepted.agg(F.min("article_id").alias("low"), F.max("article_id").alias("high")).first()
    ids = accepted.select("article_id")

    def looked_up(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("article_id").between(F.lit(span.low), F.lit(span.high))).join(ids, "article_id", "left_semi")

    known = looked_up(known_ids.select("article_id")).distinct().withColumn("_known", F.lit(True))
    marked = accepted.join(known, "article_id", "left")
    order = F.struct("received_at", "msg_id")
    if stored is not None:
        earlier = looked_up(stored.select("article_id", "received_at", "msg_id")).groupBy("article_id")
        marked = marked.join(earlier.agg(F.min(order).alias("_earlier")), "article_id", "left")
        first = F.col("_earlier").isNull() | (order < F.col("_earlier"))
    else:
        first = F.lit(True)
    fresh = marked.where(F.col("_known").isNull() & first)
    winners = fresh.groupBy("article_id").agg(F.min(order)["msg_id"].alias("msg_id")).select("msg_id", F.lit(True).alias("_wins"))
    checked = marked.join(winners, "msg_id", "left")
    appended = checked.where(F.col("_wins")).select(
        "article_id", "app_id", *[F.coalesce(c, F.lit("")).alias(c) for c in TEXT_FIELDS], "msg_id", "route", "received_at"
    )
    rejects = checked.where(F.col("_wins").isNull()).select(
        "msg_id",
        "received_at",
        F.when(F.col("_known"), "known_id").otherwise("repeated_id").alias("reason"),
        "article_id",
    )
    return appended, rejects


def ingest_batch(
    spark: SparkSession,
    base_store: DataFrame,
    store_dir: str,
    log: DataFrame,
    batch_id: int | None = None,
    redelivered: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Append the first writes of one batch of the request log to the store.

    ``base_store`` is the existing article table; appended articles and
    rejects of earlier batches are read from ``store_dir``. Messages already
    checked by an earlier batch are skipped, so redelivered rows add nothing,
    and this batch's folders are overwritten, so a replay adds nothing. Without
    a ``batch_id`` the log becomes a new batch after those in the store. With
    ``redelivered`` false the log holds each message once and none of earlier
    batches. Returns this batch's (appended, rejects) as written.
    """
    appended_root, rejects_root = f"{store_dir}/appended", f"{store_dir}/rejects"
    if batch_id is None:  # rejects are written last: with them a batch is complete
        batch_id = max(complete_batches(spark, rejects_root), default=-1) + 1
    prior_app = read_parts(spark, appended_root, batch_id)
    msgs = log
    if redelivered:
        msgs = distinct_messages(log)
        for prior in (prior_app, read_parts(spark, rejects_root, batch_id)):
            if prior is not None:
                msgs = msgs.join(prior.select("msg_id").join(log.select("msg_id"), "msg_id", "left_semi"), "msg_id", "left_anti")
    # Both outputs below come from one decode of the batch.
    decoded = decode_fields(msgs).persist(StorageLevel.MEMORY_AND_DISK)
    bad = decoded.where(F.col("reason").isNotNull()).select(
        "msg_id", "received_at", "reason", F.lit(None).cast("bigint").alias("article_id")
    )
    accepted = decoded.where(F.col("reason").isNull())
    appended, id_rejects = first_writes(accepted, base_store.select("article_id"), prior_app)
    write_part(appended, appended_root, batch_id)
    write_part(bad.unionByName(id_rejects), rejects_root, batch_id)
    decoded.unpersist()
    return (
        spark.read.parquet(f"{appended_root}/batch={batch_id}"),
        spark.read.parquet(f"{rejects_root}/batch={batch_id}"),
    )


def appended_articles(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """Appended articles of all batches, one per article_id: the earliest
    message. ``batch`` tells which batch it came with."""
    parts = read_parts(spark, f"{store_dir}/appended", keep_batch=True)
    if parts is None:
        return None
    first = parts.groupBy("article_id").agg(F.min(F.struct("received_at", "msg_id"))["msg_id"].alias("msg_id"))
    return parts.join(first, ["article_id", "msg_id"])


def message_rejects(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """Rejects of all batches, with the messages that an earlier one of the same
    article_id replaced in a later batch."""
    rejects, appended = read_parts(spark, f"{store_dir}/rejects"), read_parts(spark, f"{store_dir}/appended")
    if rejects is None or appended is None:
        return rejects
    replaced = appended.join(appended_articles(spark, store_dir).select("msg_id"), "msg_id", "left_anti")
    return rejects.unionByName(replaced.select("msg_id", "received_at", F.lit("repeated_id").alias("reason"), "article_id"))
