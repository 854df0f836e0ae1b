"""Streams equal their batch jobs across micro-batches, stops, restarts and
replayed batches. The tests split the stored logs into several files."""

from __future__ import annotations

import os
from topiclens.operators import store
from topiclens.session import read_table


def split_log(spark, df, order, folder, parts):
    """Write ``df`` in ``order`` as ``parts`` files named so that the
    stream picks them up in that order."""
    rows = df.orderBy(*order).collect()
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-len(rows) // parts))
    for i in range(0, len(rows), size):
        tmp = f"{folder}-tmp/{i:06d}"
        spark.createDataFrame(rows[i : i + size], df.schema).coalesce(1).write.parquet(tmp)
        part = next(n for n in os.listdir(tmp) if n.endswith(".parquet"))
        os.rename(f"{tmp}/{part}", f"{folder}/part-{i:06d}.parquet")
    return sorted(os.listdir(folder))


def test_a_second_log_leaves_the_first_ones_articles(spark, tables, tmp_path):
    log = read_table(spark, tables, "article_messages")
    base = read_table(spark, tables, "articles").select("article_id")
    out = str(tmp_path / "store")
    store.ingest_batch(spark, base, out, log.where("msg_id % 2 = 0"))
    first = {r.article_id for r in store.appended_articles(spark, out).collect()}
    store.ingest_batch(spark, base, out, log.where("msg_id % 2 = 1"))
    assert first and first <= {r.article_id for r in store.appended_articles(spark, out).collect()}
