"""Decoding and ingestion of request-log messages built by the tests.

All payloads here are made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json

from pyspark.sql import functions as F

from topiclens.operators import store
from topiclens.plans import service_jobs


def b64(obj) -> str:
    raw = obj if isinstance(obj, bytes) else (obj if isinstance(obj, str) else json.dumps(obj)).encode("utf-8")
    return base64.b64encode(raw).decode("ascii")


def log(spark, payloads):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(i, t0, t0 + dt.timedelta(seconds=i), "upload", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_id long, sent_at timestamp, received_at timestamp, route string, payload string")


def test_first_write_wins_and_reruns_append_nothing(spark, tmp_path):
    payloads = [
        b64({"articleid": 1, "appid": 1, "title": "old"}),
        b64({"articleid": 2, "appid": 1}),
        b64({"articleid": 2, "appid": 1, "title": "later"}),
        b64({"articleid": 3, "appid": 9}),
    ]
    msgs = log(spark, payloads).unionByName(log(spark, payloads[:1]))
    base = spark.createDataFrame([(1,)], "article_id long")
    appended, rejects = store.ingest_batch(spark, base, str(tmp_path), msgs, 0)
    assert sorted((r.article_id, r.msg_id, r.title) for r in appended.collect()) == [(2, 1, ""), (3, 3, "")]
    assert sorted((r.msg_id, r.reason) for r in rejects.collect()) == [(0, "known_id"), (2, "repeated_id")]
    again, _ = store.ingest_batch(spark, base, str(tmp_path), msgs, 1)
    assert again.count() == 0
    replay, _ = store.ingest_batch(spark, base, str(tmp_path), msgs, 0)
    assert replay.count() == 2


def test_article_store_is_read_in_disjoint_id_ranges(spark, tables):
    df = service_jobs.read_article_store(spark, tables, ranges=4)
    spans = (
        df.groupBy(F.spark_partition_id().alias("p"))
        .agg(F.min("article_id").alias("lo"), F.max("article_id").alias("hi"), F.count(F.lit(1)).alias("n"))
        .orderBy("lo")
        .collect()
    )
    assert 1 < len(spans) <= 4
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
    assert sum(s.n for s in spans) == spark.read.parquet(f"{tables}/articles.parquet").count()


def test_a_store_laid_out_by_id_is_read_once(spark, odd_tables, tmp_path):
    articles = spark.read.schema(service_jobs.ARTICLE_SCHEMA).parquet(f"{odd_tables}/articles.parquet")
    no_id = articles.limit(2).withColumn("article_id", F.lit(None).cast("long"))
    articles = articles.unionByName(no_id)
    out = str(tmp_path / "ranges")
    service_jobs.write_article_ranges(articles, out, 4)
    read = service_jobs.read_articles(spark, out)
    assert read.schema == articles.schema
    assert sorted(map(repr, read.collect())) == sorted(map(repr, articles.collect()))
    assert read._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    spans = spark.read.parquet(out).where("article_id is not null").groupBy("id_range").agg(F.min("article_id"), F.max("article_id"))
    spans = [tuple(r)[1:] for r in spans.orderBy("id_range").collect()]
    assert 1 < len(spans) <= 4 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
