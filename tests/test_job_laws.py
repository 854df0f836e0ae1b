"""Laws of the jobs whose output has no exact SQL statement: sinks read back
exactly, model outputs obey their invariants."""

from __future__ import annotations

import base64
import json

import pytest
from pyspark.sql import functions as F

from topiclens.plans import model_jobs, topic_jobs
from topiclens.sources import corpus


@pytest.fixture(scope="module")
def base(small_tables):
    return small_tables


def test_archive_mixture_lines_parse_back(spark, base, tmp_path):
    out = str(tmp_path / "scores")
    fitted = model_jobs.fit(spark, base)
    scored = model_jobs.score_with_bundle(spark, base, fitted.bundle_path, out)
    parsed, rejects = corpus.parse_mixture_lines(spark.read.text(f"{out}/lines").withColumnRenamed("value", "line"))
    assert rejects.count() == 0
    want = {r.doc_id: r.theta for r in scored.collect()}
    assert {r.doc_id: r.theta for r in parsed.collect()} == want
    for theta in want.values():
        assert len(theta) == 20 and all(x >= 0 for x in theta)
        assert abs(sum(theta) - 1) < 1e-6 or sum(theta) == 0


def test_article_mixture_text_reads_back_exactly(spark, base):
    table = topic_jobs.store_article_mixtures(spark, base)
    mix = {r.doc_id: r.theta for r in topic_jobs.mixtures(spark, base).collect()}
    for r in table.collect():
        assert [float(x) for x in r.theta.split(",")] == mix[r.article_id]


def test_published_topics_match_the_model(spark, base):
    tables = model_jobs.publish_topic_tables(spark, base)
    pairs = corpus.parse_topic_terms(tables.select("topic_id", "terms"))
    top = model_jobs.train_topic_model(spark, base).where(F.col("rank") <= 10)
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, top.collect()))
    for r in tables.collect():
        got = [p.term for p in sorted((p for p in pairs.collect() if p.topic_id == r.topic_id), key=lambda p: p.rank)]
        assert r.label == ",".join(got) and len(got) == 10


def test_training_outputs_obey_their_laws(spark, base):
    terms = model_jobs.train_topic_model(spark, base).collect()
    k = {r.topic_id for r in terms}
    assert len(k) == 20
    for t in k:
        rows = sorted((r for r in terms if r.topic_id == t), key=lambda r: r.rank)
        w = [r.weight for r in rows]
        assert all(0 < x <= 1 for x in w) and w == sorted(w, reverse=True) and sum(w) <= 1 + 1e-9
        assert len({r.term for r in rows}) == len(rows)
    like = model_jobs.training_likelihood(spark, base).first()
    assert like.n_docs > 0 and like.avg_log_likelihood <= 0
    for r in model_jobs.training_topic_mixtures(spark, base).collect():
        assert abs(sum(r.theta) - 1) < 1e-6 or sum(r.theta) == 0


def test_round_trip_keeps_inference(spark, base):
    for r in model_jobs.model_round_trip(spark, base).collect():
        assert max(abs(a - b) for a, b in zip(r.theta_before, r.theta_after)) <= 1e-12


def test_new_article_recommendations_follow_their_laws(spark, base):
    rows = model_jobs.recommend_new_articles(spark, base).collect()
    assert rows
    for r in rows:
        total = sum(r.theta)
        if total == 0:
            assert r.keywords is None and r.related_arts is None
        else:
            assert abs(total - 1) < 1e-6
            assert r.related_arts.split(",")[0] == str(r.article_id)
            assert len(r.related_arts.split(",")) <= 5


def test_topic_share_trend_follows_monthly_heat(spark, tables):
    heat = [(r.month, r.topic_id, r.n_docs) for r in topic_jobs.monthly_topic_heat(spark, tables).collect()]
    totals = {}
    for m, _, n in heat:
        totals[m] = totals.get(m, 0) + n
    share = {(m, t): n / totals[m] for m, t, n in heat}
    want = {}
    for t in {t for _, t, _ in heat}:
        months = sorted(m for m, tt, _ in heat if tt == t)
        for i, m in enumerate(months):
            change = None if i == 0 else share[(m, t)] - share[(months[i - 1], t)]
            want[(m, t)] = (share[(m, t)], change)
    got = {(r.month, r.topic_id): (r.share, r.change) for r in topic_jobs.topic_share_trend(spark, tables).collect()}
    assert got.keys() == want.keys()
    for key, (s, c) in want.items():
        assert abs(got[key][0] - s) < 1e-12
        assert (c is None and got[key][1] is None) or abs(got[key][1] - c) < 1e-12
