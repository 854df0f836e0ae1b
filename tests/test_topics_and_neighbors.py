"""Small cases for topic reports, keyword scoring and neighbour search, and
brute-force checks of the exact search on rows the tests build."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from topiclens.operators import blocklists
from topiclens.operators import topics


def mixtures(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, theta array<double>")


def test_topic_heat_counts_each_dominant_position(spark):
    mix = mixtures(spark, [(1, [.7, .2, .1]), (2, [.45, .45, .1]), (3, [.4, .3, .3]), (4, [.1, .5, .4]), (5, [0.0, 0.0, 0.0])])
    labels = spark.createDataFrame([(0, "zero"), (1, None)], "topic_id int, label string")
    heat = topics.topic_heat(mix, labels)
    assert [tuple(r) for r in heat.orderBy("rank").collect()] == [(1, 0, "zero", 2), (2, 1, "", 2)]


def test_top_topics_skip_zero_shares_and_break_ties_by_position(spark):
    mix = mixtures(spark, [(1, [.25, .5, .25, 0.0])])
    got = [(r.rank, r.topic_id) for r in topics.top_topics(mix, 10).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 0), (3, 2)]


def _keyword_inputs(spark):
    mix = mixtures(spark, [(10, [.5, .25, .25])])
    arts = spark.createDataFrame([(10, 1)], "article_id long, app_id int")
    tt = spark.createDataFrame(
        [(0, 1, "apple", .5), (0, 2, "fruit", .25), (1, 1, "phone", .75), (1, 2, "apple", .25), (2, 1, "bank", .625), (2, 2, "loan", .125)],
        "topic_id int, rank int, term string, weight double",
    )
    block = spark.createDataFrame([(1, "phone")], "app_id int, term string")
    return mix, arts, tt, block


def test_keywords_block_first_and_keep_terms_of_two_topics(spark):
    got = topics.recommend_keywords(*_keyword_inputs(spark)).orderBy("rank").collect()
    assert [(r.term, r.score) for r in got] == [
        ("apple", .25), ("bank", .15625), ("fruit", .125), ("apple", .0625), ("loan", .03125)
    ]


def test_summed_keywords_merge_a_term_over_topics(spark):
    got = topics.recommend_keywords(*_keyword_inputs(spark), merge="sum").orderBy("rank").collect()
    assert [(r.term, r.score) for r in got][0] == ("apple", .3125)
    assert len({r.term for r in got}) == len(got) == 4


def brute(points, k, exclude_self=False, group=None):
    out = {}
    for qid, qv, qg in points:
        cands = [
            (sum((a - b) ** 2 for a, b in zip(qv, pv)), pid)
            for pid, pv, pg in points
            if (not exclude_self or pid != qid) and (group is None or pg == qg)
        ]
        out[qid] = [(pid, d2) for d2, pid in sorted(cands)[:k]]
    return out


def test_keywords_rank_only_terms_that_can_win(spark, monkeypatch):
    rnd = random.Random(8)
    shares = {i: [rnd.choice([0.0, .05, .1, .6]) for _ in range(4)] for i in range(30)}
    # Topic 2 has terms without a weight, and topic 3 has too few for a whole list.
    weights = {(t, f"w{rnd.randrange(40)}", n): rnd.choice([.5, .25, .01, .001]) for t in range(4) for n in range(3 if t == 3 else 25)}
    stored = [(t, n + 1, term, None if t == 2 and n > 6 else w) for (t, term, n), w in weights.items()]
    blocked = {(app, f"w{rnd.randrange(40)}") for app in (1, 2) for _ in range(6)} | {(None, "w1")}
    owners = [(i, i % 4 or None) for i in range(30)] + [(3, 1), (4, None)]  # two ids stand twice
    ranked, block = [], topics._block
    monkeypatch.setattr(topics, "_block", lambda rows, terms: ranked.append(rows.count()) or block(rows, terms))
    found = topics.recommend_keywords(
        mixtures(spark, list(shares.items())), spark.createDataFrame(owners, "article_id long, app_id int"),
        spark.createDataFrame(stored, "topic_id int, rank int, term string, weight double"),
        spark.createDataFrame(list(blocked), "app_id int, term string"), k=3,
    )
    want, possible = [], 0
    for i in shares:
        rows = [
            (w is None, -(shares[i][t] * (w or 0)), term, t)
            for _, app in (o for o in owners if o[0] == i) for t, _, term, w in stored
            if shares[i][t] > 0 and (app is None or (app, term) not in blocked)
        ]
        possible += len(rows)
        want += [(i, n + 1, term, t, None if none else -score) for n, (none, score, term, t) in enumerate(sorted(rows)[:3])]
    assert sorted(map(tuple, found.select("doc_id", "rank", "term", "topic_id", "score").collect())) == want
    assert ranked[0] < possible / 2


def test_summed_keywords_are_dealt_by_articles(spark, monkeypatch):
    monkeypatch.setattr(topics, "SUMMED_ARTICLES", 10)
    mix = mixtures(spark, [(i, [.5, .5]) for i in range(300)])
    articles = spark.createDataFrame([(i, 1) for i in range(300)], "article_id long, app_id int")
    topic_terms = spark.createDataFrame([(0, 1, "a", .5), (1, 1, "a", .25), (1, 2, "b", .5)], "topic_id int, rank int, term string, weight double")
    blocked = spark.createDataFrame([], "app_id int, term string")
    best = topics.recommend_keywords(mix, articles, topic_terms, blocked, merge="sum")
    assert {tuple(r) for r in best.where("doc_id = 7").collect()} == {(7, 1, 1, "a", .375), (7, 1, 2, "b", .25)}
    assert best.rdd.getNumPartitions() == 31


def test_blocklist_replacement_keeps_other_apps(spark):
    blocked = spark.createDataFrame([(1, "aa", 1), (2, "bb", 2), (3, "", 2), (4, None, 2)], "id int, term string, app_id int")
    updates = spark.createDataFrame(
        [(1, "2025-01-01 00:00:00", 1, "cc,dd,cc"), (2, "2025-01-02 00:00:00", 2, None)],
        "update_id long, received_at string, app_id int, terms string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    final = sorted(map(tuple, blocklists.replace_blocklists(blocked, updates).collect()))
    assert final == [(1, "cc"), (1, "dd"), (2, "bb")]
    receipts = {r.update_id: (r.detail, r.n_terms) for r in blocklists.update_receipts(blocked, updates).collect()}
    assert receipts == {1: ("1", 2), 2: ("0", 1)}
