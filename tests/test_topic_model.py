"""Topic model invariants on a planted corpus the tests build, and the
saved bundle round trip."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from topiclens.plans import model_jobs

WORDS = [[f"{p}{i}" for i in range(8)] for p in ("alpha", "beta", "gamma")]


def planted(spark):
    rnd = random.Random(11)
    rows = []
    for d in range(90):
        words = WORDS[d % 3]
        rows.append((d, [rnd.choice(words) for _ in range(30)]))
    rows.append((999, []))
    return spark.createDataFrame(rows, "doc_id long, tokens array<string>")


def test_topic_tables_switch_together(spark, small_tables, tmp_path):
    out = str(tmp_path / "tables")
    assert model_jobs.published_topic_tables(spark, out) == {}
    first = model_jobs.publish_topic_tables(spark, small_tables, out).collect()
    # A later version that was cut off before its manifest entry is not read.
    half = spark.createDataFrame([(0, "(other,1.0)")], "topic_id int, terms string")
    half.write.parquet(f"{out}/version=1/weighted_topics")
    tables = model_jobs.published_topic_tables(spark, out)
    assert set(tables) == {"weighted_topics", "labels5", "labels10"}
    assert {(r.topic_id, r.terms) for r in tables["weighted_topics"].collect()} == {(r.topic_id, r.terms) for r in first}
    # The next run takes its place, and nothing is appended.
    again = model_jobs.publish_topic_tables(spark, small_tables, out).collect()
    assert sorted(again) == sorted(first)
    assert all("version=1" in t.inputFiles()[0] for t in model_jobs.published_topic_tables(spark, out).values())
