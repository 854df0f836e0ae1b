"""The corpus pipeline and each of its stages on odd rows, empty tables and
columns of any name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm_data import labelled_docs, prose

# Names that the stages might use for columns of their own.
NAMES = ["row", "mix_source", "mix_budget", "dropped_row", "repeated_row", "size", "key", "of", "target", "start", "end", "copies", "class_id", "found"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus with toxic texts, copies, a benchmark passage and odd rows."""
    base = str(tmp_path_factory.mktemp("corpus"))
    docs, labels = labelled_docs(spark)
    quiz = prose(70, 60)
    more = [(1000, quiz), (1001, f"{prose(71, 90)} {quiz}"), (1002, None), (1003, ""), (None, prose(72, 30)), (1004, prose(73, 200)), (1005, prose(73, 200) + " end"), (1006, "same"), (1006, "same")]
    docs = docs.unionByName(spark.createDataFrame(more, "doc_id long, text string")).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3)))
    docs.coalesce(1).write.parquet(f"{base}/documents.parquet")
    labels.coalesce(1).write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, quiz), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_run_keeps_clean_documents_and_drops_the_rest(spark, folder):
    kept = corpus_pipeline.run(spark, folder).collect()
    texts = [r.text for r in kept]
    assert not any("zorkface" in (t or "") or prose(70, 60) in (t or "") for t in texts)
    assert len({r.text for r in kept if r.doc_id in (1004, 1005)}) <= 1 and {r.shard for r in kept} <= set(range(8))
    assert len(set(texts)) > 150


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_columns_of_any_name_and_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id is null or doc_id % 9 = 0 or doc_id >= 1000")
    docs = docs.withColumns({c: F.lit(c) for c in NAMES})
    out = stage(spark, docs, folder)
    assert out.columns[: len(docs.columns)] == docs.columns
    rows = out.collect()
    assert rows and all(r[c] == c for r in rows[:5] for c in NAMES)
    assert stage(spark, docs.limit(0), folder).count() == 0
