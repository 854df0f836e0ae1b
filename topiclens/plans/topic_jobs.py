"""Topic report jobs over the mixture file and the stored topic tables:
parsing, dominant and top topics, keyword recommendation, hot topics and
topic heat by app and month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import split_nonempty
from topiclens.operators import blocklists
from topiclens.operators import terms as term_ops
from topiclens.operators import topics
from topiclens.plans import inputs
from topiclens.session import read_table, scratch_dir
from topiclens.sources import corpus

UTC = dt.timezone.utc


def _mixtures(spark: SparkSession, base: str):
    return corpus.parse_mixture_lines(inputs.mixture_lines(spark, base))


def mixtures(spark: SparkSession, base: str) -> DataFrame:
    return _mixtures(spark, base)[0]


def parse_mixture_lines(spark: SparkSession, base: str, rejects_path: str | None = None) -> DataFrame:
    """One validated 20-share mixture per article id; unused lines are
    written with their reason to ``rejects_path``."""
    accepted, rejected = _mixtures(spark, base)
    rejected.write.mode("overwrite").parquet(rejects_path or scratch_dir(spark, "mixture-rejects"))
    return accepted


def mixture_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return _mixtures(spark, base)[1]


def topic_terms(spark: SparkSession, base: str) -> DataFrame:
    return corpus.parse_topic_terms(inputs.lda_topics(spark, base))


def parse_topic_terms(spark: SparkSession, base: str) -> DataFrame:
    """The stored weighted topics, one row per topic term."""
    return topic_terms(spark, base)


def label_topics(spark: SparkSession, base: str) -> DataFrame:
    """Top-5 and top-10 term labels of every stored topic."""
    return corpus.label_topics(topic_terms(spark, base))


def dominant_topics(spark: SparkSession, base: str, threshold: float = topics.HOT_THRESHOLD) -> DataFrame:
    return topics.dominant_topics(mixtures(spark, base), threshold)


def article_top_topics(spark: SparkSession, base: str, n: int = topics.TOP_TOPICS) -> DataFrame:
    return topics.top_topics(mixtures(spark, base), n)


def score_topic_terms(spark: SparkSession, base: str) -> DataFrame:
    return topics.score_topic_terms(topics.top_topics(mixtures(spark, base)), topic_terms(spark, base))


def _recommend(spark: SparkSession, base: str, merge: str) -> DataFrame:
    return topics.recommend_keywords(
        mixtures(spark, base),
        inputs.articles(spark, base, "article_id", "app_id"),
        topic_terms(spark, base),
        inputs.blocked_terms(spark, base, per_app=True),
        merge=merge,
    )


def recommend_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Ten keywords per article, blocked by the article's app, unsummed."""
    return _recommend(spark, base, "none")


def recommend_keywords_summed(spark: SparkSession, base: str) -> DataFrame:
    """Ten distinct keywords per article, scores summed over topics."""
    return _recommend(spark, base, "sum")


def refresh_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Articles whose recommended keywords change with the blocklist updates,
    with both lists, so that only these need sending out again."""
    terms, updates = read_table(spark, base, "blocked_terms"), read_table(spark, base, "blocklist_updates")
    return topics.changed_keywords(
        mixtures(spark, base), inputs.articles(spark, base, "article_id", "app_id"), topic_terms(spark, base),
        blocklists.initial_lists(terms), blocklists.replace_blocklists(terms, updates),
    )


def editorial_keyword_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall, per app, of the recommended keywords against
    those that editors gave the same articles."""
    written = inputs.articles(spark, base, "article_id", "app_id", "keywords").select(
        F.col("article_id").alias("doc_id"), "app_id", split_nonempty(F.col("keywords")).alias("keywords")
    )
    return topics.keyword_agreement(recommend_keywords(spark, base), written)


def hot_topics(spark: SparkSession, base: str) -> DataFrame:
    """Topics ranked by the number of articles they dominate, labelled."""
    return topics.topic_heat(mixtures(spark, base), inputs.lda_topics(spark, base))


def hot_topics_reply(spark: SparkSession, base: str) -> DataFrame:
    """Hot topics as one ``(label,count),…`` reply string."""
    item = F.concat(F.lit("("), "label", F.lit(","), F.col("n_docs").cast("string"), F.lit(")"))
    return term_ops.single_row_report(hot_topics(spark, base), item, "reply", "n_topics")


def hot_topics_by_app_period(
    spark: SparkSession,
    base: str,
    app_id: int = 7,
    start: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=UTC),
    stop: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Hot topics of one app's articles created in ``[start, stop)``."""
    arts = inputs.articles(spark, base, "article_id", "app_id", "created_at")
    zoned = topics.is_zoned(arts, "created_at")
    scoped = arts.where(
        (F.col("app_id") == app_id)
        & (F.col("created_at") >= topics.utc_literal(start, zoned))
        & (F.col("created_at") < topics.utc_literal(stop, zoned))
    )
    mix = mixtures(spark, base).join(
        scoped.select(F.col("article_id").alias("doc_id")), "doc_id", "left_semi"
    )
    heat = topics.topic_heat(mix, inputs.lda_topics(spark, base))
    return heat.select(F.lit(app_id).cast("int").alias("app_id"), "*")


def monthly_topic_heat(spark: SparkSession, base: str) -> DataFrame:
    """Articles dominated by each topic per UTC publication month."""
    dated = inputs.articles(spark, base, "article_id", "created_at").where(F.col("created_at").isNotNull())
    month = topics.utc_month(F.col("created_at"), topics.is_zoned(dated, "created_at"))
    dom = topics.dominant_topics(mixtures(spark, base)).join(
        dated.select(F.col("article_id").alias("doc_id"), month.alias("month")),
        "doc_id",
    )
    return dom.groupBy("month", "topic_id").agg(F.count(F.lit(1)).alias("n_docs"))


def topic_heat_by_app(spark: SparkSession, base: str) -> DataFrame:
    """Hot topics of every app at once."""
    owned = mixtures(spark, base).join(
        inputs.articles(spark, base, "article_id", "app_id").withColumnRenamed("article_id", "doc_id"), "doc_id"
    )
    return topics.topic_heat(owned, inputs.lda_topics(spark, base), by=["app_id"])


def article_mixture_table(mix: DataFrame, articles: DataFrame) -> DataFrame:
    """``article_id, app_id, theta string`` for mixtures of stored articles."""
    return mix.join(articles.select(F.col("article_id").alias("doc_id"), "app_id"), "doc_id").select(
        F.col("doc_id").alias("article_id"), "app_id", topics.mixture_text(F.col("theta")).alias("theta")
    )


def store_article_mixtures(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Write the article-mixture table (replacing an earlier run) and return it."""
    path = table_path or scratch_dir(spark, "article-mixtures")
    table = article_mixture_table(mixtures(spark, base), inputs.articles(spark, base, "article_id", "app_id"))
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def topic_share_trend(spark: SparkSession, base: str) -> DataFrame:
    """Hot topics over time: per UTC month and topic, the articles the topic
    dominates, its share of that month's dominant pairs, and the change of
    that share against the topic's previous month with any."""
    from pyspark.sql import Window

    monthly = monthly_topic_heat(spark, base)
    # At most (months x topics) rows remain, so these windows stay small.
    per_month = Window.partitionBy("month")
    per_topic = Window.partitionBy("topic_id").orderBy("month")
    shared = monthly.withColumn("share", F.col("n_docs") / F.sum("n_docs").over(per_month))
    return shared.withColumn("change", F.col("share") - F.lag("share").over(per_topic)).select(
        "month", "topic_id", "n_docs", "share", "change"
    )
