"""Topic model jobs: training by EM or online variational Bayes, the
training report, mixtures of the training documents, scoring the archive
with a saved bundle, publishing the topic tables, the save/load round trip,
and recommendations for new articles from their HTML."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import articles as art
from topiclens.operators import terms, topics
from topiclens.operators import topic_model as tm
from topiclens.operators.nearest import knn_between
from topiclens.operators.store import complete_batches, file_state, write_part
from topiclens.functions.vectors import scaled
from topiclens.plans import corpus_jobs, inputs, topic_jobs
from topiclens.session import checkpointed, scratch_dir, table_path
from topiclens.sources import corpus
from topiclens.sources.files import read_text_corpus

# Fits made in this session, so that jobs sharing one model fit it once. The
# key holds the state of the input files: changed tables give a new model.
_FITS: dict = {}

# Published topic tables and the column of topic_tables that each one holds.
TOPIC_TABLES = {"weighted_topics": "terms", "labels5": "label5", "labels10": "label"}


class Fit:
    def __init__(self, model, vocab, features, report, bundle_path):
        self.model, self.vocab, self.features = model, vocab, features
        self.report, self.bundle_path = report, bundle_path


def fit(spark: SparkSession, base: str, params: tm.TrainingParams | None = None, bundle_path: str | None = None) -> Fit:
    """Train on the filtered keyed corpus and save the bundle (model,
    vocabulary, stopwords, profile) plus the topic weight lines."""
    params = params or tm.TrainingParams()
    inputs_now = tuple(file_state(spark, table_path(base, t)) for t in ("segmented_lines", "stopword_lines"))
    key = (spark.sparkContext.applicationId, inputs_now, astuple(params))
    if key in _FITS and bundle_path is None:
        return _FITS[key]
    docs = corpus_jobs.corpus_tokens(spark, base)
    model, vocab, features, report = tm.train(docs, params)
    # Topics are always read from the local form, the form that is saved.
    model = tm.local_model(model)
    path = bundle_path or scratch_dir(spark, f"topic-model-{params.optimizer}")
    tm.save_bundle(path, model, vocab, inputs.stopwords(spark, base), report)
    write_topic_weights(model, path)
    done = Fit(model, vocab, features, report, path)
    _FITS[key] = done
    return done


def write_topic_weights(model, path: str) -> None:
    """The topic weight lines as one text file beside the bundle in ``path``."""
    lines = tm.topic_weight_lines(model).orderBy("topic").select("value")
    lines.coalesce(1).write.mode("overwrite").text(f"{path}/topic_weights")


def train_topic_model(spark: SparkSession, base: str) -> DataFrame:
    """EM fit with the default settings; each topic's 20 heaviest terms."""
    f = fit(spark, base)
    return tm.describe(f.model, f.vocab, tm.TOP_TERMS)


def train_topic_model_online(spark: SparkSession, base: str, k: int = 20, max_iter: int = 10) -> DataFrame:
    """Online variational Bayes fit; each topic's 20 heaviest terms."""
    f = fit(spark, base, tm.TrainingParams(k=k, max_iter=max_iter, optimizer="online"))
    return tm.describe(f.model, f.vocab, tm.TOP_TERMS)


def training_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """EM training log likelihood per training document."""
    r = fit(spark, base).report
    return spark.createDataFrame(
        [(int(r.n_docs), float(r.avg_log_likelihood))], "n_docs bigint, avg_log_likelihood double"
    )


def training_topic_mixtures(spark: SparkSession, base: str) -> DataFrame:
    """Mixtures of every training document under the EM model."""
    f = fit(spark, base)
    return tm.infer(tm.local_model(f.model), f.features)


def archive_features(spark: SparkSession, base: str, vocab: DataFrame) -> DataFrame:
    return tm.featurize(corpus_jobs.corpus_tokens(spark, base), tm.vectorizer(vocab))


def score_with_bundle(spark: SparkSession, base: str, bundle_path: str, out_path: str | None = None) -> DataFrame:
    """Mixtures of every corpus document under a saved bundle; also written
    as ``(id,[p0,…])`` mixture lines."""
    b = tm.load_bundle(spark, bundle_path)
    theta = tm.infer(b.model, archive_features(spark, base, b.vocab))
    out = out_path or scratch_dir(spark, "archive-mixtures")
    theta.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    corpus.mixture_text_lines(stored).write.mode("overwrite").text(f"{out}/lines")
    return stored


def score_archive(spark: SparkSession, base: str) -> DataFrame:
    return score_with_bundle(spark, base, fit(spark, base).bundle_path)


def topic_tables(model, vocab: DataFrame) -> DataFrame:
    """``topic_id, terms, label5, label``: 10 ``(term,weight)`` pairs and the
    5- and 10-word labels per topic."""
    top = tm.describe(model, vocab, 10)
    ranked = top.groupBy("topic_id").agg(F.array_sort(F.collect_list(F.struct("rank", "term", "weight"))).alias("r"))
    def pair(p):
        return F.concat(F.lit("("), p["term"], F.lit(","), p["weight"].cast("string"), F.lit(")"))

    return ranked.select(
        "topic_id",
        F.array_join(F.transform("r", pair), ",").alias("terms"),
        F.array_join(F.slice(F.col("r.term"), 1, 5), ",").alias("label5"),
        F.array_join(F.col("r.term"), ",").alias("label"),
    )


def publish_topic_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Replace the weighted-topic table and the 5- and 10-word label tables
    from the saved bundle; returns ``topic_id, terms, label``."""
    b = tm.load_bundle(spark, fit(spark, base).bundle_path)
    return write_topic_tables(b, out_dir or scratch_dir(spark, "topic-tables"))


def write_topic_tables(b: tm.Bundle, out: str) -> DataFrame:
    """Write the topic tables of a model as the next version under ``out``. The
    manifest entry comes last and switches readers to all of them at once."""
    spark = b.vocab.sparkSession
    version = max(complete_batches(spark, f"{out}/manifest"), default=-1) + 1
    tables = checkpointed(topic_tables(b.model, b.vocab))
    for name, column in TOPIC_TABLES.items():
        tables.select("topic_id", F.col(column).alias("terms")).write.mode("overwrite").parquet(f"{out}/version={version}/{name}")
    write_part(spark.createDataFrame([(name,) for name in TOPIC_TABLES], "name string"), f"{out}/manifest", version)
    current = published_topic_tables(spark, out)
    return current["weighted_topics"].join(current["labels10"].withColumnRenamed("terms", "label"), "topic_id")


def published_topic_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The newest complete version of the topic tables under ``out``, by name;
    empty before the first. Versions cut off while being written do not count."""
    versions = complete_batches(spark, f"{out}/manifest")
    return {name: spark.read.parquet(f"{out}/version={versions[-1]}/{name}") for name in TOPIC_TABLES} if versions else {}


def compare_topic_counts(spark: SparkSession, base: str, counts: tuple[int, ...] = (10, 20, 100)) -> DataFrame:
    """How well models with different numbers of topics predict a fifth of the
    corpus that they were not trained on."""
    candidates = [tm.TrainingParams(k=k, optimizer="online") for k in counts]
    return tm.compare_topic_counts(corpus_jobs.corpus_tokens(spark, base), F.col("doc_id") % 5 == 0, candidates)


def rebuild_article_topics(
    spark: SparkSession, base: str, out_dir: str | None = None, params: tm.TrainingParams | None = None
) -> DataFrame:
    """The whole offline run: segment all articles into a text corpus, train a
    model on that corpus, publish its topic tables and infer every article's
    mixture. Returns ``article_id, app_id, n_terms, theta``; articles without
    vocabulary terms have an all-zero mixture.

    ``out_dir`` receives ``segmented``, ``bundle``, ``topic_tables`` (see
    :func:`published_topic_tables`) and
    ``mixtures`` (``table`` and text ``lines``)."""
    out = out_dir or scratch_dir(spark, "article-topics")
    params = params or tm.TrainingParams(max_iter=100, optimizer="online", profile="articles")
    segmented = corpus_jobs.segment_articles(spark, base, f"{out}/segmented")
    lines = read_text_corpus(spark, [f"{out}/segmented/keyed_corpus"]).select("line")
    stopwords = inputs.stopwords(spark, base)
    docs = terms.filter_tokens(corpus.parse_keyed_corpus(lines)[0], stopwords)
    model, vocab, features, report = tm.train(docs, params)
    tm.save_bundle(f"{out}/bundle", model, vocab, stopwords, report, inputs.lexicon(spark, base))
    write_topic_weights(tm.local_model(model), f"{out}/bundle")
    bundle = tm.load_bundle(spark, f"{out}/bundle")
    write_topic_tables(bundle, f"{out}/topic_tables")

    counts = F.aggregate(F.unwrap_udt("features")["values"], F.lit(0.0), lambda total, n: total + n)
    mixtures = tm.infer(bundle.model, features.withColumn("n_terms", counts.cast("long")))
    none = F.array_repeat(F.lit(0.0), params.k)
    scored = segmented.select("doc_id", "app_id").join(mixtures, "doc_id", "left")
    table = scored.select("doc_id", "app_id", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("theta", none).alias("theta"))
    table.write.mode("overwrite").parquet(f"{out}/mixtures/table")
    stored = spark.read.parquet(f"{out}/mixtures/table")
    corpus.mixture_text_lines(stored).write.mode("overwrite").text(f"{out}/mixtures/lines")
    return stored.withColumnRenamed("doc_id", "article_id")


def model_round_trip(spark: SparkSession, base: str, bundle_path: str | None = None) -> DataFrame:
    """Save the fitted bundle, load it back and infer with both models."""
    f = fit(spark, base)
    path = bundle_path or scratch_dir(spark, "round-trip-bundle")
    local = tm.local_model(f.model)
    tm.save_bundle(path, local, f.vocab, inputs.stopwords(spark, base), f.report)
    loaded = tm.load_bundle(spark, path)
    docs = archive_features(spark, base, f.vocab)
    before = tm.infer(local, docs).withColumnRenamed("theta", "theta_before")
    after = tm.infer(loaded.model, archive_features(spark, base, loaded.vocab)).withColumnRenamed("theta", "theta_after")
    return before.join(after, "doc_id")


def recommend_for_articles(
    spark: SparkSession,
    new_articles: DataFrame,
    bundle: tm.Bundle,
    lexicon: DataFrame,
    stopwords: DataFrame,
    lda_topics: DataFrame,
    blocklist: DataFrame,
    archive: DataFrame,
    k_keywords: int = topics.KEYWORDS,
    k_related: int = 5,
) -> DataFrame:
    """Keywords and related archive articles for new articles.

    ``new_articles``: ``article_id, app_id, content``. Their mixtures are
    inferred with the bundle. Each article is ranked against the archive and
    its own new mixture, whatever else is new, so results do not depend on
    which articles arrive together.
    """
    with_content = new_articles.where(F.col("content").isNotNull())
    tokens = art.clean_article_tokens(with_content, lexicon, stopwords)
    features = tm.featurize(tokens, tm.vectorizer(bundle.vocab))
    theta = checkpointed(tm.infer(bundle.model, features))
    owners = with_content.select(F.col("article_id").alias("doc_id"), "app_id")
    keywords = topics.recommend_keywords(
        theta, owners.withColumnRenamed("doc_id", "article_id"), corpus.parse_topic_terms(lda_topics), blocklist, k_keywords
    )

    def points(mixtures: DataFrame) -> DataFrame:
        known = mixtures.where(F.exists("theta", lambda x: x != 0))
        return known.select(F.col("doc_id").alias("id"), scaled(F.col("theta")).alias("vec"))

    related = knn_between(points(theta), points(archive), k_related)
    kw = keywords.groupBy("doc_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("rank", "term")))["term"], ",").alias("keywords")
    )
    rel = related.groupBy(F.col("query_id").alias("doc_id")).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "doc_id")))["doc_id"], lambda d: d.cast("string")),
            ",",
        ).alias("related_arts")
    )
    return (
        theta.join(owners, "doc_id")
        .join(kw, "doc_id", "left")
        .join(rel, "doc_id", "left")
        .select(F.col("doc_id").alias("article_id"), "app_id", "theta", "keywords", "related_arts")
    )


def recommend_new_articles(spark: SparkSession, base: str) -> DataFrame:
    """Ten keywords and five related archive articles per stored article,
    inferred from its HTML with the saved model."""
    b = tm.load_bundle(spark, fit(spark, base).bundle_path)
    return recommend_for_articles(
        spark,
        inputs.articles(spark, base, "article_id", "app_id", "content"),
        b,
        inputs.lexicon(spark, base),
        inputs.stopwords(spark, base),
        inputs.lda_topics(spark, base),
        inputs.blocked_terms(spark, base, per_app=True),
        topic_jobs.mixtures(spark, base),
    )
