"""Reports over topic mixtures ``(doc_id, theta array<double>)`` and the
stored topic tables: dominant topics, top topics per article, keyword
scoring under per-app blocklists, and topic heat.

Per-article work (top topics, candidate scoring) stays inside the article's
row or partition: top topics are an array sort, and candidates come from a
broadcast join against the fixed-size topic-term table, so ranking per
article needs no shuffle beyond the one that brings an article's mixture and
app together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.session import maybe_broadcast

HOT_THRESHOLD = 0.4
TOP_TOPICS = 10
KEYWORDS = 10
# Articles whose candidate terms one task sums up.
SUMMED_ARTICLES = 10_000


def dominant_topics(mixtures: DataFrame, threshold: float = HOT_THRESHOLD) -> DataFrame:
    """``doc_id, topic_id, share`` for every share strictly above
    ``threshold``; tied shares keep their own positions."""
    return (
        mixtures.select("doc_id", F.posexplode("theta").alias("topic_id", "share"))
        .where(F.col("share") > threshold)
        .select("doc_id", F.col("topic_id").cast("int"), "share")
    )


def top_topics(mixtures: DataFrame, n: int = TOP_TOPICS, keep: list[str] | None = None) -> DataFrame:
    """``doc_id, rank, topic_id, share``: the ``n`` largest positive shares
    per document by share descending then position; computed inside each row
    with an array sort, so it never shuffles. ``keep`` columns ride along."""
    keep = keep or []
    ranked = F.sort_array(
        F.filter(
            F.transform("theta", lambda x, i: F.struct((-x).alias("neg"), i.alias("topic_id"), x.alias("share"))),
            lambda s: s["share"] > 0,
        )
    )
    return (
        mixtures.select("doc_id", *keep, F.posexplode(F.slice(ranked, 1, n)).alias("pos", "t"))
        .select(
            "doc_id",
            *keep,
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("t.topic_id").cast("int").alias("topic_id"),
            F.col("t.share").alias("share"),
        )
    )


def score_topic_terms(top: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """``doc_id, topic_id, term_rank, term, score`` with score = share x
    weight for every stored term of each top topic."""
    tt = maybe_broadcast(
        topic_terms.select("topic_id", F.col("rank").alias("term_rank"), "term", "weight")
    )
    extra = [c for c in top.columns if c not in ("doc_id", "topic_id", "rank", "share")]
    return top.join(tt, "topic_id").select(
        "doc_id", *extra, "topic_id", "term_rank", "term", (F.col("share") * F.col("weight")).alias("score")
    )


def _block(candidates: DataFrame, blocklist: DataFrame) -> DataFrame:
    return candidates.join(maybe_broadcast(blocklist.select("app_id", "term")), ["app_id", "term"], "left_anti")


def _weight_floors(topic_terms: DataFrame, blocklist: DataFrame, k: int) -> DataFrame:
    """``topic_id, floor``: a weight that at least ``k`` terms of the topic reach,
    whichever of them an app blocks; no row for a topic with too few terms."""
    blocked = topic_terms.join(maybe_broadcast(blocklist.select("app_id", "term")), "term").groupBy("topic_id", "app_id").count()
    most = blocked.groupBy("topic_id").agg(F.max("count").alias("blocked"))
    heaviest = Window.partitionBy("topic_id").orderBy(F.col("weight").desc())
    return (
        topic_terms.join(most, "topic_id", "left")
        .withColumn("place", F.row_number().over(heaviest))
        .where(F.col("place") == k + F.coalesce("blocked", F.lit(0)))
        .select("topic_id", F.col("weight").alias("floor"))
    )


def recommend_keywords(
    mixtures: DataFrame,
    articles: DataFrame,
    topic_terms: DataFrame,
    blocklist: DataFrame,
    k: int = KEYWORDS,
    merge: str = "none",
) -> DataFrame:
    """Top ``k`` keywords per article from its mixture and the stored topics,
    after removing terms blocked by the article's app.

    ``merge='none'`` keeps a term once per topic that holds it
    (``doc_id, app_id, rank, term, topic_id, score``); ``merge='sum'`` sums a
    term's scores over topics (``doc_id, app_id, rank, term, score``).
    """
    owned = mixtures.join(articles.select(F.col("article_id").alias("doc_id"), "app_id"), "doc_id")
    if merge == "sum":
        # An article has some hundred times as many candidates as topics, which
        # Spark does not foresee when it sizes tasks by the mixtures they read. With
        # its own number of partitions it would leave the rows where they are.
        parts = int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
        owned = owned.repartition(max(parts, articles.count() // SUMMED_ARTICLES + 1), "doc_id")
    top = top_topics(owned, keep=["app_id"])
    if merge == "none":
        # Each topic alone gives k terms of some score. Terms below the best such score
        # are dropped before the ranking, which would have to sort them.
        floors = maybe_broadcast(_weight_floors(topic_terms, blocklist, k))
        sure = F.max(F.col("share") * F.col("floor")).over(Window.partitionBy("doc_id"))
        top = top.join(floors, "topic_id", "left").withColumn("sure", sure).drop("floor")
    scored = score_topic_terms(top, topic_terms)
    if merge == "none":
        scored = scored.where(F.col("sure").isNull() | (F.col("score") >= F.col("sure"))).drop("sure")
    candidates = _block(scored, blocklist)
    if merge == "sum":
        summed = candidates.groupBy("doc_id", "app_id", "term").agg(F.sum("score").alias("score"))
        w = Window.partitionBy("doc_id").orderBy(F.col("score").desc(), F.col("term").asc())
        return (
            summed.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("doc_id", "app_id", "rank", "term", "score")
        )
    if merge != "none":
        raise ValueError(f"merge must be 'none' or 'sum', not {merge!r}")
    w = Window.partitionBy("doc_id").orderBy(
        F.col("score").desc(), F.col("term").asc(), F.col("topic_id").asc()
    )
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("doc_id", "app_id", "rank", "term", "topic_id", "score")
    )


def changed_keywords(
    mixtures: DataFrame, articles: DataFrame, topic_terms: DataFrame, before: DataFrame, after: DataFrame, k: int = KEYWORDS
) -> DataFrame:
    """Articles whose ``k`` recommended keywords differ between two states of
    the blocklists ``before(app_id, term)`` and ``after(app_id, term)``:
    ``article_id, app_id, keywords_before, keywords_after`` in rank order.

    Only articles of apps with a changed list are scored, once for both states.
    """
    lists = (
        before.select("app_id", "term", F.lit(1).alias("was"), F.lit(0).alias("now"))
        .unionByName(after.select("app_id", "term", F.lit(0).alias("was"), F.lit(1).alias("now")))
        .groupBy("app_id", "term").agg(F.max("was").alias("was"), F.max("now").alias("now"))
    )
    changed = lists.where("was <> now").select("app_id").distinct()
    owned = articles.select(F.col("article_id").alias("doc_id"), "app_id").join(changed, "app_id", "left_semi")
    candidates = score_topic_terms(top_topics(mixtures.join(owned, "doc_id"), keep=["app_id"]), topic_terms)
    # At most TOP_TOPICS times the terms of a topic stand in one article's list.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "term", "topic_id", "was", "now")))
    scored = candidates.join(lists, ["app_id", "term"], "left").groupBy("doc_id", "app_id").agg(ranked.alias("ranked"))

    def best(state: str) -> Column:
        open_terms = F.filter("ranked", lambda c: F.coalesce(c[state], F.lit(0)) == 0)
        return F.slice(open_terms, 1, k)["term"]

    lists_of_both = scored.select(
        F.col("doc_id").alias("article_id"), "app_id", best("was").alias("keywords_before"), best("now").alias("keywords_after")
    )
    return lists_of_both.where(F.col("keywords_before") != F.col("keywords_after"))


def keyword_agreement(recommended: DataFrame, editorial: DataFrame) -> DataFrame:
    """How well ``recommended(doc_id, term)`` matches ``editorial(doc_id,
    app_id, keywords array<string>)``, per app, over the articles that have
    keywords of both kinds. Repeated keywords count once; only equal strings
    match."""
    found = recommended.groupBy("doc_id").agg(F.collect_set("term").alias("recommended"))
    both = editorial.withColumn("keywords", F.array_distinct("keywords")).where(F.size("keywords") > 0).join(found, "doc_id")
    sums = both.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.sum(F.size("keywords")).alias("n_editorial"),
        F.sum(F.size("recommended")).alias("n_recommended"),
        F.sum(F.size(F.array_intersect("keywords", "recommended"))).alias("n_hits"),
    )
    return sums.select(
        "*", (F.col("n_hits") / F.col("n_recommended")).alias("precision"), (F.col("n_hits") / F.col("n_editorial")).alias("recall")
    )


def _labelled(counts: DataFrame, lda_topics: DataFrame) -> DataFrame:
    labels = maybe_broadcast(lda_topics.select("topic_id", "label"))
    return counts.join(labels, "topic_id", "left").withColumn("label", F.coalesce("label", F.lit("")))


def topic_heat(
    mixtures: DataFrame,
    lda_topics: DataFrame,
    threshold: float = HOT_THRESHOLD,
    by: list[str] | None = None,
) -> DataFrame:
    """Documents dominated by each topic, labelled and ranked by n_docs
    descending then topic_id, per ``by`` group when given. ``mixtures`` may
    carry the ``by`` columns."""
    by = by or []
    dom = (
        mixtures.select("doc_id", *by, F.posexplode("theta").alias("topic_id", "share"))
        .where(F.col("share") > threshold)
        .withColumn("topic_id", F.col("topic_id").cast("int"))
    )
    counts = dom.groupBy(*by, "topic_id").agg(F.count(F.lit(1)).alias("n_docs"))
    order = [F.col("n_docs").desc(), F.col("topic_id").asc()]
    # At most (groups x topics) rows remain here.
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return _labelled(counts, lda_topics).select(
        *by, F.row_number().over(w).cast("int").alias("rank"), "topic_id", "label", "n_docs"
    )


def utc_month(ts: Column, zoned: bool) -> Column:
    """First day of the UTC calendar month of a timestamp, independent of the
    session time zone. ``zoned`` tells an instant (TIMESTAMP) from a UTC wall
    clock (TIMESTAMP_NTZ)."""
    if not zoned:
        return F.trunc(F.to_date(ts), "month")
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def utc_literal(moment, zoned: bool) -> Column:
    """A timestamp literal comparable with a TIMESTAMP (``zoned``) or a UTC
    wall-clock TIMESTAMP_NTZ column, whatever the session time zone."""
    import datetime as dt

    if zoned:
        return F.lit(moment.astimezone(dt.timezone.utc))
    wall = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(wall.isoformat(sep=" ")).cast("timestamp_ntz")


def is_zoned(df: DataFrame, col: str) -> bool:
    """True for a TIMESTAMP column, False for TIMESTAMP_NTZ."""
    return df.schema[col].dataType.typeName() == "timestamp"


def mixture_text(theta: Column) -> Column:
    """Shares joined by commas; each reads back as exactly the same double."""
    return F.array_join(F.transform(theta, lambda v: v.cast("string")), ",")
