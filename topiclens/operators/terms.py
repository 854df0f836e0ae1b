"""Corpus statistics over token tables ``(doc_id, tokens array<string>)``:
token filtering, term and document frequency, vocabulary, encoding, count
vectors, corpus summary and hot-term ranking.

Counting explodes tokens and aggregates by term with map-side partial
aggregation, so the shuffle carries one row per distinct term per partition.
Stopword and blocklist removal for rankings happens after aggregation, on the
distinct terms only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.text import keep_terms
from topiclens.operators.ordinals import assign_ordinals
from topiclens.session import bounded_count, maybe_broadcast

DEFAULT_VOCAB_SIZE = 100_000
HOT_TERM_LIMIT = 500
# Stopwords that a plan carries as literals, at most.
LISTED_STOPWORDS = 20_000


def stopword_list(stopwords: DataFrame, limit: int = LISTED_STOPWORDS) -> list[str] | None:
    """The stopword terms as a list for in-task hash lookups, or None when the
    list is too long to ship with the plan (callers then anti-join)."""
    if bounded_count(stopwords, limit) > limit:
        return None
    return [r.term for r in stopwords.select("term").collect()]


def filter_tokens(
    docs: DataFrame, stopwords: DataFrame, tokens_col: str = "tokens", min_chars: int = 2
) -> DataFrame:
    """Keep tokens of at least ``min_chars`` code points that are not
    stopwords (exact, case-sensitive), in order and with repeats.

    With a bounded stopword list the test is an in-task hash lookup. A list
    beyond the bound is anti-joined on exploded tokens instead, and the token
    order is rebuilt from positions.
    """
    words = stopword_list(stopwords)
    if words is not None:
        return docs.withColumn(tokens_col, keep_terms(F.col(tokens_col), words, min_chars))
    others = [c for c in docs.columns if c != tokens_col]
    exploded = _numbered_tokens(docs, tokens_col)
    dropped = stopwords.select("term", F.lit(True).alias("_stop"))
    kept = (F.length("term") >= min_chars) & F.col("_stop").isNull()
    rebuilt = exploded.join(dropped, "term", "left").groupBy("_row").agg(
        *[F.first(c).alias(c) for c in others],
        F.array_sort(F.collect_list(F.when(kept, F.struct("_pos", "term"))))["term"].alias(tokens_col),
    )
    return rebuilt.select(docs.columns)


def _numbered_tokens(docs: DataFrame, tokens_col: str) -> DataFrame:
    """One row per token with its ``_row`` and ``_pos`` and all other columns;
    a row without tokens stays as one with a null ``term``."""
    others = [c for c in docs.columns if c != tokens_col]
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    return numbered.select("_row", *others, F.posexplode_outer(tokens_col).alias("_pos", "term"))


def term_frequency(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``term, tf``: every occurrence counted."""
    # For a plain explode Spark first tests that the array has entries, and
    # computes all tokens a second time for that.
    return (
        docs.select(F.posexplode_outer(tokens_col).alias("pos", "term"))
        .where(F.col("pos").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_frequency(docs: DataFrame, tokens_col: str = "tokens", by: list[str] | None = None) -> DataFrame:
    """``[by…,] term, df``: rows holding the term at least once."""
    by = by or []
    return (
        docs.select(*by, F.explode(F.array_distinct(tokens_col)).alias("term"))
        .groupBy(*by, "term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def build_vocabulary(tf: DataFrame, size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``term_id, term, tf``: the ``size`` most frequent terms (``-1`` keeps
    all) ranked by tf descending then term; ids are dense 0-based ranks and do
    not depend on partitioning."""
    order = [F.col("tf").desc(), F.col("term").asc()]
    if size is not None and size >= 0:
        # Top-k keeps at most `size` rows per task, then one ordered merge.
        top = tf.orderBy(*order).limit(size)
        ranked = top.withColumn("term_id", F.row_number().over(Window.orderBy(*order)) - 1)
    else:
        ranked = assign_ordinals(tf, order, name="term_id")
    return ranked.select(F.col("term_id").cast("int"), "term", F.col("tf").cast("long"))


def encode_terms(docs: DataFrame, vocab: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``doc_id, term_ids, n_tokens``: vocabulary ids of each row's known
    tokens, in token order with repeats, and the number of all its tokens; one
    output row per input row.

    Tokens are exploded with their positions and joined to the vocabulary; a
    vocabulary under the broadcast bound is broadcast, a larger one is joined
    by shuffle on the term.
    """
    exploded = _numbered_tokens(docs.select("doc_id", tokens_col), tokens_col)
    known = F.when(F.col("term_id").isNotNull(), F.struct("_pos", "term_id"))
    return (
        exploded.join(maybe_broadcast(vocab.select("term", "term_id")), "term", "left")
        .groupBy("_row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.array_sort(F.collect_list(known))["term_id"].alias("term_ids"),
            F.count("term").alias("n_tokens"),
        )
        .drop("_row")
    )


@dataclass
class EncodedCorpus:
    """A stored corpus: ``frequencies(term, tf)`` of all terms,
    ``vocabulary(term_id, term, tf)`` and ``rows(doc_id, term_ids, n_tokens)``."""

    frequencies: DataFrame
    vocabulary: DataFrame
    rows: DataFrame


def store_encoded_corpus(docs: DataFrame, path: str, size: int = DEFAULT_VOCAB_SIZE) -> EncodedCorpus:
    """Write ``docs(doc_id, tokens)`` as an encoded corpus to the new folder
    ``path``. Terms are counted and ranked once, whatever reads it later."""

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}")

    frequencies = written(term_frequency(docs), "frequencies")
    vocabulary = written(build_vocabulary(frequencies, size), "vocabulary")
    return EncodedCorpus(frequencies, vocabulary, written(encode_terms(docs, vocabulary), "rows"))


def count_vectors(docs: DataFrame, vocab: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Long-form bag of words ``doc_id, term_id, n`` summed over all rows of
    a doc_id; raw counts, unknown tokens ignored."""
    exploded = docs.select("doc_id", F.explode(tokens_col).alias("term"))
    return (
        exploded.join(maybe_broadcast(vocab.select("term", "term_id")), "term")
        .groupBy("doc_id", "term_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def encoded_count_vectors(corpus: EncodedCorpus) -> DataFrame:
    """The rows of :func:`count_vectors`, counted from stored term ids."""
    ids = corpus.rows.select("doc_id", F.explode("term_ids").alias("term_id"))
    return ids.groupBy("doc_id", "term_id").agg(F.count(F.lit(1)).alias("n"))


def corpus_summary(corpus: EncodedCorpus) -> DataFrame:
    """One row: n_docs, n_tokens, n_terms, vocab_size, n_vocab_tokens."""
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    sizes = corpus.rows.agg(
        F.count(F.lit(1)).alias("n_docs"), total("n_tokens").alias("n_tokens"), total(F.size("term_ids")).alias("n_vocab_tokens")
    )
    terms = corpus.frequencies.agg(F.count(F.lit(1)).alias("n_terms"))
    known = corpus.vocabulary.agg(F.count(F.lit(1)).alias("vocab_size"))
    one = F.lit(0).alias("_k")
    return (
        sizes.select("*", one)
        .join(terms.select("*", one), "_k")
        .join(known.select("*", one), "_k")
        .select("n_docs", "n_tokens", "n_terms", "vocab_size", "n_vocab_tokens")
    )


def without_terms(counts: DataFrame, *term_tables: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Drop rows whose term (and ``on`` keys) appear in any of ``term_tables``."""
    on = on or []
    for t in term_tables:
        counts = counts.join(maybe_broadcast(t.select(*on, "term")), [*on, "term"], "left_anti")
    return counts


def without_stopwords(counts: DataFrame, stopwords: DataFrame, min_chars: int = 2) -> DataFrame:
    """Drop the counts of stopwords and of terms shorter than ``min_chars``
    code points. Gives the counts of :func:`filter_tokens`, but tests each
    distinct term once."""
    return without_terms(counts.where(F.length("term") >= min_chars), stopwords)


def top_ranked(counts: DataFrame, value: str, n: int = HOT_TERM_LIMIT, by: list[str] | None = None) -> DataFrame:
    """Rank rows by ``value`` descending then term, keeping ranks 1..n, per
    ``by`` group when given. Global ranking is a bounded top-k; per-group
    ranking is a window that Spark limits per partition before shuffling."""
    order = [F.col(value).desc(), F.col("term").asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return (
            counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select(*by, "rank", "term", value)
        )
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", value
    )


def single_row_report(ranked: DataFrame, render: Column, name: str, count_name: str) -> DataFrame:
    """Fold a bounded ranked table into one reply string in rank order."""
    folded = ranked.agg(F.array_sort(F.collect_list(F.struct("rank", render.alias("item")))).alias("items"))
    return folded.select(
        F.coalesce(F.array_join(F.col("items.item"), ","), F.lit("")).alias(name),
        F.size("items").cast("int").alias(count_name),
    )
