"""Corpus jobs: parsing the keyed corpus and stopword and lexicon files,
preparing article tokens, corpus statistics and hot-term reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import extract_text, multilingual_tokens
from topiclens.operators import articles as art
from topiclens.operators import terms
from topiclens.plans import inputs
from topiclens.operators.store import file_state
from topiclens.session import read_table, scratch_dir, spread, table_path
from topiclens.sources import corpus

# Corpora encoded in this session, by the state of their input files.
_ENCODED: dict = {}


def load_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stopword terms of the stopword file."""
    return inputs.stopwords(spark, base)


def load_lexicon(spark: SparkSession, base: str) -> DataFrame:
    """Distinct segmentation dictionary terms with their largest frequency."""
    return inputs.lexicon(spark, base)


def _keyed_corpus(spark: SparkSession, base: str):
    return corpus.parse_keyed_corpus(inputs.segmented_lines(spark, base))


def parse_keyed_corpus(spark: SparkSession, base: str, rejects_path: str | None = None) -> DataFrame:
    """Token lists of the keyed corpus; malformed lines are written, with
    their reason, to ``rejects_path`` (a new run folder by default)."""
    accepted, rejected = _keyed_corpus(spark, base)
    rejected.write.mode("overwrite").parquet(rejects_path or scratch_dir(spark, "keyed-corpus-rejects"))
    return accepted


def keyed_corpus_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Keyed corpus lines that are not accepted, with the first reason."""
    return _keyed_corpus(spark, base)[1]


def corpus_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Keyed corpus rows with one-character tokens and stopwords removed."""
    accepted, _ = _keyed_corpus(spark, base)
    return terms.filter_tokens(accepted, inputs.stopwords(spark, base))


def filter_corpus_tokens(spark: SparkSession, base: str) -> DataFrame:
    return corpus_tokens(spark, base)


def term_frequency(spark: SparkSession, base: str) -> DataFrame:
    counts = terms.term_frequency(_keyed_corpus(spark, base)[0])
    return terms.without_stopwords(counts, inputs.stopwords(spark, base))


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    counts = terms.document_frequency(_keyed_corpus(spark, base)[0])
    return terms.without_stopwords(counts, inputs.stopwords(spark, base))


def vocabulary(spark: SparkSession, base: str, size: int = terms.DEFAULT_VOCAB_SIZE) -> DataFrame:
    return terms.build_vocabulary(term_frequency(spark, base), size)


def build_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The 100,000 most frequent corpus terms with dense 0-based ids."""
    return vocabulary(spark, base)


def vocabulary_text_round_trip(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the vocabulary as ``(term,id)`` lines and read it back."""
    path = path or scratch_dir(spark, "vocabulary-text")
    corpus.write_vocabulary_text(vocabulary(spark, base), path)
    return corpus.read_vocabulary_text(spark, path)


def encoded_corpus(spark: SparkSession, base: str) -> terms.EncodedCorpus:
    """The filtered corpus as vocabulary ids. It is written once for all jobs of
    a session that read it, and again when an input file changes."""
    inputs_now = tuple(file_state(spark, table_path(base, t)) for t in ("segmented_lines", "stopword_lines"))
    key = (spark.sparkContext.applicationId, inputs_now)
    if key not in _ENCODED:
        _ENCODED[key] = terms.store_encoded_corpus(corpus_tokens(spark, base), scratch_dir(spark, "encoded-corpus"))
    return _ENCODED[key]


def encode_terms(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary ids of every corpus row's tokens, in order."""
    return encoded_corpus(spark, base).rows.select("doc_id", "term_ids")


def count_vectors(spark: SparkSession, base: str) -> DataFrame:
    """How often each document holds each vocabulary term."""
    return terms.encoded_count_vectors(encoded_corpus(spark, base))


def corpus_summary(spark: SparkSession, base: str) -> DataFrame:
    """Numbers of documents, tokens and terms, in all and in the vocabulary."""
    return terms.corpus_summary(encoded_corpus(spark, base))


def extract_article_text(spark: SparkSession, base: str) -> DataFrame:
    return art.extract_article_text(inputs.articles(spark, base, "article_id", "app_id", "content"))


def extract_page_text(spark: SparkSession, base: str) -> DataFrame:
    """Plain text of the raw web pages, by the article extraction rules."""
    pages = spread(read_table(spark, base, "pages"))
    return pages.where(F.col("html").isNotNull()).select(
        "page_id", "url", extract_text(F.col("html")).alias("text")
    )


def keyed_corpus_lines(tokens: DataFrame) -> DataFrame:
    """``id,token token …`` lines of a token table."""
    return tokens.select(
        F.concat(F.col("doc_id").cast("string"), F.lit(","), F.array_join("tokens", " ")).alias("value")
    )


def segment_articles(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean segmented tokens per article. The tokens are written once as
    Parquet and the keyed corpus text is written from them."""
    out = out_dir or scratch_dir(spark, "segmented-articles")
    tokens = art.segment_articles(
        inputs.articles(spark, base, "article_id", "app_id", "content"), inputs.lexicon(spark, base)
    )
    tokens.write.mode("overwrite").parquet(f"{out}/tokens")
    stored = spark.read.parquet(f"{out}/tokens")
    keyed_corpus_lines(stored).write.mode("overwrite").text(f"{out}/keyed_corpus")
    return stored


def clean_article_tokens(spark: SparkSession, base: str) -> DataFrame:
    return art.clean_article_tokens(
        inputs.articles(spark, base, "article_id", "app_id", "content"),
        inputs.lexicon(spark, base),
        inputs.stopwords(spark, base),
    )


def _keyword_corpus(spark: SparkSession, base: str, weight: int = 1) -> DataFrame:
    return art.prepare_keyword_corpus(
        inputs.articles(spark, base, "article_id", "app_id", "content", "keywords"),
        inputs.lexicon(spark, base),
        weight,
    )


def prepare_keyword_corpus(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Content plus editorial keyword tokens per article, without tokens that
    hold ASCII letters, digits or commas; also written as one line each."""
    out = out_dir or scratch_dir(spark, "keyword-corpus")
    _keyword_corpus(spark, base).write.mode("overwrite").parquet(f"{out}/tokens")
    stored = spark.read.parquet(f"{out}/tokens")
    # Keywords may hold line breaks, which would cut an article's line.
    line = F.translate(F.array_join("tokens", " "), "\r\n", "  ")
    stored.select(line.alias("value")).write.mode("overwrite").text(f"{out}/lines")
    return stored


def keyword_weighted_term_frequency(spark: SparkSession, base: str, weight: int = 10) -> DataFrame:
    """Term frequency with editorial keywords appended ``weight`` times."""
    counts = terms.term_frequency(_keyword_corpus(spark, base, weight))
    return terms.without_stopwords(counts, inputs.stopwords(spark, base))


def _hot_term_df(spark: SparkSession, base: str, by: list[str] | None = None) -> DataFrame:
    counts = terms.document_frequency(_keyword_corpus(spark, base), by=by)
    return terms.without_stopwords(counts, inputs.stopwords(spark, base))


def hot_terms(spark: SparkSession, base: str, n: int = terms.HOT_TERM_LIMIT) -> DataFrame:
    """The ``n`` terms found in the most articles, minus stopwords and every
    app's blocklist: ``rank, term, df``."""
    df = terms.without_terms(_hot_term_df(spark, base), inputs.blocked_terms(spark, base))
    return terms.top_ranked(df, "df", n)


def hot_terms_report(spark: SparkSession, base: str) -> DataFrame:
    """Hot terms as one ``term:df,term:df,…`` reply string."""
    ranked = hot_terms(spark, base)
    item = F.concat("term", F.lit(":"), F.col("df").cast("string"))
    return terms.single_row_report(ranked, item, "report", "n_terms")


def hot_terms_by_app(spark: SparkSession, base: str, n: int = terms.HOT_TERM_LIMIT) -> DataFrame:
    """Per app, its ``n`` hot terms minus that app's own blocklist."""
    df = terms.without_terms(
        _hot_term_df(spark, base, by=["app_id"]), inputs.blocked_terms(spark, base, per_app=True), on=["app_id"]
    )
    return terms.top_ranked(df, "df", n, by=["app_id"])


def hot_terms_multilingual(spark: SparkSession, base: str, n: int = terms.HOT_TERM_LIMIT) -> DataFrame:
    """Hot terms over the multilingual documents with the script-neutral
    cleaning profile."""
    docs = spread(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", multilingual_tokens(F.col("text")).alias("tokens")
    )
    df = terms.without_stopwords(terms.document_frequency(docs), inputs.stopwords(spark, base))
    df = terms.without_terms(df, inputs.blocked_terms(spark, base))
    return terms.top_ranked(df, "df", n)
