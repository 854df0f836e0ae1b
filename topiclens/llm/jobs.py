"""Training-data jobs over a folder of Parquet tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm.decontaminate import benchmark_passages
from topiclens.llm.fill_middle import fill_middle, framed, text_digests
from topiclens.llm.html_text import visible_text
from topiclens.llm.licenses import licenses
from topiclens.llm.mixing import mix_sources
from topiclens.llm.ngram_join import ngram_links
from topiclens.llm.sharding import document_bytes, number_slots, shard_documents
from topiclens.llm.tables import stored
from topiclens.llm.token_counts import count_tokens
from topiclens.llm.toxicity import toxicity, train_field
from topiclens.llm.url_filter import judge_urls
from topiclens.llm.vector_join import vector_links
from topiclens.llm.warc import read_archive, resolve_revisits, write_archive
from topiclens.llm.whitening import whiten
from topiclens.session import checkpoint_root, read_table, scratch_dir, spread


# What is known of some hosts and paths: the longest rule that fits decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Phrases that name a licence, whatever the signature rules find.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, with the
    weights 1, 2, 3 dealt to the sources in turn."""
    taken = (F.col("mix.copies") * F.col("mix.size")).alias("taken")
    return mix_sources(read_table(spark, base_dir, "documents")).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)


def shard_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in eight shards of nearly equal bytes."""
    docs = read_table(spark, base_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = shard_documents(docs).select(
        "doc_id", document_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "shard"
    )
    return number_slots(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def link_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word n-grams, Jaccard
    similarity of 0.8 or more."""
    return ngram_links(read_table(spark, base_dir, "documents"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of four fifths
    of them."""
    docs = read_table(spark, base_dir, "documents")
    field = train_field(docs, read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))))
    return spread(docs.select("doc_id", "text")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), field).alias("found")
    ).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans"
    )


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages that documents hold, one row per document and item."""
    docs = spread(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to a WARC archive that holds each payload once, and
    list its records as read back."""
    path = scratch_dir(spark, "page-archive")
    write_archive(read_table(spark, base_dir, "pages"), path)
    return resolve_revisits(read_archive(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def count_document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``. The default
    tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names. All
    runs share a cache of counts beside the session's checkpoints."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, base_dir, "documents"), tokenizer, f"{checkpoint_root(spark)}/topiclens-token-cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def link_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings, cosine 0.95 or more."""
    return vector_links(read_table(spark, base_dir, "embeddings"))


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def render_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every page."""
    pages = spread(read_table(spark, base_dir, "pages").select("page_id", "html"))
    return pages.select("page_id", visible_text(F.col("html")).alias("text"))


def whiten_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight whitened principal components of every embedding whose entries
    are all finite, on a grid of 1024 steps a unit. ``deviation`` is null where
    it exceeds a long."""
    known = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    # Entries beyond the grid's range count as its edge.
    edge = float(1 << 40)
    place = lambda c: F.floor(F.greatest(F.lit(-edge), F.least(F.lit(edge), c.cast("double") * 1024))) + 100_000
    grid = read_table(spark, base_dir, "embeddings").where(known).select(F.col("vec_id").alias("id"), F.transform("embedding", place).alias("vec"))
    return whiten(grid).withColumn("deviation", F.expr("try_cast(deviation as bigint)")).withColumnRenamed("id", "vec_id")


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names, and where its licence phrases stand.
    ``score`` is the weight of the surest sign."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    docs = spread(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    found = docs.select("doc_id", licenses(F.col("text"), LICENSE_PHRASES).alias("found")).select("doc_id", "found.*")
    weights = F.concat("phrases.weight", "signatures.weight", F.array(F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").cast("bigint").alias("first_word"), F.array_max("phrases.start").cast("bigint").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "signatures.label")).alias("labels"),
        F.array_max(weights).alias("score"), "signatures",
    )


def rearrange_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange half of all documents for filling in a middle; digests of what
    comes out and of the original text rebuilt from it."""
    docs = spread(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    rows = fill_middle(stored(framed(docs), "text-frames"))
    return rows.select("doc_id", "n", "form", "arranged.*").select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", text_digests("frames", "form").alias("digest")
    ).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.col("digest.output").alias("output_sha256"), F.col("digest.restored").alias("restored_sha256"),
    )
