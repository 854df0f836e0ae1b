"""Token counts of texts, kept in a cache by content and tokenizer."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import stored
from topiclens.llm.texts import chunks

CACHE_SCHEMA = "digest binary, n_tokens bigint, tokenizer string"
# Pieces of text whose counts are remembered within a task.
REMEMBERED = 300_000


def _cut_at_spaces(settings: dict) -> bool:
    """True if a text has as many tokens as its pieces between single spaces,
    each with the space before it: byte-level splitting with its usual
    pattern never joins characters across such a place."""
    split = settings.get("pre_tokenizer") or {}
    return (
        split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        and not settings.get("normalizer")
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"])
    )


def token_counter(content: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """Function that counts the tokens of whole texts, without begin, end or
    other added tokens, truncation or padding. ``content`` is the tokenizer's
    file, ``kind`` its ending: .json or .model."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not _cut_at_spaces(json.loads(content)):
        return whole
    known: dict[str, int] = {}

    def by_piece(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED:
            known.clear()
        # Two spaces in a row can be one token, so such texts stay whole.
        split = [[] if "  " in text else text.split(" ") for text in texts]
        new = list(set().union(*(pieces[1:] for pieces in split)) - known.keys())
        known.update(zip(new, whole([" " + piece for piece in new])))
        first = whole([pieces[0] if pieces else text for pieces, text in zip(split, texts)])
        return [n + sum(map(known.__getitem__, pieces[1:])) for n, pieces in zip(first, split)]

    return by_piece


def _encode(content: bytes, kind: str, version: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = token_counter(content, kind)
        for batch in batches:
            batch = batch.drop_duplicates("digest")  # rows repeated as a whole arrive together
            texts = batch["text"].tolist()
            counts = [n for start, end in chunks(texts) for n in count(texts[start:end])]
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": counts, "tokenizer": version})

    return run


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of ``docs(doc_id, text)``.

    ``tokenizer`` is a tokenizer's file on the driver. ``cache`` is a folder of
    counts by digest of content and tokenizer; it is made if missing, and runs
    may share it. Only contents that it lacks are encoded, once each, and added.
    Null counts as the empty text. A repeated row gets the same count.
    """
    spark = docs.sparkSession
    content = Path(tokenizer).read_bytes()
    version = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def counts() -> DataFrame:
        saved = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return saved.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may have added the same

    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    contents = stored(docs.select("doc_id", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("n_bytes")), "token-contents")
    # One document stands for each missing content, so that copies are neither moved nor encoded.
    missing = contents.groupBy("digest").agg(F.min("doc_id").alias("first_id")).join(counts(), "digest", "left_anti")
    missing = stored(missing.withColumnRenamed("digest", "missing"), "token-misses")
    texts = (
        docs.select("doc_id", text.alias("text"), digest.alias("digest"))
        .join(missing, (F.col("digest") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("digest", "text")
    )
    encoded = texts.mapInPandas(_encode(content, Path(tokenizer).suffix, version), CACHE_SCHEMA).dropDuplicates(["digest"])
    encoded.write.mode("append").parquet(cache)
    return contents.join(counts(), "digest").select("doc_id", "n_bytes", "n_tokens")
