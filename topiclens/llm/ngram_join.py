"""Similarity join of texts on their word n-grams: MinHash banding finds
candidates, full n-gram sets decide."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.components import connected_components, label_nodes
from topiclens.llm.tables import stored
from topiclens.llm.texts import SPREAD, chunks, fold_table, mix, ngrams, word_hashes
from topiclens.session import spread

# Texts compared with each other in one task.
TILE = 512


def choose_bands(similarity: float, recall: float = 0.999, most_hashes: int = 320) -> tuple[int, int]:
    """Bands and rows for which a pair at exactly ``similarity`` shares a band
    with probability ``recall`` or more. Among the choices that need at most
    ``most_hashes`` hash functions, the one with most rows has the fewest
    false candidates."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1) if similarity < 1 else (1, 1)
    for rows in range(2, most_hashes + 1):
        bands = 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def _fingerprints(n: int, bands: int, rows: int):
    """Task function: text -> digest of its word sequence, band hashes and
    number of different n-grams."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = fold_table()
        rng = np.random.default_rng(7)
        factor = rng.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
        shift = rng.integers(0, 1 << 32, bands * rows, np.uint32)
        row_factor = rng.integers(0, 1 << 63, rows, np.uint64) * np.uint64(2) + np.uint64(1)
        band_shift = mix(np.arange(1, bands + 1, dtype=np.uint64) * SPREAD[0])
        for batch in batches:
            texts = batch.pop("text").fillna("").tolist()
            nodes, hashes, sizes = [], [], []
            for start, end in chunks(texts):
                for words in word_hashes(texts[start:end], table):
                    if not len(words):
                        nodes.append(None)
                        hashes.append(None)
                        sizes.append(0)
                        continue
                    nodes.append(blake2b(words.tobytes(), digest_size=16).digest())
                    grams = np.unique(ngrams(words, n))
                    sizes.append(len(grams))
                    grams = (grams >> np.uint64(32)).astype(np.uint32)
                    low = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
                    for i in range(0, len(grams), 1024):
                        low = np.minimum(low, (grams[i : i + 1024, None] * factor + shift).min(axis=0))
                    banded = (low.reshape(bands, rows).astype(np.uint64) * row_factor).sum(axis=1, dtype=np.uint64)
                    hashes.append(mix(banded + band_shift).view(np.int64))
            yield batch.assign(node=nodes, bands=hashes, grams=sizes)

    return run


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the pairwise intersections of sets of n-gram hashes."""
    common = np.zeros((len(sets), len(sets)))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[lo:hi], column[lo:hi] - start] = 1
        common += part @ part.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def _verify(n: int, similarity: float):
    """Task function: the links among the texts of one tile. A tile with two
    sides compares one with the other only. Returns, for each text with
    links, the documents that it links with here and the first text of its
    connected part."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        table = fold_table()
        texts = tile["text"].fillna("").tolist()
        words = [w for a, b in chunks(texts) for w in word_hashes(texts[a:b], table)]
        # Under a repeated doc_id other texts arrive as well: only the one that was asked for counts.
        own = [blake2b(w.tobytes(), digest_size=16).digest() == bytes(k) for w, k in zip(words, tile["node"])]
        tile = tile[own].reset_index(drop=True)
        keep = ~tile.duplicated(["node", "side"])
        words = [w for w, mine in zip(words, own) if mine]
        words = [w for w, k in zip(words, keep) if k]
        tile = tile[keep].reset_index(drop=True)
        if len(tile) < 2:
            return pd.DataFrame({"node": [], "links": [], "root": []})
        sets = [np.unique(ngrams(w, n)) for w in words]
        common = _intersections(sets)
        size = np.diag(common)
        linked = common >= similarity * (size[:, None] + size - common) - 1e-9
        side = tile["side"].to_numpy()
        linked &= (side[:, None] != side) if (side > 0).any() else ~np.eye(len(side), dtype=bool)
        links = linked @ tile["copies"].to_numpy(np.float64)
        root = np.arange(len(tile))
        while True:  # the smallest number reaches every text that is linked with it
            lower = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        node = tile["node"].to_numpy()
        return pd.DataFrame({"node": node, "links": links.astype(np.int64), "root": node[root]})[links > 0]

    return run


def _tiles(members: DataFrame, similarity: float) -> DataFrame:
    """Deal ``members(component, node, grams, ...)`` to tiles so that every
    pair of a component that can reach ``similarity`` meets in one tile.

    Small components share tiles. A large one is cut by n-gram count, since
    sets whose sizes differ more than the similarity allows cannot match, and
    each size class into blocks, which are compared two by two.
    """
    count = members.groupBy("component").agg(F.count("*").alias("members"))
    members = members.join(stored(count, "ngram-members"), "component")
    small = members.where(F.col("members") <= TILE // 2)
    packs = max(1, small.count() // (TILE // 2))
    small = small.withColumns({"tile": F.pmod(F.xxhash64("component"), F.lit(packs)).cast("string"), "side": F.lit(0)})

    large = members.where(F.col("members") > TILE // 2)
    step = 1e-6 - math.log(similarity)  # a little wider than the ratio allowed, against rounding
    large = large.withColumn("size", F.floor(F.log(F.col("grams")) / step))
    blocks = large.groupBy("component", "size").agg(F.ceil(F.count("*") / (TILE // 2)).alias("blocks"))
    blocks = stored(blocks, "ngram-blocks")
    above = blocks.select("component", (F.col("size") - 1).alias("size"), F.col("blocks").alias("above"))
    below = blocks.select("component", (F.col("size") + 1).alias("size"), F.col("blocks").alias("below"))
    plan = blocks.join(above, ["component", "size"], "left").join(below, ["component", "size"], "left")
    large = large.join(stored(plan, "ngram-plan"), ["component", "size"])
    large = large.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))

    def pair(size, block, other_size, other_block, side):
        return F.struct(
            F.concat_ws("/", F.hex("component"), size, block, other_size, other_block).alias("tile"),
            side.alias("side"),
        )

    size, block = F.col("size"), F.col("block")
    numbers = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n - 1)).otherwise(F.array().cast("array<bigint>"))
    same = F.transform(
        numbers(F.col("blocks")),
        lambda x: pair(size, F.least(x, block), size, F.greatest(x, block),
                       F.when(x == block, 0).when(block < x, 1).otherwise(2)),
    )
    up = F.transform(numbers(F.coalesce("above", F.lit(0))), lambda x: pair(size, block, size + 1, x, F.lit(1)))
    down = F.transform(numbers(F.coalesce("below", F.lit(0))), lambda x: pair(size - 1, x, size, block, F.lit(2)))
    large = large.withColumn("at", F.explode(F.concat(same, up, down))).withColumns({"tile": F.col("at.tile"), "side": F.col("at.side")})
    columns = ["tile", "side", "node", "doc_id", "copies"]
    return small.select(columns).unionByName(large.select(columns))


def ngram_links(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Group ``docs(doc_id, text)`` by Jaccard similarity of word ``n``-grams.

    Returns a row per document: ``doc_id``; ``class_id``, the smallest doc_id
    that links lead to, the document itself included; ``n_links``, the other
    documents at ``similarity`` or more.

    Words are runs of letters and digits in lower case. A text of fewer than
    ``n`` words has one n-gram, all of it. Null texts and texts without words
    link with nothing. Documents of equal words form one node of the graph
    from the start, so copies are never compared with each other. Repeated
    rows count as documents of their own. Null doc_ids come last in a class.
    """
    bands, rows = choose_bands(similarity, recall)
    marked = stored(
        spread(docs.select("doc_id", "text"))
        .mapInPandas(_fingerprints(n, bands, rows), "doc_id bigint, node binary, bands array<bigint>, grams bigint"),
        "ngram-marks",
    )
    nodes = stored(
        marked.where("node is not null").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("grams").alias("grams")),
        "ngram-nodes",
    )
    # One fingerprint a node suffices; a repeated doc_id only repeats a row.
    band = (
        marked.join(nodes, (marked.node == nodes.node) & marked.doc_id.eqNullSafe(nodes.doc_id), "left_semi")
        .select("node", F.explode("bands").alias("band"))
    )
    shared = stored(
        band.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .where(F.col("first") != F.col("last")).select("band", "first"),
        "ngram-bands",
    )
    candidates = band.join(shared, "band").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    members = stored(connected_components(candidates).withColumnRenamed("root", "component").join(nodes, "node"), "ngram-candidates")
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text is not null")
    tiles = _tiles(members, similarity)
    found = stored(
        tiles.join(texts, F.col("doc_id").eqNullSafe(F.col("id")))
        .select("tile", "side", "node", "copies", "text")
        .groupBy("tile").applyInPandas(_verify(n, similarity), "node binary, links bigint, root binary"),
        "ngram-found",
    )
    labelled = label_nodes(nodes.withColumnRenamed("doc_id", "id"), found)
    return marked.join(labelled, "node", "left").select(
        "doc_id",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def first_of_each_class(docs: DataFrame, similarity: float = 0.8, n: int = 5) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` without near duplicates: one row
    of each class of :func:`ngram_links` stays, as it is.

    Rows are told apart by a hash of doc_id and text, so null and repeated
    doc_ids do no harm. Texts without words stay, all of them.
    """
    columns, row = docs.columns, F.xxhash64("doc_id", "text")
    # The row travels whole in one struct, whatever its columns are called.
    docs = docs.select("doc_id", "text", F.struct(*columns).alias("row"))
    links = stored(ngram_links(docs.select(row.alias("doc_id"), "text"), similarity, n), "ngram-links")
    dropped = links.where("doc_id <> class_id").select(F.col("doc_id").alias("dropped_row"))
    kept = docs.join(dropped, row == F.col("dropped_row"), "left_anti")
    # Rows that are repeated as a whole share a hash: one of them stays.
    repeated = links.where("doc_id = class_id and n_links > 0").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    repeated = stored(repeated.select(F.col("doc_id").alias("repeated_row")), "ngram-repeated")
    if repeated.isEmpty():
        return kept.select("row.*")
    match = row == F.col("repeated_row")
    once = kept.join(repeated, match).dropDuplicates(["repeated_row"]).drop("repeated_row")
    return kept.join(repeated, match, "left_anti").unionByName(once).select("row.*")
