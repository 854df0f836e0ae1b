"""Cut a corpus into shards of nearly equal bytes that keep copies together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.tables import stored

# Atomic groups: ranges of the text hash. Equal texts always fall into one.
GROUPS = 1 << 14
# Documents that one task numbers at a time, on average.
CELL_ROWS = 50_000


def _group(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(GROUPS))


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def _fill(sizes: Column, capacity: Column) -> Column:
    """Fill shards with ``sizes`` in order, each up to ``capacity``. ``cuts``
    holds the groups at which a new shard begins."""
    start = F.struct(F.lit(0).cast("bigint").alias("load"), F.array().cast("array<bigint>").alias("cuts"))

    def put(state: Column, group: Column) -> Column:
        fits = state["load"] + group["bytes"] <= capacity
        return F.struct(
            (group["bytes"] + F.when(fits, state["load"]).otherwise(0)).alias("load"),
            F.when(fits, state["cuts"]).otherwise(F.array_append(state["cuts"], group["group"])).alias("cuts"),
        )

    return F.aggregate(sizes, start, put)["cuts"]


def _smallest_capacity(sizes: Column, shards: int) -> Column:
    """The smallest load a shard must bear so that ``shards`` contiguous runs
    hold all of ``sizes``, by binary search."""
    total = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda a, x: a + x["bytes"])
    largest = F.array_max(F.transform(sizes, lambda x: x["bytes"]))

    def halve(bounds: Column, _: Column) -> Column:
        middle = F.floor((bounds["low"] + bounds["high"]) / 2)
        enough = F.size(_fill(sizes, middle)) < shards
        return F.struct(
            F.when(enough, bounds["low"]).otherwise(middle + 1).alias("low"),
            F.when(enough, middle).otherwise(bounds["high"]).alias("high"),
        )

    # More halves than this the range cannot have: no shard need hold more than
    # an even share and one group.
    even = F.ceil(total / shards)
    bounds = F.struct(F.greatest(largest, even).alias("low"), (even + largest).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(48)), bounds, halve)["high"]


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Add ``shard``, from 0 to ``shards`` - 1, to ``docs(text, ...)``.

    Documents are ordered by a hash of their text and cut into contiguous runs
    whose largest is as small as it can be. The atoms are GROUPS ranges of
    equal hash, so copies of a text stay together, and the shards differ by
    little more than one such range unless one text alone outweighs a shard.
    Null counts as the empty text. Only the sizes of the groups are gathered,
    at most GROUPS rows; the documents are labelled where they are. With fewer
    groups than shards the last shards are empty. An existing column ``shard``
    is replaced.
    """
    sizes = docs.select(_group(F.col("text")).alias("group"), document_bytes(F.col("text")).alias("bytes"))
    groups = stored(sizes.groupBy("group").agg(F.sum("bytes").alias("bytes")), "shard-groups")
    # No documents, no groups: the aggregate is an empty list without cuts.
    ordered = groups.agg(F.array_sort(F.collect_list(F.struct("group", "bytes"))).alias("sizes"))
    solved = ordered.withColumn("capacity", F.coalesce(_smallest_capacity(F.col("sizes"), shards), F.lit(0)))
    cuts = solved.select(_fill(F.col("sizes"), F.col("capacity")).alias("cuts")).first()["cuts"]
    begun = [(_group(F.col("text")) >= cut).cast("int") for cut in cuts]
    return docs.withColumn("shard", sum(begun, F.lit(0)))


def number_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, which numbers the rows of each shard from 0 without gaps.

    ``sharded(doc_id, text_crc32, size, shard)`` is dealt to small cells by a
    hash of the row, so a shard or a text with many rows is numbered by many
    tasks; the counts of the cells before it give each cell its first number.
    """
    sharded = stored(sharded, "shard-rows")
    cells = sharded.count() // CELL_ROWS + 1
    dealt = sharded.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    first = stored(counts.select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")), "shard-cells")
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")) - 1
    return dealt.withColumn("place", place).join(first, ["shard", "cell"]).withColumn("slot", F.col("first") + F.col("place")).drop("cell", "place", "first")
