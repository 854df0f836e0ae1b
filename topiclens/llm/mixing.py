"""Mix sources to target weights: weighted sampling of whole documents up to a
word budget for each source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.tables import stored

# Most often that a mix repeats one document.
MOST_COPIES = 3
# Pieces of the key range whose words are added up before any sorting.
PIECES = 4096
# How often the sample goes on past a document that is too long for its budget.
ROUNDS = 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def plain_prose(text: Column, words: Column) -> Column:
    """Quality weight from 0.5 to 1: highest at six characters a word, lower
    for texts of fragments, symbols or unbroken strings."""
    distance = F.abs(F.length(text) / F.greatest(words, F.lit(1)) - 7) / 7
    return F.coalesce(F.lit(0.5) + F.lit(0.5) / (1 + distance), F.lit(0.5))


def sampling_key(words: Column, seed: int) -> Column:
    """Exponential key of weighted sampling, scaled by document quality and
    mapped to the range from 0 to 1, which keeps its order."""
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11)
    exponential = -F.log((hashed + 0.5) / float(1 << 53)) / plain_prose(F.col("text"), words)
    return 1 - F.exp(-exponential)


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the rows of ``sources`` the weights in turn, by ``source`` in code
    point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target``, the words to take, to ``sources(source, source_size,
    weight)``, a table with one row per source.

    The sources share the total of all sizes by weight. None gets more than
    MOST_COPIES times its size; the others share the excess by weight until
    none is above. Sorted by cap over weight, the capped sources come first,
    so running sums find them in one pass.
    """
    cap = F.col("source_size") * MOST_COPIES
    everywhere = Window.partitionBy()
    earlier = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    ranked = sources.withColumn("ratio", cap / F.col("weight")).withColumn("level", left / weight_left)
    free = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level"))).over(everywhere)["level"]
    target = F.when(F.col("ratio") > F.col("level"), F.col("weight") * free).otherwise(cap)
    return ranked.withColumn("target", target.cast("double")).drop("ratio", "level")


def _taken(state: str) -> Column:
    """True for the keys that a round took: those before the piece in which it
    ended, and those in it up to its end."""
    return (F.col("key") < F.col(f"{state}.start")) | (F.col("key") <= F.col(f"{state}.end"))


def _round(keyed: DataFrame, budgets: DataFrame, number: int) -> DataFrame:
    """Take documents in the order of their keys for as long as they fit what is
    left of each source's budget, passing over those that never will.

    Adds ``round<number>`` to ``budgets``: where the round ends and ``left``, the
    words that were left before it. Words are first added up by piece of the
    key range, so only the piece in which a budget ends is sorted by document."""
    piece = F.floor(F.col("key") * PIECES)
    open_to = keyed.join(budgets, F.col("source").eqNullSafe(F.col("of"))).where("size <= left and size > 0")
    if number:
        open_to = open_to.where(~_taken(f"round{number - 1}"))
    before = Window.partitionBy("of").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        open_to.groupBy("of", "left", piece.alias("piece")).agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where("before < left")
        .groupBy("of").agg(F.max(F.struct("piece", "before")).alias("last"))
    )
    last = stored(last.select(F.col("of").alias("ending"), "last.*"), "mix-pieces")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("key").rangeBetween(Window.unboundedPreceding, 0))
    ends = (
        open_to.join(last, F.col("of").eqNullSafe(F.col("ending")) & (piece == F.col("piece")))
        .withColumn("upto", upto)
        .groupBy("ending", "piece", "before")
        .agg(F.max(F.when(F.col("upto") <= F.col("left"), F.struct("key", "upto"))).alias("end"))
        .select("ending", F.coalesce("end.upto", "before").alias("words"), F.struct(
            (F.col("piece") / PIECES).alias("start"), F.coalesce("end.key", F.lit(-1.0)).alias("end")
        ).alias("reached"))
    )
    # Where nothing more fits, a round ends where the one before it did.
    idle = F.struct(F.lit(0.0).alias("start"), F.lit(-1.0).alias("end")) if not number else F.col(f"round{number - 1}")
    reached = F.coalesce("reached", F.struct(idle["start"].alias("start"), idle["end"].alias("end")))
    state = F.struct(reached["start"].alias("start"), reached["end"].alias("end"), F.col("left").alias("left"))
    result = budgets.join(ends, F.col("of").eqNullSafe(F.col("ending")), "left").withColumn(f"round{number}", state)
    return stored(result.withColumn("left", F.col("left") - F.coalesce("words", F.lit(0))).drop("ending", "words", "reached"), "mix-round")


def _sampled() -> Column:
    """True for the documents that some round, or the last pick, takes."""
    taken, earlier = F.col("key").eqNullSafe(F.col("closing")), F.lit(False)
    for number in range(ROUNDS):
        here = _taken(f"round{number}")
        taken = taken | (here & ~earlier & (F.col("size") <= F.col(f"round{number}.left")))
        earlier = earlier | here
    return taken


def _budgets(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source the complete epochs and where each round of the last,
    partial one ends, and ``closing``, the key of one more document."""
    plan = targets.withColumn("epochs", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0))))
    left = F.col("target") - F.col("epochs") * F.col("source_size")
    budgets = stored(plan.select(F.col("source").alias("of"), "source_size", "target", "epochs", left.alias("left")), "mix-plan")
    for number in range(ROUNDS):
        budgets = _round(keyed, budgets, number)
    # The last document is the one whose size comes closest to what is left.
    budgets = budgets.withColumn("closing", F.lit(None).cast("double"))
    miss = F.abs(F.col("size") - F.col("left"))
    closing = (
        keyed.join(budgets, F.col("source").eqNullSafe(F.col("of"))).where(miss < F.col("left"))
        .where(~_sampled())
        .groupBy(F.col("of").alias("closed")).agg(F.min(F.struct(miss.alias("miss"), F.col("key"))).alias("last"))
    )
    return budgets.join(closing, F.col("of").eqNullSafe(F.col("closed")), "left").withColumn("closing", F.col("last.key")).drop("closed", "last", "left")


def mix_sources(
    docs: DataFrame, weights: Callable[[DataFrame], DataFrame] = rotating_weights, seed: int = 17
) -> DataFrame:
    """Decide how often a mix takes each of ``docs(doc_id, text, source, ...)``.

    Adds ``mix``, a struct of ``size`` (words of the document), ``source_size``,
    ``target`` (words wanted from its source) and ``copies``. ``weights`` adds
    a column of that name to a table with a row for each source.

    A source is taken whole as often as it fits its target. The rest of the
    target is a sample without replacement: documents in the order of
    exponential keys scaled by quality for as long as they fit the budget. Those
    too long for what is left are passed over, ROUNDS times at most, then one
    more document comes closest to the rest. Keys depend on the row and ``seed`` alone, so reruns agree and repeated rows
    share their fate. Null texts have no words. A null source is a source like
    any other. A column ``mix`` is replaced. Texts stay where they are; only keys and sizes are shuffled.
    """
    size = word_count(F.col("text"))
    keyed = docs.select("source", size.alias("size"), "doc_id", "text")
    keyed = stored(keyed.select("source", "size", sampling_key(F.col("size"), seed).alias("key")), "mix-keys")
    sizes = weights(keyed.groupBy("source").agg(F.sum("size").alias("source_size")))
    budgets = stored(_budgets(keyed, stored(source_targets(sizes), "mix-targets")), "mix-budgets")

    # The row travels whole in one struct, whatever its columns are called.
    key = sampling_key(F.col("size"), seed)
    rows = docs.select("doc_id", "text", "source", size.alias("size"), F.struct(*[c for c in docs.columns if c != "mix"]).alias("row"))
    copies = F.col("epochs") + _sampled().cast("bigint")
    return rows.withColumn("key", key).join(budgets, F.col("source").eqNullSafe(F.col("of"))).select(
        "row.*", F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix")
    )
