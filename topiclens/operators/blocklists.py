"""Per-app keyword blocklists and whole-list replacement requests.

An update replaces its app's entire list with the distinct non-empty
comma-separated elements of ``terms`` (kept exactly); a null ``terms`` is
rejected. Only each app's latest applied update decides its final list, so
the final lists come from a grouped max, not a sequential replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def initial_lists(blocked_terms: DataFrame) -> DataFrame:
    """Distinct ``app_id, term`` with a non-null, non-empty term."""
    return (
        blocked_terms.where(F.col("term").isNotNull() & (F.col("term") != ""))
        .select("app_id", "term")
        .distinct()
    )


def update_terms(terms) -> F.Column:
    """Distinct non-empty elements of a comma-separated list, unchanged."""
    return F.array_distinct(F.filter(F.split(terms, ",", -1), lambda t: t != ""))


def latest_applied(updates: DataFrame) -> DataFrame:
    """Per app, the latest update with non-null terms: ``app_id, received_at,
    update_id, terms``."""
    latest = updates.where(F.col("terms").isNotNull()).groupBy("app_id").agg(
        F.max(F.struct("received_at", "update_id", "terms")).alias("u")
    )
    return latest.select("app_id", "u.received_at", "u.update_id", "u.terms")


def apply_latest(lists: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace the lists of apps that have a latest update."""
    kept = lists.join(latest.select("app_id"), "app_id", "left_anti")
    replaced = latest.select("app_id", F.explode(update_terms(F.col("terms"))).alias("term"))
    return kept.unionByName(replaced)


def replace_blocklists(blocked_terms: DataFrame, updates: DataFrame) -> DataFrame:
    return apply_latest(initial_lists(blocked_terms), latest_applied(updates))


def update_receipts(blocked_terms: DataFrame, updates: DataFrame) -> DataFrame:
    """``update_id, app_id, detail, n_terms`` for every update in
    (received_at, update_id) order per app; a rejected update keeps the size
    left by the last applied one (or the initial list)."""
    start = initial_lists(blocked_terms).groupBy("app_id").agg(F.count(F.lit(1)).alias("_start"))
    applied = F.col("terms").isNotNull()
    sized = updates.select(
        "update_id",
        "app_id",
        "received_at",
        F.when(applied, "1").otherwise("0").alias("detail"),
        F.when(applied, F.size(update_terms(F.col("terms")))).alias("_size"),
    )
    w = Window.partitionBy("app_id").orderBy("received_at", "update_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sized.join(start, "app_id", "left").select(
        "update_id",
        "app_id",
        "detail",
        F.coalesce(F.last("_size", ignorenulls=True).over(w), F.col("_start"), F.lit(0)).cast("int").alias("n_terms"),
    )
