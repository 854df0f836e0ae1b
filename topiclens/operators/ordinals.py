"""Dense 0-based positions in a total order, computed without a
single-partition window.

Rows are range-partitioned and sorted on the order, each partition counts its
rows, a tiny table of per-partition offsets is broadcast back, and a row's
position is its partition's offset plus its index inside the partition. The
sorted frame is checkpointed first, so positions never change when a lost
executor forces a recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.session import checkpointed


def assign_ordinals(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    group: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based rank of each row in ``order``, restarting per
    ``group`` when given. ``order`` must be total (end it with a unique key).
    A hot group is spread over many range partitions, so no task holds it
    whole."""
    group = group or []
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g) for g in group] + list(order)
    ranged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ranged = checkpointed(ranged)
    stats = ranged.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    # Offsets over at most (partitions x groups) rows.
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    ) if group else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_pid", *group, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), ["_pid", *group])
        .withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first")).cast("long"))
        .drop("_pid", "_rid", "_first", "_offset")
    )
