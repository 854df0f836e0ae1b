"""Session helpers shared by the jobs: table paths, shared scratch folders and
size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a side table that a job may collect or broadcast.
# Stopword lists, blocklists, lexicons and topic tables sit far below it;
# above it the jobs switch to shuffle joins.
BROADCAST_ROW_LIMIT = 2_000_000


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting points at shared storage and is used as is. Where
    it is unset, a new folder in the session's warehouse takes its place, which
    the driver and all executors share as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/topiclens-{uuid.uuid4().hex[:12]}"
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some deployments refuse core settings at run time; the
            # context's checkpoint folder below is what checkpoints use.
            pass
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/topiclens-runs/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage,
    so that a lost executor never recomputes a nondeterministic stage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_count(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> int:
    """Row count of ``df``, reading at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count()


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows and may be broadcast."""
    return bounded_count(df, limit) <= limit


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a side table whose row count was checked; otherwise
    the plain frame, which the planner joins by shuffle."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work.

    Large inputs already arrive in many splits and are returned unchanged;
    an input read as fewer partitions than the default parallelism (a small
    file, one row group) is redistributed round-robin, so one task does not
    carry all of it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
