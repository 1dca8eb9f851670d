"""Session helpers: a tuned local session, the shared work folder, lineage cuts
and size-checked broadcasts.

Every job that keeps intermediate or result tables writes them below the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage (HDFS, S3, a shared mount) so that a lost executor never takes
a materialised table with it. Only a local-mode session without that setting
gets a fresh private folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Effect, catalogue and level tables at or under this many rows, and this
# many estimated bytes, are broadcast to every task; larger ones are joined
# by a shuffle, where adaptive execution can still split skewed partitions.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "reelstats"
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from measured sizes, coalesces small
    shuffle partitions and splits skewed ones, so ``shuffle_partitions`` is
    an upper bound to start from: on a cluster, size it to about the largest
    shuffle's bytes divided by 128 MB (thousands for a 100 TB rating log), or
    leave it unset to keep the cluster's own setting. ``master`` is left to
    the launcher when not given; a local master without a partition count
    gets one per core. The UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions is None and master and master.startswith("local"):
        shuffle_partitions = os.cpu_count() or 8
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables, from the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    A local-mode session without one gets a fresh private folder, which is
    then set as its checkpoint folder; any other session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3 or a shared mount) "
            "for checkpoints and materialised tables"
        )
    root = tempfile.mkdtemp(prefix="reelstats-checkpoints-")
    sc.setCheckpointDir(root)  # a running session doesn't let spark.checkpoint.dir be set
    return sc.getCheckpointDir() or root


def job_folder(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable folder for one job's written tables.

    The same job over the same input folder always lands in the same place,
    so a rerun overwrites its own results instead of adding new copies.
    """
    key = hashlib.sha1((source or "").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/reelstats/{job}/{key}"


def scratch_folder(spark: SparkSession, name: str = "tmp") -> str:
    """A fresh folder below the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark)}/reelstats/scratch/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back.

    The returned DataFrame starts at the written files, so its plan no longer
    carries the lineage that produced them, and a lost executor only costs
    re-reading shared files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str = "tmp") -> DataFrame:
    """Cut the lineage of ``df`` by writing it to a fresh shared folder."""
    return write_table(df, scratch_folder(df.sparkSession, name))


def spread_over_tasks(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the session's default parallelism.

    A table stored as one small file (or one Parquet row group) is scanned
    by one task, and so is every stage before its first shuffle. When ``df``
    has fewer partitions than the cluster has task slots, its rows are hash
    partitioned on all columns into that many partitions; copies of a row
    land together, so the spread is deterministic under task retries. Input
    that already has enough partitions, as large tables always do, is
    returned unchanged and no shuffle is added.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *df.columns)


def _size_aggregates(df: DataFrame) -> list:
    """Aggregates ``n`` (rows) and ``b`` (estimated bytes) over ``df``.

    A string or binary value counts its byte length, any other value 8
    bytes. Titles hundreds of words long make a catalogue large at a modest
    row count, so a broadcast is bounded by both.
    """
    widths = []
    fixed = 0
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            widths.append(F.coalesce(F.octet_length(df[field.name]), F.lit(0)))
        else:
            fixed += 8
    width = F.lit(fixed).cast("long")
    for w in widths:
        width = width + w
    return [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("b")]


def table_size(df: DataFrame) -> tuple[int, int]:
    """Row count and estimated size in bytes of ``df``, in one aggregate pass."""
    row = df.agg(*_size_aggregates(df)).first()
    return int(row["n"]), int(row["b"])


def materialize_measured(df: DataFrame, name: str = "tmp") -> tuple[DataFrame, int, int]:
    """``materialize(df)`` plus its row count and estimated bytes, measured
    by an observation while the table is written, so no second job scans it.

    The write is a result stage, whose metrics Spark merges once per
    partition, so a retried task does not count twice.
    """
    obs = Observation(f"size-{uuid.uuid4().hex}")
    written = materialize(df.observe(obs, *_size_aggregates(df)), name)
    got = obs.get
    return written, int(got.get("n") or 0), int(got.get("b") or 0)


def provably_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows and ``max_bytes`` estimated bytes.

    The measure runs over ``df`` as it is, so call this on small materialised
    tables or on tables whose scan is cheap.
    """
    n, b = table_size(df)
    return n <= max_rows and b <= max_bytes


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` only when its size is proven to be within both bounds.

    Beyond them the table is returned unhinted and joins shuffle.
    """
    if provably_small(df, max_rows, max_bytes):
        return F.broadcast(df), True
    return df, False
