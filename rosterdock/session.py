"""Spark session setup, the shared scratch directory, and helpers for running actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates about 70 classes; a larger codegen cache avoids recompiling them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# A file up to this size may be unsplittable (one row group or one gzip stream), so only a single task can read it.
MAX_SPREAD_BYTES = 256 * 2**20
# Snappy, Spark's default, cannot compress the digits and hexadecimal tokens that make up most of a roster.
PARQUET_CODEC = "zstd"
# Compressed input bytes per shuffle partition. Each task reads about four times this amount.
FILE_BYTES_PER_PARTITION = 32 * 2**20
# The size Spark reports for a source without size statistics, such as a database.
_UNKNOWN_BYTES = 2**63 - 1

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_CACHE_SETTINGS = {
    # Compressing a cache that is read only two or three times costs more than recomputing the rows each time.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Without this, a small batch keeps every shuffle partition and writes one tiny file per partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rosterdock").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local_mode(spark):
        # Spark's defaults assume a cluster and remote storage. Local files are cheap to list and open.
        local_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
        }
        set_default_configs(spark, local_settings)
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def set_default_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the SQL settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under the folder that all executors share, ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterdock-"))
        shared_dir = sc.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on file sizes. No data is read."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the query plan's inputs. Unlike ``estimated_bytes``, it is not inflated by joins."""
    return sum(size for _, size in _leaf_node_sizes(rows))


def file_bytes(rows: DataFrame) -> int:
    """Like ``input_bytes``, but count only file sources. Estimates for other sources can be far too high."""
    return sum(
        size
        for node_name, size in _leaf_node_sizes(rows)
        if node_name == "LogicalRelation" and size < _UNKNOWN_BYTES
    )


def _leaf_node_sizes(rows: DataFrame) -> list[tuple[str, int]]:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        (leaf.nodeName(), int(str(leaf.stats().sizeInBytes())))
        for leaf in map(leaves.apply, range(leaves.size()))
    ]


def auto_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's automatic broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def repartition_small_input(rows: DataFrame, by: str = "member_id") -> DataFrame:
    """Rebalance input from a few small files to parallelize expensive per-row work. Other inputs are not shuffled."""
    if estimated_bytes(rows) > MAX_SPREAD_BYTES:
        return rows
    # A micro-batch does not expose its input files. Counting files in the JVM avoids fetching each name separately.
    num_splits = len(rows._jdf.inputFiles()) or rows.rdd.getNumPartitions()
    return (
        rows.hint("rebalance", by)
        if 2 * num_splits < rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply default SQL settings. Values already set on the session take precedence."""
    applied_keys = set_default_configs(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def sized_shuffles(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily scale the shuffle partition count with the input file size to bound the data per task.

    The initial count is never below the session's setting, and adaptive execution coalesces small partitions.
    """
    required_partitions = math.ceil(
        sum(map(file_bytes, inputs)) / FILE_BYTES_PER_PARTITION
    )
    with ExitStack() as stack:
        # A micro-batch has its own session, and a join runs in the session of its left side.
        for spark in (df.sparkSession for df in inputs):
            num_partitions = max(
                required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
            stack.enter_context(
                session_defaults(spark, {_INITIAL_PARTITIONS: str(num_partitions)})
            )
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Partitions lost with an executor are recomputed from lineage."""
    with session_defaults(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
