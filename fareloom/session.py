"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Performance and resource tuning only; none of these settings affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Aggregated legs compress well but are expensive to pair, so parallelize even small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Lets a task hold one sketch per route in memory without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended tuning. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("fareloom").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and which survives executor loss.

    ``spark.checkpoint.dir`` is optional only in local mode, which defaults to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(f"Set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fareloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/fareloom-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that executor loss cannot change its rows."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so joins with it cost nothing."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def clone_session_with_conf(
    spark: SparkSession, conf_key: str, value: int
) -> SparkSession:
    """Clone ``spark`` on the same cluster, overriding a single config value."""
    session = spark.newSession()
    for parent_key, parent_value in (
        spark.conf.getAll.items() - session.conf.getAll.items()
    ):
        # Cluster configs supplied after startup are listed, but have no effect and cannot be set.
        with suppress(AnalysisException):
            session.conf.set(parent_key, parent_value)
    session.conf.set(conf_key, str(value))
    return session


def with_min_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> SparkSession:
    """Return a session with at least ``min_partitions`` shuffle partitions, cloning if needed."""
    conf_key = "spark.sql.shuffle.partitions"
    has_enough_partitions = int(spark.conf.get(conf_key)) >= min_partitions
    return (
        spark
        if has_enough_partitions
        else clone_session_with_conf(spark, conf_key, min_partitions)
    )


def read_with_split_size(
    spark: SparkSession, max_bytes: int, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read a table using ``read_fn``, with input splits of at most ``max_bytes``.

    Spark resolves the split size at execution time from the session that opened the files. They
    are therefore opened in a cloned session, leaving the caller's config unchanged.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    df = read_fn(
        clone_session_with_conf(
            spark, conf_key, min(max_bytes, parse_bytes(spark.conf.get(conf_key)))
        )
    )
    # A union is bound to the session of its left side; the optimizer then prunes that empty side.
    return create_empty_df(spark, df.schema).union(df)


def materialize_to_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Prefer this to :func:`checkpoint` for data that is joined repeatedly or to a much larger table.
    Parquet gives Spark accurate size statistics, so it broadcasts small data without first
    shuffling the other side, and otherwise falls back to a shuffle join.
    """
    return _write_and_read_back(df, _SCRATCH_SCOPE.get(), *partition_by)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables written by a block or decorated function on exit, even on error.

    Yields a function that persists a result beyond this scope, as a scratch table owned by the
    enclosing scope, if any.
    """
    parent_scope = _SCRATCH_SCOPE.get()
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield lambda df: _write_and_read_back(df, parent_scope)


def _write_and_read_back(
    df: DataFrame, scope: ExitStack | None, *partition_by: str
) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark)
    # The write fails if the path exists, so cleanup only ever deletes a directory created here.
    df.write.partitionBy(*partition_by).parquet(path)
    if scope is not None:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        scope.callback(file_system.delete, hadoop_path, True)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent writes concurrently and return their results.

    This keeps the cluster busy while one write's straggler tasks finish. Exceptions are raised
    only after all steps have ended.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(len(steps)) as pool:
        # Each call copies local properties such as the job group; threads must not share a copy.
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
