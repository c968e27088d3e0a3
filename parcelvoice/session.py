"""Spark session configuration, shared scratch storage and job utilities."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelvoice.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum number of IN-filter keys pushed down individually against Parquet file and page statistics.
MAX_PUSHDOWN_KEYS = 500
MAX_CONCURRENT_JOBS = 32

# Applied only if not already set on the session.
DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With few partitions, even a key with a third of all rows stays below the default threshold of 5x the median.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Let AQE coalesce small partitions and split skewed ones in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_KEYS),
}

# Static configs, which can only be set when the session is created.
STARTUP_SETTINGS = {
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or micro-batch generates more than the default 100 classes; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Pickle the few task-side Python helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def get_session(app_name: str = "parcelvoice", enable_ui: bool = False) -> SparkSession:
    """Get or create the session for CLI runs. Master and resource settings come from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.enabled", enable_ui)
    )
    return configure_session(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def configure_session(
    spark: SparkSession, defaults: dict[str, str] = DEFAULTS
) -> SparkSession:
    """Apply the default configs the jobs rely on, without overriding any that are already set."""
    if _is_local(spark):
        # Streaming queries open state stores per partition, and the default 200 partitions overload a single machine.
        defaults = {
            **defaults,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing else uses, inside the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelvoice-"))
        checkpoint_dir = sc.getCheckpointDir()
    return files.join(checkpoint_dir, f"{prefix}-{uuid.uuid4().hex}")


def get_compression_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for large tables: the session's, else zstd, which unlike Snappy compresses random IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | None = None, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back. The table is deleted when the application exits.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, prefix)
    rows.write.parquet(
        path,
        partitionBy=partition_by,
        compression=get_compression_codec(spark) if compact else None,
    )
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the context, so joins are planned with accurate size statistics.

    Cached blocks lost to an executor failure are recomputed from lineage.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_fixed(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition with an explicit count, so AQE does not coalesce partitions of small but expensive rows."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small tables do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as a run report, that can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
