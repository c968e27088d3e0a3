"""The warehouse: plain Parquet tables at ``<root>/<layer>/<name>`` that any engine can read."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parcelvoice.operators.joins import join_lookup, filter_by_keys
from parcelvoice.session import (
    cached,
    get_compression_codec,
    run_in_parallel,
    configure_session,
    make_scratch_path,
)
from parcelvoice.sources import files

# The main pipeline layers, followed by the supporting layers that track processing.
LAKE = "lake"
STAGING = "staging"
CORE = "core"
ANALYTICS = "analytics"
QUARANTINE = "quarantine"
HISTORY = "history"
AUDIT = "audit"
STATE = "state"


class MissingTableError(LookupError):
    """A table was never written, or its last write did not finish."""


class LayoutMismatchError(RuntimeError):
    """An unpartitioned table cannot be merged by key, because its existing rows would be hidden from readers."""


def range_partition(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Range-partition a DataFrame by ``keys``.

    Ties are broken by the input partition ID, which is stable across task retries. This limits skew: a hot key, or even
    a heavily duplicated row, stays spread over as many partitions as it was in the input.
    """
    return df.repartitionByRange(*keys, F.spark_partition_id())


def row_counts(*dfs: DataFrame) -> list[int]:
    """Count the rows of each DataFrame in a single job. For stored tables this reads only the Parquet footers."""
    if not dfs:
        return []
    tagged_dfs = (
        df.select(F.lit(index).alias("table")) for index, df in enumerate(dfs)
    )
    counts = dict(
        reduce(DataFrame.union, tagged_dfs).groupBy("table").count().collect()
    )
    return [counts.get(index, 0) for index in range(len(dfs))]


@dataclass(frozen=True)
class Warehouse:
    """Layered tables under one root. Assumes a single writer per table; readers may see a partial overwrite."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        configure_session(self.spark)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the warehouse at ``root``, defaulting to a new, empty one in the shared scratch directory."""
        return cls(spark, root or make_scratch_path(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def has(self, layer: str, name: str) -> bool:
        """Return whether the table's last overwrite completed."""
        return files.exists(self.spark, self.path(layer, name, "_SUCCESS"))

    def read(
        self, layer: str, name: str, schema: StructType | None = None
    ) -> DataFrame:
        if not self.has(layer, name):
            raise MissingTableError(self.path(layer, name))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(layer, name))

    def replace(
        self, layer: str, name: str, df: DataFrame, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back. ``sort_by`` enables data skipping based on min/max statistics."""
        if sort_by:
            df = range_partition(df, sort_by).sortWithinPartitions(*sort_by)
        _overwrite_writer(df).parquet(self.path(layer, name))
        return self.spark.read.schema(df.schema).parquet(self.path(layer, name))

    def append_batch(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        batch_id: int,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append a micro-batch idempotently. Each has its own partition, so a replay overwrites the earlier attempt."""
        return self.replace(layer, f"{name}/batch_id={batch_id}", df, sort_by)

    def read_live(
        self,
        layer: str,
        name: str,
        schema: StructType | str,
        before_batch: int | None = None,
    ) -> DataFrame:
        """Read a stream's output table, optionally only batches before ``before_batch``. Empty until first written."""
        df = _read_or_empty(self.spark, self.path(layer, name), schema)
        if before_batch is not None and "batch_id" in df.columns:
            df = df.filter(F.col("batch_id") < before_batch)
        return df.drop("batch_id")

    def keyed(
        self,
        layer: str,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        partition: Column,
    ) -> KeyedTable:
        """Return a table that supports upserts by ``key``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return KeyedTable(self.spark, self.path(layer, name), schema, key, partition)


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that emits the ``_SUCCESS`` marker readers need, regardless of cluster config."""
    writer = df.write.mode("overwrite").option(
        "compression", get_compression_codec(df.sparkSession)
    )
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def _read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts by key, rewriting only the affected partitions.

    ``partition`` must be a non-null expression of bounded cardinality, such as a row's month. New partition data is
    written once to a sibling pending directory and then moved into place. An interrupted merge therefore either has no
    effect, or is fully visible to ``read`` and is completed by the next merge.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition: Column

    def exists(self) -> bool:
        return files.exists(self.spark, files.join(self.path, "_SUCCESS"))

    def partitions(self) -> list[str]:
        """List the stored partition values. Raises ``LayoutMismatchError`` if there are unpartitioned data files."""
        names = files.list_names(self.spark, self.path)
        if any(name.endswith(".parquet") for name in names):
            raise LayoutMismatchError(
                f"{self.path} was written whole and cannot be merged into; use another warehouse"
            )
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def read(self) -> DataFrame:
        df = self._read(self.path)
        if replaced_partitions := self._noted("_READY"):
            df = df.filter(~F.col("part").isin(replaced_partitions))
        if replaced_partitions or self._noted("_EMPTIED"):
            df = df.union(self._read(self._pending()))
        return df.drop("part")

    def overwrite(self, df: DataFrame) -> None:
        self._publish_pending()
        self._write(self._with_partition(df), self.path)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete rows matching the distinct keys in ``keys_df`` and insert ``df``, which must have only those keys."""
        self.merge(keys_df, lambda _: df)

    def merge(
        self, keys_df: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace rows matching the distinct keys in ``keys_df`` with the result of applying ``update_fn`` to them.

        A single scan of the key columns finds the partitions containing those keys. Nothing else is read from the rest.
        """
        self._publish_pending()
        if not self.partitions() or not self.exists():
            self.overwrite(update_fn(self._nothing()))
            return
        existing_df = self._read(self.path)
        matched_partitions = _collect_partition_values(
            filter_by_keys(existing_df, keys_df)
        )
        matched_df = join_lookup(
            existing_df.filter(F.col("part").isin(matched_partitions)),
            keys_df,
            self.key,
            "semi",
        ).drop("part")
        with cached(self._with_partition(update_fn(matched_df))) as updated_df:
            changed_partitions = sorted(
                {*matched_partitions, *_collect_partition_values(updated_df)}
            )
            if not changed_partitions:
                return
            unchanged_df = join_lookup(
                existing_df.filter(F.col("part").isin(changed_partitions)),
                keys_df,
                self.key,
                "anti",
            )
            self._write(updated_df.unionByName(unchanged_df), self._pending())
        files.create_text_file(
            self.spark, self._pending("_READY"), json.dumps(changed_partitions)
        )
        self._publish_pending()

    def _pending(self, *parts: str) -> str:
        return files.join(f"{self.path}.pending", *parts)

    def _noted(self, marker: str) -> list[str]:
        """Return the pending merge's partitions if ``marker`` is its current commit phase, otherwise an empty list."""
        path = self._pending(marker)
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else []
        )

    def _publish_pending(self) -> None:
        spark = self.spark

        def truncate_partition(part: str) -> None:
            _overwrite_writer(self._nothing()).parquet(
                files.join(self.path, f"part={part}")
            )

        def publish_partition(part: str) -> None:
            for name in files.list_names(spark, self._pending(f"part={part}")):
                files.rename(
                    spark,
                    self._pending(f"part={part}", name),
                    files.join(self.path, f"part={part}", name),
                )

        if changed_partitions := self._noted("_READY"):
            run_in_parallel(
                spark,
                truncate_partition,
                set(changed_partitions) & set(self.partitions()),
            )
            files.rename(spark, self._pending("_READY"), self._pending("_EMPTIED"))
        if changed_partitions := self._noted("_EMPTIED"):
            run_in_parallel(spark, publish_partition, changed_partitions)
            files.rename(spark, self._pending("_EMPTIED"), self._pending("_PUBLISHED"))

    def _nothing(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet()

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.schema.names, self.partition.cast("string").alias("part")
        )

    def _read(self, path: str) -> DataFrame:
        return _read_or_empty(
            self.spark,
            path,
            StructType([*self.schema, StructField("part", StringType())]),
        )

    def _write(self, df: DataFrame, path: str) -> None:
        clustered_df = range_partition(df, ["part", *self.key]).sortWithinPartitions(
            "part", *self.key
        )
        _overwrite_writer(clustered_df).option(
            "partitionOverwriteMode", "static"
        ).partitionBy("part").parquet(path)


def _collect_partition_values(df: DataFrame) -> list[str]:
    return [row.part for row in df.select("part").distinct().collect()]
