"""Job outputs, stored as plain Spark-written directories that any tool can read directly.

Files from previous jobs are never deleted. Replaced data is retained under ``_history`` or as an
older version, and expiring it is up to the owner. Each output supports one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.session import (
    create_empty_df,
    new_scratch_path,
    scratch_scope,
    materialize_to_parquet,
)
from fareloom.sources.folders import HadoopPath
from fareloom.sources.formats import PARQUET, FileFormat

MergeRule = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Dataset:
    """A directory containing only current data files. Reads as empty before the first write."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: FileFormat = PARQUET
    partition_by: Sequence[str] = ()

    @property
    def _folder(self) -> HadoopPath:
        return HadoopPath.at(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the dataset has been written, even if it has no rows."""
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Read the current rows. The returned DataFrame is stale after the next write."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.options
        )
        df = reader.schema(self.schema).load(self.path)
        return df.select(*self.schema.names) if self.partition_by else df

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so small partitions get one file and skewed ones get several tasks."""
        return df.hint("rebalance", *self.partition_by)

    def append(self, df: DataFrame, **options) -> None:
        """Append ``df`` as new files, which become visible when Spark commits the write."""
        self._writer(df).options(**options).mode("append").save(self.path)

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not already stored, making the write idempotent."""
        self.append(
            df.join(
                self.read().select(*key_cols).distinct(), list(key_cols), "left_anti"
            )
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the dataset with ``df``, which may be derived from its current contents."""
        with self.replacement() as staging:
            staging.append(df)

    @contextmanager
    def replacement(self) -> Iterator[StagingDataset]:
        """Yield an empty staging dataset that replaces this one if the block succeeds."""
        target_dir = self._folder
        with target_dir.draft() as staging_dir:
            yield StagingDataset(
                self.spark,
                str(staging_dir),
                self.schema,
                self.file_format,
                self.partition_by,
            )
            self.set_aside()
            staging_dir.move_to(target_dir)

    def set_aside(self, partitions_df: DataFrame | None = None) -> Dataset:
        """Archive the dataset or selected partitions to ``_history`` and return the archived data.

        ``partitions_df`` holds values of the leading partition columns, which must be numbers or
        dates. Each partition costs one rename, so pass only the few that changed.
        """
        data_dir = self._folder
        history_dir = data_dir.history()
        if partitions_df is None and data_dir.exists():
            data_dir.move_to(history_dir)
        elif data_dir.exists():
            for row in partitions_df.distinct().toLocalIterator():
                partition_path = "/".join(
                    f"{column}={value}" for column, value in row.asDict().items()
                )
                if (data_dir / partition_path).exists():
                    (data_dir / partition_path).move_to(history_dir / partition_path)
        return replace(self, path=str(history_dir))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = conform_to_schema(df, self.schema).write.partitionBy(
            *self.partition_by
        )
        committer_options = {
            # With the default attempt ID of 0, files left by a killed job would be committed too.
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        options = {**self.file_format.options, **committer_options}
        return writer.format(self.file_format.name).options(**options)


class StagingDataset(Dataset):
    """An unpublished dataset that contains only files written by the current job."""

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``, using dynamic partition overwrite."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)


@dataclass(frozen=True)
class Versions:
    """A versioned Parquet table that stores each write in its own directory, e.g. ``version=3``.

    The current version is the highest one with a ``_SUCCESS`` marker. An interrupted write
    therefore leaves the table readable, and readers of earlier versions are unaffected.
    """

    spark: SparkSession
    path: str
    schema: StructType
    label: str = "version"

    def at(self, version: int) -> Dataset:
        """Return the dataset for ``version``."""
        return Dataset(self.spark, f"{self.path}/{self.label}={version}", self.schema)

    def last(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        table_dir = HadoopPath.at(self.spark, self.path)
        prefix = f"{self.label}="
        versions = [
            int(name[len(prefix) :])
            for name in table_dir.names()
            if name.startswith(prefix)
        ]
        for version in sorted(versions, reverse=True):
            if (table_dir / f"{prefix}{version}/_SUCCESS").exists():
                return version
        return -1

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.last() >= 0

    def read(self) -> DataFrame:
        """Read the latest committed version; empty before the first write."""
        return self.at(self.last()).read()

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the next version, or overwrite ``version`` if given."""
        target = self.at(self.last() + 1 if version is None else version)
        # The target only exists if an earlier write was interrupted or is being replayed.
        target.set_aside()
        target.append(df)

    @scratch_scope()
    def merge(
        self, df: DataFrame, key_cols: Sequence[str], merge_rule: MergeRule
    ) -> None:
        """Upsert ``df``, whose keys must be unique and non-null.

        ``merge_rule`` aggregates the stored and incoming rows for a key into one. Nothing is
        written if no row changes. Stored rows are not shuffled as long as ``df`` is small enough
        to broadcast.
        """
        if not self.exists():
            self.write(df)
            return
        stored_df = self.read()
        df = materialize_to_parquet(conform_to_schema(df, self.schema))
        matched_df = stored_df.join(df, list(key_cols), "left_semi")
        changes_df = materialize_to_parquet(
            merge_rule(matched_df.unionByName(df)).subtract(matched_df)
        )
        if not changes_df.isEmpty():
            self.write(upsert(stored_df, changes_df, key_cols))


def upsert(
    stored_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``changes_df`` plus the rows of ``stored_df`` whose keys do not appear in it."""
    return stored_df.join(
        changes_df.select(*key_cols), list(key_cols), "left_anti"
    ).unionByName(changes_df)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with nulls."""
    source_types = dict(df.dtypes)
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    if list(source_types.items()) == list(target_types.items()):
        return df
    exprs = {
        name: f"`{name}`" if name in source_types else "NULL" for name in target_types
    }
    return df.selectExpr(
        *[
            f"CAST({exprs[name]} AS {target_types[name]}) `{name}`"
            for name in target_types
        ]
    )


class Outputs:
    """A job's output directory. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = output_dir or new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of output ``name``."""
        return f"{self.folder}/{name}"

    def dataset(self, name: str, schema: StructType, **layout) -> Dataset:
        """Return dataset ``name``. ``layout`` accepts ``file_format`` and ``partition_by``."""
        return Dataset(self.spark, self.path(name), schema, **layout)

    def versions(self, name: str, schema: StructType) -> Versions:
        """Return the versioned table ``name``."""
        return Versions(self.spark, self.path(name), schema)

    def publish(self, name: str, df: DataFrame, **layout) -> Dataset:
        """Overwrite dataset ``name`` with ``df`` and return the dataset."""
        dataset = self.dataset(name, df.schema, **layout)
        dataset.replace(df)
        return dataset

    def read(self, name: str) -> DataFrame:
        """Read a Parquet output, or its latest version, inferring the schema from its files."""
        versioned_table = self.versions(name, StructType())
        version = versioned_table.last()
        df = self.spark.read.parquet(
            versioned_table.at(version).path if version >= 0 else versioned_table.path
        )
        # Partition type inference would give run_id the narrowest type that fits, so cast to long.
        casts = {
            name: F.col(name).cast("long") for name in df.columns if name == "run_id"
        }
        return df.withColumns(casts)
