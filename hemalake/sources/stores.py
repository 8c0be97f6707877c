"""Stores for tables, models and reports, backed by versioned folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hemalake.runtime import map_concurrently
from hemalake.sources.folders import (
    Folder,
    KeyedFolders,
    VersionedFolder,
    glob_escaped,
    temporary_folder,
)

_TRAINED_ON = "_trained_on"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no model is saved under the requested key."""


def publish_table(
    df: DataFrame, folder: str, validate: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Publish ``df`` as a new Parquet version of the folder, and return the stored table.

    ``validate`` runs on the stored table before it is visible to readers, and can raise to prevent publication.
    """
    with VersionedFolder(df.sparkSession, folder).publishing() as version:
        df.write.parquet(version)
        stored_df = df.sparkSession.read.schema(df.schema).parquet(
            glob_escaped(version)
        )
        if validate:
            validate(stored_df)
    return stored_df


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version that `publish_table` published to the folder."""
    return read_parquet(spark, [VersionedFolder(spark, folder).current()])


def read_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet folders written at different times, merging their schemas by column name."""
    return spark.read.parquet(*map(glob_escaped, paths), mergeSchema=len(paths) > 1)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame to temporary Parquet files, which are deleted on exit.

    Useful for tables that are scanned repeatedly: unlike a checkpoint, Parquet supports column pruning and
    vectorized reads.
    """
    with temporary_folder(spark, "tables") as folder:

        def materialize_to_parquet(df: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(glob_escaped(path))

        yield materialize_to_parquet


class KeyedTables:
    """Named tables whose rows are replaced one key at a time, such as one region or one model.

    Replacing a key is idempotent, and atomic across all of its tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folders = KeyedFolders(spark, root)

    def replace(self, key: Sequence[object], tables: Mapping[str, DataFrame]) -> None:
        with self._folders.of(*key).publishing() as version:
            map_concurrently(
                self._spark,
                lambda name: tables[name].write.parquet(f"{version}/{name}"),
                tables,
            )

    def holds(self, key: Sequence[object]) -> bool:
        return bool(self._folders.of(*key).versions())

    def read(
        self,
        name: str,
        keys: Sequence[Sequence[object]] | None = None,
        schema: str | None = None,
    ) -> DataFrame:
        """Read the current rows for the given keys, or all keys by default. Superseded versions are not scanned.

        If a schema is provided, only its columns are read, and an empty store returns an empty DataFrame.
        """
        if schema:
            return self._spark.read.schema(schema).parquet(
                *map(glob_escaped, self._paths(name, keys))
            )
        return read_parquet(self._spark, self._some_paths(name, keys))

    def read_each(self, name: str) -> list[DataFrame]:
        """Read each key's current rows as a separate DataFrame, for tables whose column types differ between keys."""
        return map_concurrently(
            self._spark,
            lambda path: read_parquet(self._spark, [path]),
            self._some_paths(name),
        )

    def _paths(
        self, name: str, keys: Sequence[Sequence[object]] | None = None
    ) -> list[str]:
        versions = (
            self._folders.current()
            if keys is None
            else [self._folders.of(*key).current() for key in keys]
        )
        return [
            f"{version}/{name}"
            for version in versions
            if Folder(self._spark, version).exists(name)
        ]

    def _some_paths(
        self, name: str, keys: Sequence[Sequence[object]] | None = None
    ) -> list[str]:
        if not (paths := self._paths(name, keys)):
            raise FileNotFoundError(
                f"No table {name} is published in {self._folders.path}"
            )
        return paths


class ModelStore:
    """A store of fitted pipelines, including feature preprocessing, each in a folder named ``<dataset>_<model>``.

    A model can be replaced while other jobs score with it: they see the old version until the new one is published.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def save(
        self, dataset: str, model_name: str, model: PipelineModel, trained_on: str = ""
    ) -> None:
        """Publish a new version of the model. ``trained_on`` is metadata that identifies its training data."""
        with self._folder(dataset, model_name).publishing() as version:
            model.save(version)
            Folder(self._spark, version).write_text(_TRAINED_ON, trained_on)

    def holds(self, dataset: str, model_name: str) -> bool:
        return bool(self._folder(dataset, model_name).versions())

    def trained_on(self, dataset: str, model_name: str) -> str:
        return Folder(self._spark, self.current_version(dataset, model_name)).read_text(
            _TRAINED_ON
        )

    def current_version(self, dataset: str, model_name: str) -> str:
        """Return the path of the latest model version, for use with ``PipelineModel.load``."""
        try:
            return self._folder(dataset, model_name).current()
        except FileNotFoundError:
            raise ModelNotFoundError(
                f"No model {model_key(dataset, model_name)} is saved in {self._root}"
            ) from None

    def load(self, dataset: str, model_name: str) -> PipelineModel:
        return PipelineModel.load(self.current_version(dataset, model_name))

    def _folder(self, dataset: str, model_name: str) -> VersionedFolder:
        return VersionedFolder(
            self._spark, f"{self._root}/{model_key(dataset, model_name)}"
        )


def model_key(dataset: str, model_name: str) -> str:
    return f"{dataset}_{model_name}"
