"""Readers for job inputs: registry data (Parquet or CSV) and training datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.operators.columns import MissingColumnsError, require_columns
from hemalake.operators.sampling import stratified_split, with_content_ids
from hemalake.plans.districts import DistrictRegister
from hemalake.plans.records import Source
from hemalake.registry import (
    DIAGNOSES,
    LABEL,
    LAYOUTS,
    ROW_ID,
    SCREENINGS,
    SEED,
    SOURCE_FILE,
    VISITS,
    SourceLayout,
    to_stored_names,
)
from hemalake.runtime import map_concurrently, run_concurrently
from hemalake.sources.csv_files import (
    CsvScan,
    CsvSource,
    scan_sources,
    read_csv_sink,
    read_source,
)
from hemalake.sources.folders import VersionedFolder, glob_escaped
from hemalake.sources.tables import read_table

log = logging.getLogger(__name__)

TEST_SIZE = 0.2


class RegistryData(NamedTuple):
    """Record sources, the district register, and malformed lines (CSV input only)."""

    sources: list[Source]
    register: DistrictRegister
    malformed_lines: DataFrame | None = None


@dataclass(frozen=True)
class RegistryTables:
    """Registry backed by a directory of Parquet tables."""

    data_dir: str

    def source(self, spark: SparkSession, layout: SourceLayout) -> Source:
        return Source(layout, read_table(spark, self.data_dir, layout.table))

    def readers(self, spark: SparkSession) -> dict[str, Callable[[], Source]]:
        """Return an independent reader function for each source, without schema validation."""
        return {layout.table: partial(self.source, spark, layout) for layout in LAYOUTS}

    def sources(self, spark: SparkSession) -> list[Source]:
        return map_concurrently(spark, partial(self.source, spark), LAYOUTS)

    def register(self, spark: SparkSession) -> DistrictRegister:
        return DistrictRegister(read_table(spark, self.data_dir, "districts"))

    def read(self, spark: SparkSession) -> RegistryData:
        return RegistryData(
            *run_concurrently(
                spark, lambda: self.sources(spark), lambda: self.register(spark)
            )
        )


@dataclass(frozen=True)
class RegistryFiles:
    """Registry backed by CSV files. Header names are case-insensitive."""

    regional: Sequence[CsvSource]
    diagnoses: CsvSource
    screenings: CsvSource
    districts: CsvSource

    def readers(self, spark: SparkSession) -> dict[str, Callable[[], Source]]:
        """Return an independent reader function for each source, without schema validation."""

        def read_file(layout: SourceLayout, file: CsvSource) -> Source:
            return Source(
                layout,
                _lowercase_column_names(scan_sources(spark, [file], SOURCE_FILE)[0]),
            )

        return {
            file.name: partial(read_file, layout, file)
            for layout, file in self._records
        }

    def read(self, spark: SparkSession) -> RegistryData:
        """Read the registry, raising an error that names any missing files or required columns.

        Regional files with the same schema are unioned so that they share one shuffle.
        """
        scan = CsvScan(spark, [*(file for _, file in self._records), self.districts])

        def iter_sources() -> Iterator[Source]:
            for layout in LAYOUTS:
                for files, df in scan.stacked(
                    [
                        file
                        for file_layout, file in self._records
                        if file_layout is layout
                    ],
                    SOURCE_FILE,
                ):
                    file_names = ", ".join(file.name for file in files)
                    yield Source(
                        layout,
                        require_columns(
                            _lowercase_column_names(df),
                            to_stored_names(layout.required),
                            file_names,
                        ),
                    )

        def read_district_register() -> DistrictRegister:
            return DistrictRegister(_lowercase_column_names(scan.table(self.districts)))

        return RegistryData(
            *run_concurrently(
                spark, lambda: list(iter_sources()), read_district_register
            ),
            scan.malformed_lines,
        )

    @property
    def _records(self) -> list[tuple[SourceLayout, CsvSource]]:
        national_sources = [(DIAGNOSES, self.diagnoses), (SCREENINGS, self.screenings)]
        return [(VISITS, file) for file in self.regional] + national_sources


Registry = RegistryTables | RegistryFiles


def read_registry(
    spark: SparkSession, registry: Registry
) -> tuple[list[Source], DistrictRegister]:
    """Read all record sources and the district register."""
    registry_data = registry.read(spark)
    return registry_data.sources, registry_data.register


def read_rows(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read a ``.csv`` export or a dataset directory from the preparation job, falling back to Parquet."""
    folder = VersionedFolder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"There is no table at {path}")
    if folder.path.lower().endswith(".csv"):
        return _lowercase_column_names(
            read_source(spark, CsvSource(folder.path, folder.path, separator))
        )
    if folder.is_started():
        return read_csv_sink(spark, folder.path)
    return spark.read.parquet(glob_escaped(folder.path))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a training dataset, cast its label to an integer, and add content-based row IDs if it has none."""
    df = require_columns(read_rows(spark, path), [LABEL], f"The dataset at {path}")
    df = df.withColumn(LABEL, F.col(LABEL).cast("int"))
    return df if ROW_ID in df.columns else with_content_ids(df, ROW_ID)


def split_dataset(df: DataFrame) -> DataFrame:
    """Apply the deterministic, stratified train/test split shared by training and evaluation."""
    return stratified_split(df, LABEL, ROW_ID, TEST_SIZE, SEED)


def read_split_datasets(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read and split each named dataset, logging and skipping any that are missing or have no label column."""

    def try_read_and_split(name: str) -> DataFrame | None:
        try:
            return split_dataset(read_dataset(spark, paths[name]))
        except (FileNotFoundError, MissingColumnsError) as exc:
            log.error("Skipping the dataset %s: %s", name, exc)
            return None

    return {
        name: df
        for name, df in zip(paths, map_concurrently(spark, try_read_and_split, paths))
        if df is not None
    }


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*to_stored_names(df.columns))
