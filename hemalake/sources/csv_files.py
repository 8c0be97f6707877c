"""CSV sources and sinks for tables with a single header row.

Sources are read as splittable text and validated line by line through `Deliveries`, so files of any size are
processed in parallel and malformed lines are reported instead of producing misaligned columns.
"""

from __future__ import annotations

import json
import logging
import threading
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemalake.functions.csv_fields import split_raw_fields, nullify_missing_sql
from hemalake.functions.literals import constant_array, quoted
from hemalake.operators.cleaning import infer_types_by_group
from hemalake.runtime import new_scratch_dir
from hemalake.sources.deliveries import (
    Deliveries,
    dispatch_by_separator,
    select_malformed_lines,
    log_malformed_counts,
)
from hemalake.sources.folders import Folder, VersionedFolder, glob_escaped
from hemalake.sources.record_lines import join_record_lines, scan_lines

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
# An explicit line separator preserves carriage returns inside fields. The null sentinel never occurs in the data,
# so only an unquoted empty field is read as null, and "" remains an empty string.
_VERBATIM_OPTIONS = {"lineSep": "\n", "nullValue": "\uffff\ufffe"}
_SCHEMA_FILE = "_schema.json"
# Limit file size: fields may contain line breaks, so readers cannot split a file across tasks.
ROWS_PER_FILE = 250_000
MAX_OPEN_FILES = 16
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_conf_lock = threading.Lock()


@dataclass(frozen=True)
class CsvSource:
    """A CSV file, or a directory of CSV files whose columns are aligned by header name.

    Without ``types``, the source is treated as a manual export: markers such as ``NA`` become null, and column types
    are inferred from all values. With ``types`` (column name to SQL type), it is read as an exact copy of a table.
    """

    name: str
    path: str
    separator: str = ","
    types: Mapping[str, str] | None = None


class CsvScan:
    """Reads multiple CSV sources, each with its own header and separator.

    Plan size and job count do not grow with the number of sources. Each line is parsed once and staged as Parquet
    in the shared directory for all subsequent reads. Raises `FileNotFoundError` listing all missing sources, and
    logs a warning for each file with malformed lines.
    """

    def __init__(self, spark: SparkSession, sources: Sequence[CsvSource]):
        folders = {source.path: Folder(spark, source.path) for source in sources}
        if missing := [
            source for source in sources if not folders[source.path].exists()
        ]:
            details = ", ".join(f"{source.name} ({source.path})" for source in missing)
            raise FileNotFoundError(f"These sources are missing: {details}")
        self._numbers = {path: i for i, path in enumerate(folders)}
        paths_by_sep = defaultdict(list)
        for path, separator in {
            source.path: source.separator for source in sources
        }.items():
            paths_by_sep[separator].append(folders[path].path)
        # Use each file's separator as its file kind.
        separators = {sep: sep for sep in paths_by_sep}
        groups = [(paths_by_sep[sep], F.lit(sep)) for sep in paths_by_sep]
        records, headers = join_record_lines(
            scan_lines(spark, groups, F.col("_metadata.file_path")), separators
        )
        deliveries = Deliveries(records, separators, headers)
        source_no = _explode_source_numbers(folders.values())

        self._columns = _get_columns_by_source(
            deliveries.headers.withColumn("source_no", source_no), len(folders)
        )
        df = _add_cell_columns(deliveries, source_no, self._columns, separators)
        staging_dir = new_scratch_dir(spark, "csv")
        with _use_concurrent_writers(spark):
            df.write.partitionBy("source_no").parquet(staging_dir)
        self._body = spark.read.schema(df.schema).parquet(glob_escaped(staging_dir))
        self.malformed_lines = select_malformed_lines(self._body)
        log_malformed_counts(self.malformed_lines)

    def text(self, source: CsvSource) -> DataFrame:
        """Return non-rejected rows as untrimmed strings. In untyped sources, missing-value markers become null."""
        return self._rows(
            [source], dict.fromkeys(self._columns[self._numbers[source.path]], "string")
        )

    def table(self, source: CsvSource, tag: str | None = None) -> DataFrame:
        """Return a source as a typed DataFrame, optionally prepending a column named ``tag`` with the source name."""
        return self.tables([source], tag)[0]

    def tables(
        self, sources: Sequence[CsvSource], tag: str | None = None
    ) -> list[DataFrame]:
        """Return one DataFrame per source, as in `table`, inferring all schemas in a single pass."""
        return [
            self._rows([source], types, tag)
            for source, types in zip(sources, self._types(sources))
        ]

    def stacked(
        self, sources: Sequence[CsvSource], tag: str
    ) -> list[tuple[list[CsvSource], DataFrame]]:
        """Like `tables`, but combine sources with the same schema into one DataFrame read in a single scan."""
        schema_groups = defaultdict(list)
        path_counts = Counter()
        for source, types in zip(sources, self._types(sources)):
            schema_groups[
                tuple(types.items()), bool(source.types), path_counts[source.path]
            ].append(source)
            path_counts[source.path] += 1
        return [
            (group, self._rows(group, dict(types), tag))
            for (types, *_), group in schema_groups.items()
        ]

    def _rows(
        self,
        sources: Sequence[CsvSource],
        types: Mapping[str, str],
        tag: str | None = None,
    ) -> DataFrame:
        exprs = [
            f"cell_{i}" if sources[0].types else nullify_missing_sql(f"cell_{i}")
            for i in range(len(types))
        ]
        casts = (
            f"CAST({expr} AS {dtype}) AS {quoted(name)}"
            for expr, (name, dtype) in zip(exprs, types.items())
        )
        if not tag:
            return self._records(sources).selectExpr(*casts)
        source_names = {self._numbers[source.path]: source.name for source in sources}
        name_col = constant_array(
            map(source_names.get, self._numbers.values()), "string"
        )[F.col("source_no")]
        data_exprs = (
            expr for expr, name in zip(casts, types) if name.lower() != tag.lower()
        )
        return (
            self._records(sources)
            .withColumn("source_name", name_col)
            .selectExpr(f"source_name {quoted(tag)}", *data_exprs)
        )

    def _records(self, sources: Sequence[CsvSource]) -> DataFrame:
        source_numbers = ", ".join(
            str(self._numbers[source.path]) for source in sources
        )
        return self._body.filter(
            f"source_no IN ({source_numbers}) AND NOT is_set_aside"
        )

    def _types(self, sources: Sequence[CsvSource]) -> list[dict[str, str]]:
        """Return each source's SQL column types, either as declared or inferred as the narrowest fitting all values."""
        inferred, cells = {}, [f"cell_{i}" for i in range(max(map(len, self._columns)))]
        if untyped_sources := [source for source in sources if not source.types]:
            df = self._records(untyped_sources).withColumns(
                {cell: F.expr(nullify_missing_sql(cell)) for cell in cells}
            )
            inferred = infer_types_by_group(df, cells, ["source_no"])

        def resolve_types(source: CsvSource, idx: int) -> dict[str, str]:
            if source.types:
                return {
                    name: source.types.get(name, "string")
                    for name in self._columns[idx]
                }
            return {
                name: inferred.get((idx, cell), "string")
                for name, cell in zip(self._columns[idx], cells)
            }

        return [resolve_types(source, self._numbers[source.path]) for source in sources]


def scan_csv(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read all columns of a CSV source as untrimmed strings, converting missing-value markers to null."""
    source = CsvSource(path, path, separator)
    return CsvScan(spark, [source]).text(source)


def read_source(spark: SparkSession, source: CsvSource) -> DataFrame:
    """Read a single source as a typed DataFrame."""
    return CsvScan(spark, [source]).table(source)


def scan_sources(
    spark: SparkSession, sources: Sequence[CsvSource], tag: str
) -> list[DataFrame]:
    """Read each source as a typed DataFrame, prepending a column named ``tag`` with the source name."""
    return CsvScan(spark, sources).tables(sources, tag)


def write_csv(
    table: DataFrame,
    path: str,
    separator: str = ",",
    quote_empty_text: bool = True,
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV part files with headers to a new directory, with at most `ROWS_PER_FILE` rows each.

    If ``quote_empty_text`` is false, empty strings are indistinguishable from nulls.
    """
    empty_value = '""' if quote_empty_text else ""
    writer = table.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    with _use_concurrent_writers(table.sparkSession) if partition_by else nullcontext():
        writer.csv(path, sep=separator, lineSep="\n", emptyValue=empty_value)


def write_csv_sink(table: DataFrame, folder: str, quote_empty_text: bool = True) -> str:
    """Overwrite ``folder`` with the table as CSV plus a schema sidecar file, and return the new version's path."""
    with VersionedFolder(table.sparkSession, folder).publishing() as version_dir:
        write_csv(table, version_dir, quote_empty_text=quote_empty_text)
        Folder(table.sparkSession, version_dir).write_text(
            _SCHEMA_FILE, table.schema.json()
        )
    log.info("Published %s", version_dir)
    return version_dir


def read_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version written by `write_csv_sink`, using its saved schema."""
    version_dir = VersionedFolder(spark, folder).current()
    schema = StructType.fromJson(
        json.loads(Folder(spark, version_dir).read_text(_SCHEMA_FILE))
    )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **_VERBATIM_OPTIONS)
    return reader.csv(glob_escaped(version_dir), multiLine=True, mode="FAILFAST")


def read_plain_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all non-hidden files in ``folder`` as string columns, as a tool unaware of versioning would."""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        **_VERBATIM_OPTIONS,
        recursiveFileLookup=True,
        enforceSchema=False,
    )
    # Read the header separately: in multiLine mode, schema inference would treat the file paths as globs again.
    schema = reader.csv(glob_escaped(folder)).schema
    return reader.csv(glob_escaped(folder), schema, multiLine=True, mode="FAILFAST")


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let partitioned writes keep up to `MAX_OPEN_FILES` files open per task to avoid sorting and spilling all rows."""
    with _conf_lock:
        previous_value = spark.conf.get(_MAX_OPEN_FILES_KEY, None)
        spark.conf.set(_MAX_OPEN_FILES_KEY, previous_value or str(MAX_OPEN_FILES))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(_MAX_OPEN_FILES_KEY)


def _explode_source_numbers(folders: Iterable[Folder]) -> Column:
    """Return an expression that explodes into the index of every source that ``file_name`` belongs to."""
    roots = constant_array((f"{folder.uri}/" for folder in folders), "string")

    def normalize_uri(uri: Column) -> Column:
        return F.regexp_replace(uri, ":/+", ":/")

    def match_source(root: Column, idx: Column) -> Column:
        return F.when(
            normalize_uri(F.concat("file_name", F.lit("/"))).startswith(
                normalize_uri(root)
            ),
            idx,
        )

    return F.explode(F.array_compact(F.transform(roots, match_source)))


def _get_columns_by_source(headers_df: DataFrame, n_sources: int) -> list[list[str]]:
    """Return each source's header names, deduplicated case-insensitively and keeping the first occurrence."""
    columns = [{} for _ in range(n_sources)]
    distinct_headers_df = headers_df.groupBy("source_no", "names").agg(
        F.min("file_name").alias("first_file")
    )
    for header in sorted(
        distinct_headers_df.collect(), key=lambda header: header.first_file
    ):
        for name in header.names:
            columns[header.source_no].setdefault(name.lower(), name)
    return [list(names.values()) for names in columns]


def _add_cell_columns(
    deliveries: Deliveries,
    source_no: Column,
    columns: list[list[str]],
    separators: Mapping[str, str],
) -> DataFrame:
    """Split data rows into ``cell_<n>`` columns in source column order. Only malformed lines keep their raw text."""
    source_columns = constant_array(columns, "array<string>")[F.col("source_no")]
    positions = F.transform(
        source_columns, lambda name: F.array_position("names", name).cast("int") - 1
    )
    raw_fields = dispatch_by_separator(
        lambda separator: split_raw_fields(F.col("line_text"), separator), separators
    )
    body_df = deliveries.body(source_no=source_no, positions=positions)

    def build_cell_expr(i: int) -> str:
        field = f"get(fields, get(positions, {i}))"
        is_quoted_empty = f"""get(written, get(positions, {i})) = '""'"""
        return f"if({field} != '' OR {is_quoted_empty}, {field}, NULL) AS cell_{i}"

    return body_df.withColumn(
        "written", F.when(F.col("line_text").contains('""'), raw_fields)
    ).selectExpr(
        *("file_name", "line_no", "problem", "is_set_aside", "width"),
        *(f"nvl2(problem, {name}, NULL) AS {name}" for name in ("line_text", "fields")),
        *map(build_cell_expr, range(max(map(len, columns)))),
        "source_no",
    )
