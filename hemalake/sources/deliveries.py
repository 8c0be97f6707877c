"""Parse delivered CSV files stored as a DataFrame of lines, using each file's own header.

Each line is one complete CSV record: ``(file_name, line_no, kind, line_text)``. A file's lowest-numbered line is its
header. Headers are treated as data rather than schemas, so a single query plan can read any number of files with
different columns, and a file of any size can be distributed across tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemalake.functions.csv_fields import is_well_quoted, split_fields, nullify_missing
from hemalake.functions.literals import quoted
from hemalake.functions.text import infer_type
from hemalake.operators.lookup import Lookup
from hemalake.registry import LAYOUTS
from hemalake.runtime import materialize, ensure_min_partitions

log = logging.getLogger(__name__)

KIND_SEPARATORS = {layout.kind: layout.separator for layout in LAYOUTS}

_BYTE_ORDER_MARK = "\\A\ufeff"
_MALFORMED_REASON_SQL = """CASE WHEN NOT is_well_quoted THEN 'bad_quote'
                   WHEN size(fields) > width THEN 'too_many_fields'
                   WHEN size(fields) < width THEN 'too_few_fields' END"""


def dispatch_by_separator(
    build_expr: Callable[[str], Column], separators: Mapping[str, str]
) -> Column:
    """Apply ``build_expr`` with the separator for each row's ``kind``, defaulting to a comma."""
    result = build_expr(",")
    for separator in sorted(set(separators.values()) - {","}):
        kinds = [kind for kind in separators if separators[kind] == separator]
        result = F.when(F.col("kind").isin(kinds), build_expr(separator)).otherwise(
            result
        )
    return result


def log_malformed_counts(malformed_lines: DataFrame) -> None:
    """Log the number of `Deliveries.malformed_lines` rows per file."""
    for file_name, n_lines in (
        malformed_lines.groupBy("file_name").count().toLocalIterator()
    ):
        log.warning("The file %s has %d malformed records.", file_name, n_lines)


class Deliveries:
    """Views over a DataFrame of CSV lines. Headers are detected once, unless provided, and shared by all views."""

    def __init__(
        self,
        lines: DataFrame,
        separators: Mapping[str, str] = KIND_SEPARATORS,
        header_lines: DataFrame | None = None,
    ):
        self._lines = lines
        self._separators = separators
        self._header_lines = header_lines

    @classmethod
    def stored(
        cls, lines: DataFrame, separators: Mapping[str, str] = KIND_SEPARATORS
    ) -> Deliveries:
        """Parse and checkpoint lines that are expensive to re-read. Headers are detected from the checkpoint."""
        return cls(materialize(cls(lines, separators)._with_fields(lines)), separators)

    def split_once(self) -> Deliveries:
        """Return the same files with their lines parsed and checkpointed, for jobs that read them repeatedly."""
        if "fields" in self._lines.columns:
            return self
        checkpointed = Deliveries.stored(
            ensure_min_partitions(self._lines), self._separators
        )
        checkpointed.headers = self.headers
        return checkpointed

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file: ``file_name``, ``kind``, ``header_line_no`` and the array ``names``."""
        lines = (
            self._first_lines() if self._header_lines is None else self._header_lines
        )
        without_bom = lines.withColumn(
            "line_text", F.regexp_replace("line_text", _BYTE_ORDER_MARK, "")
        )
        line_no = F.col("line_no").alias("header_line_no")
        return materialize(
            without_bom.select(
                "file_name", "kind", line_no, self._fields.alias("names")
            )
        )

    def only(self, header_condition: Column) -> Deliveries:
        """Filter to files whose row in `headers` matches the condition. Lines of other files are never parsed."""
        filtered = Deliveries(self._lines, self._separators)
        filtered._header_lookup = self._header_lookup.reduced(
            lambda headers: headers.filter(header_condition)
        )
        filtered.headers = filtered._header_lookup.table
        return filtered

    def header_columns(self) -> DataFrame:
        """Return one row per file and header column: ``file_name``, ``kind``, ``col_no`` and ``column_name``."""
        names = self.headers.selectExpr(
            "file_name", "kind", "posexplode(names) AS (position, column_name)"
        )
        return names.selectExpr(
            "file_name", "kind", "position + 1 AS col_no", "column_name"
        )

    def body(self, **header_exprs: Column) -> DataFrame:
        """Return the non-empty lines after each header, with ``fields``, ``problem`` and ``is_set_aside``.

        Lines with invalid quoting or more fields than the header are flagged ``is_set_aside``, as they are ambiguous.
        ``header_exprs`` are extra columns, evaluated in order on `headers`, once per file rather than per line.
        """

        def add_header_columns(headers: DataFrame) -> DataFrame:
            for name, expr in header_exprs.items():
                headers = headers.withColumn(name, expr)
            return headers.selectExpr(
                "file_name",
                "header_line_no",
                "size(names) width",
                *map(quoted, header_exprs),
            )

        lookup = self._header_lookup.reduced(add_header_columns)
        # When headers are provided, the lines come directly from text files, which Spark has already partitioned.
        lines = (
            ensure_min_partitions(self._lines)
            if self._header_lines is None
            else self._lines
        )
        lines = lookup.join(
            lines.filter("line_text != ''"), ["file_name"], "inner", match_nulls=False
        )
        return self._with_fields(lines.filter("line_no > header_line_no")).selectExpr(
            "*",
            f"{_MALFORMED_REASON_SQL} AS problem",
            "size(fields) > width OR NOT is_well_quoted AS is_set_aside",
        )

    def records(self, **header_exprs: Column) -> DataFrame:
        """Return the lines of `body` that were not rejected. Missing trailing fields are read as nulls."""
        return self.body(**header_exprs).filter("NOT is_set_aside")

    def malformed_lines(self) -> DataFrame:
        """Return the rejected or null-padded lines, with the reason and the actual and expected field counts."""
        return select_malformed_lines(self.body())

    def cells(self) -> DataFrame:
        """Return one row per record and header column, with missing-value markers converted to nulls."""
        pairs = self.records(names=F.col("names")).selectExpr(
            "file_name",
            "line_no",
            "posexplode(arrays_zip(names, fields)) AS (position, pair)",
        )
        return pairs.select(
            "file_name",
            "line_no",
            F.expr("position + 1 AS col_no"),
            F.expr("pair.names AS column_name"),
            nullify_missing(F.col("pair.fields")).alias("cell"),
        )

    def aligned(self, column_names: Sequence[str]) -> DataFrame:
        """Align records to the given header names. Output names are lowercased, and missing columns are null.

        Duplicate header names resolve to the first occurrence. All remaining cells are kept in ``other_cells``.
        """
        positions, cells = _build_column_selectors(
            {name.lower(): F.lit(name) for name in column_names}
        )
        selected_positions = F.array(*positions.values())
        indexed_columns = F.expr(
            "transform(names, (name, at) -> named_struct('name', name, 'at', at))"
        )
        extra_columns = F.filter(
            indexed_columns,
            lambda column: ~F.array_contains(selected_positions, column["at"]),
        )

        def build_extra_cell(column: Column) -> Column:
            return F.struct(
                column["name"].alias("name"),
                nullify_missing(F.get("fields", column["at"])).alias("cell"),
            )

        return self.records(**positions, others=extra_columns).select(
            "file_name",
            "kind",
            "line_no",
            *cells,
            F.transform("others", build_extra_cell).alias("other_cells"),
        )

    def distinct_records(
        self, columns: Mapping[str, Column] | None = None, **header_exprs: Column
    ) -> DataFrame:
        """Deduplicate records per file, returning the first occurrence, its ``columns`` and the count ``n_copies``.

        Duplicates must match on every column. Columns that are entirely numeric in a file are compared numerically.
        """
        positions, cells = _build_column_selectors(columns or {})
        file_columns = ["file_name", "kind", *header_exprs]
        earliest = (
            F.min(F.struct("line_no", *cells))
            if cells
            else F.struct(F.min("line_no").alias("line_no"))
        )
        return (
            self._with_typed_values(self.records(**positions, **header_exprs))
            .groupBy(F.expr("unhex(sha2(to_json(typed_values), 256))"), *file_columns)
            .agg(earliest.alias("earliest"), F.count("*").alias("n_copies"))
            .select(*file_columns, "earliest.*", "n_copies")
        )

    def inventory(self) -> DataFrame:
        """Return the record counts, column count and ordered header of every file, including files with no records."""
        counts = (
            self.body()
            .groupBy("file_name")
            .agg(
                F.expr("count_if(NOT is_set_aside) AS n_records"),
                F.expr("count_if(is_set_aside) AS n_overlong"),
            )
        )
        files = self.headers.selectExpr(
            "file_name",
            "kind",
            "size(names) n_columns",
            "array_join(names, '|') header",
        )
        return files.join(counts, "file_name", "left").fillna(0)

    def column_types(self) -> DataFrame:
        """Infer the type of each column in each file from all of its values."""
        observed_types = self._observed_types()
        return (
            self.header_columns()
            .drop("kind")
            .join(observed_types, ["file_name", "col_no"], "left")
            .fillna({"inferred_type": "text", "n_values": 0, "n_missing": 0})
        )

    def _first_lines(self) -> DataFrame:
        # An upper bound on header line numbers lets the scan skip the text of all later lines.
        first_line_nos = self._lines.groupBy("file_name").agg(
            F.min("line_no").alias("first")
        )
        max_header_line_no = first_line_nos.selectExpr(
            "coalesce(max(first), 0)"
        ).first()[0]
        by_file = self._lines.filter(F.col("line_no") <= max_header_line_no).groupBy(
            "file_name", "kind"
        )
        return by_file.agg(
            F.min("line_no").alias("line_no"),
            F.min_by("line_text", "line_no").alias("line_text"),
        )

    def _observed_types(self) -> DataFrame:
        return (
            self.cells()
            .groupBy("file_name", "col_no")
            .agg(
                infer_type(F.col("cell")).alias("inferred_type"),
                F.expr("count(cell) AS n_values"),
                F.expr("count_if(cell IS NULL) AS n_missing"),
            )
        )

    def _with_typed_values(self, records: DataFrame) -> DataFrame:
        """Add ``typed_values``: one string per header column, normalized so that equal values match."""
        ordered_types_sql = "array_sort(collect_list(struct(col_no, inferred_type))).inferred_type AS types"
        types = materialize(
            self._observed_types().groupBy("file_name").agg(F.expr(ordered_types_sql))
        )

        def normalize_value(column_type: Column, field: Column) -> Column:
            cell = nullify_missing(field)
            return (
                F.when(column_type == "integer", field.cast("bigint").cast("string"))
                .when(
                    column_type == "float", (cell.cast("double") + 0.0).cast("string")
                )
                .otherwise(cell)
            )

        with_types = Lookup.measured(types).join(
            records, ["file_name"], match_nulls=False
        )
        return with_types.withColumn(
            "typed_values", F.zip_with("types", "fields", normalize_value)
        )

    def _with_fields(self, lines: DataFrame) -> DataFrame:
        if "fields" in lines.columns:
            return lines
        quotes_valid = dispatch_by_separator(
            lambda sep: is_well_quoted(F.col("line_text"), sep), self._separators
        )
        # A generator evaluates the split once; with a projection, Spark would re-evaluate it in downstream filters.
        parsed = F.struct(
            self._fields.alias("fields"), quotes_valid.alias("is_well_quoted")
        )
        return lines.select("*", F.inline(F.array(parsed)))

    @cached_property
    def _header_lookup(self) -> Lookup:
        return Lookup.measured(self.headers)

    @cached_property
    def _fields(self) -> Column:
        return dispatch_by_separator(
            lambda sep: split_fields(F.col("line_text"), sep), self._separators
        )


def select_malformed_lines(body: DataFrame) -> DataFrame:
    """Build `Deliveries.malformed_lines` from the output of `Deliveries.body`."""
    n_fields_sql = "if(problem = 'bad_quote', NULL, size(fields)) AS n_fields"
    return body.filter("problem IS NOT NULL").selectExpr(
        "file_name",
        "line_no",
        "problem",
        n_fields_sql,
        "width AS n_expected",
        "line_text",
    )


def _build_column_selectors(
    columns: Mapping[str, Column],
) -> tuple[dict[str, Column], list[Column]]:
    """Build header position and cell value expressions from a mapping of output names to header names."""
    positions = {
        f"_at_{name}": F.array_position("names", header).cast("int") - 1
        for name, header in columns.items()
    }
    cells = [
        nullify_missing(F.get("fields", F.col(quoted(f"_at_{name}")))).alias(name)
        for name in columns
    ]
    return positions, cells
