"""Tests for CSV I/O and table stores. All file contents are synthetic, and many are deliberately malformed."""

import csv
import io
import random
import re
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hemalake.functions.csv_fields import MISSING_MARKERS, split_fields
from hemalake.operators.lookup import BROADCAST_LIMIT_SETTING
from hemalake.operators.ordering import ROWS_PER_RANGE_SETTING
from hemalake.runtime import materialize, get_shared_dir
from hemalake.sources import record_lines
from hemalake.sources.csv_files import (
    CsvScan,
    CsvSource,
    scan_csv,
    write_csv_sink,
    scan_sources,
    read_csv_sink,
    read_source,
)
from hemalake.sources.deliveries import Deliveries
from hemalake.sources.folders import RollingFolder, VersionedFolder, version_number
from hemalake.sources.inbox import read_inbox
from hemalake.sources.stores import KeyedTables, publish_table, read_published
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.tables import EDGE_CASE_TEXTS

TRICKY_TEXT = st.text('",;\\\r\n #añ', max_size=6)


def csv_line(fields, separator=",", quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def create_deliveries(spark, *lines) -> Deliveries:
    rows = [("a.csv", line_no, "regional", text) for line_no, text in enumerate(lines)]
    return Deliveries(
        spark.createDataFrame(
            rows, "file_name string, line_no bigint, kind string, line_text string"
        )
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(TRICKY_TEXT, min_size=1, max_size=5), min_size=30, max_size=40),
    st.sampled_from(",;"),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_quoted_csv(spark, records, separator, quoting):
    lines_df = spark.createDataFrame(
        [(csv_line(fields, separator, quoting),) for fields in records], "line string"
    )
    assert [
        row[0]
        for row in lines_df.select(split_fields(F.col("line"), separator)).collect()
    ] == records


def test_split_fields_preserves_large_quoted_field(spark):
    fields = ["a", 'say "hi", ' * 50_000, "z"]
    assert (
        spark.range(1).select(split_fields(F.lit(csv_line(fields)), ",")).first()[0]
        == fields
    )


def test_unknown_and_duplicate_columns_are_stored_in_other_cells(spark):
    row = (
        create_deliveries(spark, "Sexo,SEXO,Edad,Sexo", "F,x,NA,y")
        .aligned(["Edad", "Sexo", "Red"])
        .first()
    )
    assert (row.edad, row.sexo, row.red) == (None, "F", None)
    assert row.other_cells == [("SEXO", "x"), ("Sexo", "y")]


def test_deduplication_distinguishes_ids_beyond_double_precision(spark):
    deliveries = create_deliveries(
        spark, "id", "9007199254740992", "9007199254740993", "09007199254740993"
    )
    assert collect_sorted_rows(
        deliveries.distinct_records(), "line_no", "n_copies"
    ) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_reassembled_across_input_splits(
    spark, configure, tmp_path, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "150")
    choices = [
        "",
        "plain",
        '5" tall',
        '"a\nb"',
        '"\n\n"',
        '"x""\n""y"',
        '"q"',
        '"' + "long\n" * 60 + '"',
        '"a,;\n"',
    ]
    rng, expected = random.Random(3), []
    for kind, name, separator in [
        ("regional", "Niños A+B 1%.csv", ","),
        ("diagnoses", "casos.csv", ";"),
    ]:
        records = [
            separator.join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(30)
        ] + ["last"]
        (tmp_path / kind).mkdir()
        (tmp_path / kind / name).write_bytes(line_end.join(records).encode())
        line_no = 1
        for record in records:
            expected.append((name, line_no, kind, record))
            line_no += 1 + record.count("\n")
    assert collect_sorted_rows(read_inbox(spark, str(tmp_path))) == sorted(expected)


def parse_records_sequentially(text: str) -> list[tuple[int, str, bool]]:
    """Parse CSV sequentially, returning each record's starting line number, text and whether its quoting is valid."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|(?!")[^,\n]*)'
    records, start = [], 0
    while start < len(text):
        match = re.compile(rf"{field_pattern}(?:,{field_pattern})*\n").match(
            text, start
        )
        end = match.end() if match else text.index("\n", start) + 1
        records.append(
            (text.count("\n", 0, start) + 1, text[start : end - 1], bool(match))
        )
        start = end
    return records


@pytest.mark.parametrize(
    "huge", [False, True], ids=["plain windows", "ranges and shuffled joins"]
)
def test_unbalanced_quote_handling_matches_sequential_parser(
    spark, configure, tmp_path, huge
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    if huge:
        configure(BROADCAST_LIMIT_SETTING, "0")
        configure(ROWS_PER_RANGE_SETTING, "40")
    tokens = ['"', '"', '""', ",", "a", "\n", "\n", 'x","y\n', '","\n']
    text = (
        "a,b\n"
        + "".join(random.Random(4).choices(tokens, k=3000))
        + '\n"never closed\nlast,line\n'
    )
    (tmp_path / "regional").mkdir()
    (tmp_path / "regional" / "a.csv").write_text(text)
    lines_df = read_inbox(spark, str(tmp_path))
    expected = parse_records_sequentially(text)
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == [
        record[:2] for record in expected
    ]
    malformed_df = (
        Deliveries(lines_df)
        .malformed_lines()
        .filter("problem = 'bad_quote' AND n_fields IS NULL")
    )
    assert collect_sorted_rows(malformed_df, "line_no", "line_text") == [
        record[:2] for record in expected if not record[2]
    ]


def test_scan_reads_large_file_in_parallel_and_reports_malformed_lines(
    spark, configure, tmp_path, caplog
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    lines = [
        "Edad,Red,Sexo",
        "13,LIMA, SUR,M",
        '14,"LIMA,F',
        "15,CUSCO",
        *(f"{age},PUNO,F" for age in range(100, 1100)),
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    source = CsvSource("a", f"{tmp_path}/a.csv")
    scan = CsvScan(spark, [source])
    assert len(scan.table(source).inputFiles()) >= 10
    assert collect_sorted_rows(scan.table(source)) == [
        (15, "CUSCO", None),
        *((age, "PUNO", "F") for age in range(100, 1100)),
    ]
    assert [
        (Path(name).name, *rest)
        for name, *rest in collect_sorted_rows(scan.malformed_lines)
    ] == [
        ("a.csv", 2, "too_many_fields", 4, 3, lines[1]),
        ("a.csv", 3, "bad_quote", None, 3, lines[2]),
        ("a.csv", 4, "too_few_fields", 2, 3, lines[3]),
    ]
    assert "a.csv has 3 malformed records" in caplog.text


def test_scan_materializes_input_once_and_tolerates_split_size_changes(
    spark, configure, monkeypatch, tmp_path
):
    """Change the split size after every checkpoint to simulate executors being added or removed."""
    rng = random.Random(5)
    split_sizes = iter(range(150_000, 10**6, 37_001))
    rows = [
        (str(i), rng.randbytes(100).hex() + ("\nmore\nlines" if i % 700 == 0 else ""))
        for i in range(5000)
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["", 'n,"two\nlines"', *map(csv_line, rows)])
    )

    def materialize_and_resize_splits(df):
        materialized_df = materialize(df)
        configure("spark.sql.files.maxPartitionBytes", str(next(split_sizes)))
        return materialized_df

    configure("spark.sql.files.maxPartitionBytes", "100000")
    monkeypatch.setattr(record_lines, "materialize", materialize_and_resize_splits)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    result_df = scan_csv(spark, tmp_path / "a.csv")
    bytes_written = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.rglob("part-*")) - existing_files
    )
    assert result_df.columns == ["n", "two\nlines"] and collect_sorted_rows(
        result_df
    ) == sorted(rows)
    assert bytes_written < 1.2 * (tmp_path / "a.csv").stat().st_size


def test_inbox_is_materialized_once_and_source_files_are_not_reread(spark, tmp_path):
    rng = random.Random(6)
    csv_path = tmp_path / "regional" / "a.csv"
    csv_path.parent.mkdir()
    n_bytes = csv_path.write_text(
        "\n".join(f"{i},{rng.randbytes(100).hex()}" for i in range(2000))
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    deliveries = Deliveries.stored(read_inbox(spark, str(tmp_path))).split_once()
    materialized_dirs = {
        part.parent
        for part in set(checkpoint_dir.rglob("part-*")) - existing_files
        if part.stat().st_size > n_bytes / 20
    }
    csv_path.write_text("")
    assert len(materialized_dirs) == 1 and deliveries.records().count() == 1999


def test_multiline_records_are_materialized_only_at_block_boundaries(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    configure(BROADCAST_LIMIT_SETTING, "2000")
    texts = [csv_line([i, "a,b\nc,d\ne"], quoting=csv.QUOTE_ALL) for i in range(5000)]
    (tmp_path / "a.csv").write_text("\n".join(texts))
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(record_lines, "materialize", materialize_spy)
    lines = record_lines.scan_lines(
        spark, [([str(tmp_path)], F.lit("regional"))], F.lit("a.csv")
    )
    records_df, headers_df = record_lines.join_record_lines(lines)
    assert "hashpartitioning" not in get_physical_plan(records_df)
    assert collect_sorted_rows(records_df, "line_no", "line_text") == [
        (1 + 3 * i, text) for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(headers_df, "line_no", "line_text") == [(1, texts[0])]
    n_blocks, n_fetched = (df.count() for df in materialized_dfs)
    assert 1 < n_fetched <= n_blocks == 5


def test_unclosed_quotes_do_not_span_files_and_invalid_utf8_is_preserved(
    spark, configure, tmp_path
):
    configure("spark.sql.files.minPartitionNum", "1")
    (tmp_path / "regional").mkdir()
    contents = {
        "a.csv": b'h,i\nx",1\n2,"open',
        "b.csv": b'h,i\ny",3\n4,"Ni\xf1o\nsano"\n5,"open',
        "c.csv": b"\n\n",
    }
    for name, content in contents.items():
        (tmp_path / "regional" / name).write_bytes(content)
    result_df = read_inbox(spark, str(tmp_path)).selectExpr(
        "file_name", "line_no", "hex(line_text)"
    )
    assert [
        (name, line_no, bytes.fromhex(hex_text))
        for name, line_no, hex_text in collect_sorted_rows(result_df)
    ] == [
        ("a.csv", 1, b"h,i"),
        ("a.csv", 2, b'x",1'),
        ("a.csv", 3, b'2,"open'),
        ("b.csv", 1, b"h,i"),
        ("b.csv", 2, b'y",3'),
        ("b.csv", 3, b'4,"Ni\xf1o\nsano"'),
        ("b.csv", 5, b'5,"open'),
        ("c.csv", 1, b""),
        ("c.csv", 2, b""),
    ]


def test_typed_source_unions_files_by_column_name_and_preserves_empty_strings(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text('n,word\n1,""\n2,\n')
    (tmp_path / "2.csv").write_text("word,extra,n\nNA,x,3\n")
    df = read_source(spark, CsvSource("parts", str(tmp_path), types={"n": "int"}))
    assert collect_sorted_rows(df) == [(1, "", None), (2, None, None), (3, "NA", "x")]


def test_missing_markers_become_null_and_other_values_are_preserved(spark, tmp_path):
    non_null_values = [" NA", "na", 'say "hi"', "two\nlines", "back\\slash"]
    lines = [
        "\ufeffn;the.value",
        *(
            csv_line(pair, ";")
            for pair in enumerate([*MISSING_MARKERS, *non_null_values])
        ),
    ]
    (tmp_path / "a [1].csv").write_bytes("\r\n".join(lines).encode())
    df = scan_csv(spark, tmp_path / "a [1].csv", ";")
    assert df.columns == ["n", "the.value"]
    actual = [row[1] for row in sorted(df.collect(), key=lambda row: int(row.n))]
    assert actual == [None] * len(MISSING_MARKERS) + non_null_values


def test_each_source_has_its_own_header_separator_and_types(spark, tmp_path):
    (tmp_path / "Niños A.csv").write_text("age,flag\n1,1\n")
    (tmp_path / "b.csv").write_text("flag;age\nSI;2.5\n")
    sources = [
        CsvSource("Niños A", f"{tmp_path}/Niños A.csv"),
        CsvSource("b", f"{tmp_path}/b.csv", ";"),
    ]
    assert [df.first().asDict() for df in scan_sources(spark, sources, "origin")] == [
        {"origin": "Niños A", "age": 1, "flag": 1},
        {"origin": "b", "flag": "SI", "age": 2.5},
    ]
    missing_sources = [
        CsvSource("north", f"{tmp_path}/n.csv"),
        CsvSource("south", f"{tmp_path}/s.csv"),
    ]
    with pytest.raises(FileNotFoundError, match="north.*south"):
        scan_sources(spark, sources + missing_sources, "origin")


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TRICKY_TEXT, min_size=40, max_size=60))
def test_csv_sink_round_trip_preserves_values(spark, tmp_path_factory, texts):
    timestamp = datetime(2024, 3, 31, 1, 2, 3, 456789, tzinfo=timezone.utc)
    rows = [
        (text, 0.1 + 0.2, timestamp, text)
        for text in [*texts, *EDGE_CASE_TEXTS, "\ufeffx", None]
    ]
    df = spark.createDataFrame(
        rows, "first string, number double, moment timestamp, last string"
    )
    output_dir = tmp_path_factory.mktemp("export") / "new" / "folder"
    write_csv_sink(df, output_dir)
    path = write_csv_sink(df, output_dir)
    assert collect_sorted_rows(read_csv_sink(spark, output_dir)) == collect_sorted_rows(
        df
    )
    contents = (part.read_bytes().decode() for part in Path(path).glob("part-*"))
    stdlib_values = [
        row["last"]
        for text in contents
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]
    assert sorted(stdlib_values) == sorted(row[0] or "" for row in rows)


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    publish_table(spark.range(1), tmp_path)
    with pytest.raises(InterruptedError), VersionedFolder(
        spark, tmp_path
    ).publishing() as version_path:
        spark.range(5).write.parquet(version_path)
        raise InterruptedError
    assert read_published(spark, tmp_path).count() == 1
    publish_table(spark.range(2), tmp_path)
    assert read_published(spark, tmp_path).count() == 2
    assert (tmp_path / "notes.txt").exists()


def test_rolling_folder_deletes_only_its_own_versions(spark, tmp_path):
    publish_table(spark.range(1), tmp_path)
    folder = RollingFolder(spark, tmp_path, keep=2)
    for n_rows in range(2, 6):
        with folder.publishing() as version_path:
            spark.range(n_rows).write.parquet(version_path)
    assert list(map(version_number, folder.versions())) == [1, 4, 5]
    assert read_published(spark, tmp_path).count() == 5


def test_replacing_key_does_not_overwrite_similar_keys(spark, tmp_path):
    store = KeyedTables(spark, f"{tmp_path}/store [x]")
    keys = [("a_b", "c"), ("a", "b_c"), ("A", "b_c"), ("../..", ""), ("a_b", "c")]
    for i, key in enumerate(keys):
        store.replace(key, {"numbers": spark.range(i, i + 1)})
    assert collect_sorted_rows(store.read("numbers")) == [(1,), (2,), (3,), (4,)]
    assert collect_sorted_rows(store.read("numbers", keys[:1])) == [(4,)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
