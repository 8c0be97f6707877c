"""Test table helpers. All rows added here are synthetic, with intentionally malformed text."""

from __future__ import annotations

import random
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns, by table.
NON_NULL_COLUMNS = {
    "visits": ["source_file", "received_at"],
    "diagnoses": ["received_at"],
    "screenings": ["received_at"],
    "districts": [],
    "extract_lines": None,
    "global_cohort": None,
    "regional_cohort": ["row_id", "edadmeses", "target"],
    "new_children": ["row_id", "received_at"],
    "past_scores": ["case_id", "dataset", "model_name", "target", "score"],
}

NUMBER_TEXTS = [
    "7",
    " +7 ",
    "-1",
    ".5",
    "5.",
    "1e1",
    "4",
    "20",
    "3.99",
    "20.01",
    "59.99",
    "59.995",
    "12,5",
    "12d",
    "12f",
    "0x1p3",
    "NaN",
    "Infinity",
    "",
    " ",
    "7\n",
    "\t7",
    "\u0661\u0662",
    "1e",
    ".",
]
EDGE_CASE_TEXTS = [
    'a,"b";c',
    "line\nbreak",
    "cr\r\nlf",
    " padded ",
    "back\\slash\\",
    '"',
    '""',
    "",
    "NA",
    "null",
    "#hash",
    "tab\t",
    "it's",
    "${env:HOME}",
    "x" * 20_000,
    "e\u0301",
    "\U0001f9ea",
    "\uff21",
]
DIAGNOSES = [
    "Anormal",
    "Sin anemia",
    "anemia, hoy normal",
    " normal ",
    "85018.01",
    "D509",
    "nan",
    "",
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "31/04/2024",
    "1/3/2024",
    "2024-3-01",
    "2024-03-31 ",
    "29/02/2024",
    "2024-03",
]
NEW_YEAR = datetime(2024, 1, 1, 0, 0, 0, 1, tzinfo=timezone.utc)

EDGE_CASE_FILES = {
    ("_odd: 100% a+b/c.csv", "regional"): [
        '\ufeff"EdadMeses",Sexo,Sexo,UbigeoREN,Dx_anemia,"a,""b""",hb_x',
        "12,F,M,990101,Normal,1,x",
        "12.0,F,M,990101,Normal,1.0,x",
        '"12","F",M,990101.0,Normal,+1,"x"',
        "",
        "13,F,M,990101,Anemia,NA,",
        "13,F,M,990101,Anemia",
        '13,F,M,990101,Anemia,"",#N/A',
        '14," F",M,,"anemia,\nleve",-0.0,"say ""hi"""',
        '14," F",M,,"anemia,\nleve",0,"say ""hi"""',
        "15,M,M,990101,Normal,1,x,too many",
        ",,,,,,,",
        ",,,,,,",
        "16,M,F,990101,Normal,2,back\\",
    ],
    ("header only.csv", "screenings"): ["Edad,id_ubigeo"],
    ("wide numbers.csv", "diagnoses"): [
        "EDAD_REGISTRO;DEPARTAMENTO;PROVINCIA;DISTRITO;GENERO;DIAGNOSTICO;fits;overflows",
        "3; norte ;\u00a0alto;RÍO\t;F;anemia, leve;9223372036854775807;9223372036854775808",
        '4;NORTE;ALTO;RIO;M;"anemia; leve"; -007 ;1',
    ],
}


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pandas()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in NON_NULL_COLUMNS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Copy the tables, adding edge cases, nulls in every nullable column, and skew (one row is a third of the data)."""
    for table_name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        rows = table.to_pylist()
        rows += (
            _build_file_lines()
            if table_name == "extract_lines"
            else _build_row_variants(
                table_name, rows, non_null_columns or table.column_names
            )
        )
        random.Random(1).shuffle(rows)
        (output_dir / f"{table_name}.parquet").mkdir()
        for part in range(3):
            path = output_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::3], table.schema), path)
    return str(output_dir)


def _build_file_lines() -> list[dict]:
    return [
        {
            "file_name": file_name,
            "kind": kind,
            "line_no": 10 + 2 * position,
            "line_text": text,
        }
        for (file_name, kind), lines in EDGE_CASE_FILES.items()
        for position, text in enumerate(lines)
    ]


def _build_row_variants(
    table_name: str, rows: list[dict], non_null_columns: list[str]
) -> list[dict]:
    location = {"departamento": "Norte", "provincia": "Alto", "distrito": "Río"}
    valid_values, edge_cases = {
        "visits": (
            {
                "edadmeses": "12",
                "hemoglobina": "10",
                "dx_anemia": "Anemia",
                "ubigeoren": "990101",
                "sexo": "F",
            },
            {
                "edadmeses": NUMBER_TEXTS,
                "hemoglobina": NUMBER_TEXTS,
                "ubigeoren": ["990101.0", "0990101", "s/d"],
                "eesss": EDGE_CASE_TEXTS,
                "sexo": EDGE_CASE_TEXTS[:11],
                "dx_anemia": DIAGNOSES,
                "fechaatencion": DATES,
                "source_file": ["_odd: 100% a+b/[c].csv"],
                "received_at": [NEW_YEAR, NEW_YEAR.replace(microsecond=2)],
            },
        ),
        "diagnoses": (
            {"edad_registro": "12", "diagnostico": "ANEMIA", "genero": "M", **location},
            {
                "edad_registro": NUMBER_TEXTS,
                "diagnostico": DIAGNOSES,
                "distrito": ["\u00a0río\t\n", "RIO", "R ío"],
            },
        ),
        "screenings": (
            {
                "edad": "4",
                "tipo_edad": "A",
                "diagnostico": "85018.00",
                "id_ubigeo": "990101",
                "sexo": "F",
            },
            {"edad": [*NUMBER_TEXTS, "5"], "tipo_edad": ["a", "A ", "D", "M"]},
        ),
        "districts": ({"inei": "990202"}, {"inei": ["s/c", "990202.0"]}),
        "global_cohort": (
            {"target": 1},
            {"sexo": ["", "it's", "F "], "altitude": [-20.0, 500.0]},
        ),
        "regional_cohort": (
            {"target": 0},
            {"red": [*EDGE_CASE_TEXTS[-7:], "DESCONOCIDO"], "juntos": [2]},
        ),
        "new_children": (
            {},
            {"red": [*EDGE_CASE_TEXTS, "DESCONOCIDO"], "sw": [0], "alturaren": [1e9]},
        ),
        "past_scores": (
            {"target": 1},
            {"score": [0, 0.5, 1], "model_name": ["", "a/b", "A/B"], "edadmeses": [-1]},
        ),
    }[table_name]
    base_row = rows[0] | valid_values
    variants = [
        base_row | {column: value}
        for column, values in edge_cases.items()
        for value in values
    ]
    variants += [
        base_row | {column: None}
        for column in base_row
        if column not in non_null_columns
    ] * 2
    variants += (
        [base_row | location | {"inei": "990101"}] * 2
        if table_name == "districts"
        else [base_row] * (len(rows) // 2)
    )
    id_column = next(
        (column for column in ("row_id", "case_id") if column in base_row), None
    )
    return (
        [row | {id_column: i - 5} for i, row in enumerate(variants)]
        if id_column
        else variants
    )
