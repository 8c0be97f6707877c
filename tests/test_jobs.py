"""End-to-end tests for the batch jobs. All CSV data in this module is synthetic."""

import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from hemalake import cli
from hemalake.jobs.evaluate import evaluate_job
from hemalake.jobs.inputs import RegistryFiles
from hemalake.jobs.profile import profile_job
from hemalake.ml.classifiers import Logistic, Tree
from hemalake.operators.columns import LeakageError, MissingColumnsError
from hemalake.queries import models
from hemalake.registry import COHORT_TABLES
from hemalake.sources.csv_files import CsvSource, write_csv_sink, read_csv_sink
from hemalake.sources.stores import read_published
from hemalake.sources.tables import read_table
from tests.brute_force import auc, sampling_tolerance, weighted_logistic_scores
from tests.compare import assert_same_table, collect_sorted_rows
from tests.tables import read_pandas

FILES = {
    "regional/Niños NORTE.csv": """Sexo,EdadMeses,Hemoglobina,UbigeoREN,Dx_anemia,Juntos,EESSS
F,12,10.5,010101,Anemia Leve,1,"Posta ""A"", anexo"
F,12.0,10.5,10101,Anemia Leve,1,"Posta ""A"", anexo"
M,60,12,10101,Normal,0,B
M,24,25,10101,Normal,0,B
NA,30,12,999999,Normal,0,B
""",
    "regional/Niños SUR.csv": "Dx_anemia,UbigeoREN,EdadMeses,Sexo,Juntos,hb_ajustada\nNormal,10101,6,M,SI,11\n",
    "diagnoses/casos.csv": "GENERO;EDAD_REGISTRO;DIAGNOSTICO;DEPARTAMENTO;PROVINCIA;DISTRITO\nM;8;ANEMIA;a;b; c\n",
    "screenings/dosajes.csv": "Edad,Tipo_edad,Sexo,Diagnostico,id_ubigeo\n4,A,F,85018.00,10101\n5,A,F,85018.00,10101\n",
}
DISTRICTS = """inei,departamento,provincia,distrito,altitude,latitude,longitude,idh_2019,pct_pobreza_total
010101,A,B,C,3000,-10,-75,0.4,30
"""
SMALL_GRID = (Logistic(1.0), Tree("gini", 3))


@pytest.fixture
def files(tmp_path) -> RegistryFiles:
    for name, text in FILES.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(text, encoding="utf-8")
    (tmp_path / "districts.csv").write_text(DISTRICTS)
    north, south, diagnoses, screenings = (
        CsvSource(
            Path(name).name, f"{tmp_path}/inbox/{name}", ";" if "casos" in name else ","
        )
        for name in FILES
    )
    return RegistryFiles(
        [north, south],
        diagnoses,
        screenings,
        CsvSource("districts", f"{tmp_path}/districts.csv"),
    )


def stop(*_args):
    raise InterruptedError


def assert_holdout_adds_up(row) -> None:
    assert (
        row.tn + row.fp + row.fn + row.tp == row.n_test
        and row.fn + row.tp == row.n_positive
    )
    assert row.recall == row.tp / row.n_positive


def test_prepare_and_prepare_inbox_build_same_national_dataset(
    spark, configure, files, tmp_path, capsys
):
    configure("spark.sql.session.timeZone", "UTC")
    (tmp_path / "inbox/screenings/refused.csv").write_text(
        "EDAD,id_ubigeo\n1,10101\n2,10101,too many\n"
    )
    source_args = ["--regional", *(source.path for source in files.regional)]
    source_args += [
        "--diagnoses",
        files.diagnoses.path,
        "--screenings",
        files.screenings.path,
    ]
    district_args = ["--districts", files.districts.path]
    cli.main(["prepare", *source_args, *district_args, "--out", f"{tmp_path}/a"])
    cli.main(
        [
            "prepare-inbox",
            "--inbox",
            f"{tmp_path}/inbox",
            *district_args,
            "--out",
            f"{tmp_path}/b",
        ]
    )
    assert "Masivo" in capsys.readouterr().out
    inbox_df = read_csv_sink(spark, f"{tmp_path}/b/Masivo").drop("file_name", "line_no")
    assert_same_table(read_csv_sink(spark, f"{tmp_path}/a/Masivo"), inbox_df)
    rejected_files_df = read_published(spark, f"{tmp_path}/b/refused_files")
    assert collect_sorted_rows(rejected_files_df, "file_name", "missing_required") == [
        ("refused.csv", "Edad")
    ]
    malformed_lines_df = read_published(spark, f"{tmp_path}/b/malformed_lines")
    assert collect_sorted_rows(malformed_lines_df, "file_name", "line_no") == [
        ("refused.csv", 3)
    ]


def test_refresh_uses_file_names_as_region_names(
    spark, configure, files, tmp_path, capsys
):
    configure("spark.sql.session.timeZone", "UTC")
    north, south = (source.path for source in files.regional)
    cli.main(
        [
            "refresh",
            north,
            south,
            north,
            "--districts",
            files.districts.path,
            "--out",
            f"{tmp_path}/out",
        ]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|NiñosNORTE.csv|2|1|" in stdout and "|NiñosSUR.csv|1|0|" in stdout


def test_profile_job_logs_and_skips_unreadable_source(spark, files, tmp_path, caplog):
    missing_source = CsvSource("Niños ESTE.csv", f"{tmp_path}/absent.csv")
    registry = RegistryFiles(
        [files.regional[0], missing_source],
        files.diagnoses,
        files.screenings,
        files.districts,
    )
    summary_df = profile_job(spark, registry, f"{tmp_path}/out")
    assert "Niños ESTE.csv" in caplog.text
    assert collect_sorted_rows(summary_df)[0] == (
        "Niños NORTE.csv",
        5,
        7,
        1,
        "sexo",
        20,
        "Normal",
        60,
        12,
        60,
    )
    statistics_df = read_published(spark, f"{tmp_path}/out/statistics")
    assert {name for (name,) in collect_sorted_rows(statistics_df, "column_name")} == {
        "edadmeses",
        "hemoglobina",
        "juntos",
        "edad_registro",
        "edad",
    }


def test_evaluate_job_rebuilds_holdout_for_each_cohort(spark, medium_dir):
    results = models.evaluate_job(spark, medium_dir).collect()
    assert (
        sorted((row.dataset, row.n_test) for row in results)
        == [("Masivo", 1000)] * 2 + [("Regional", 800)] * 2
    )
    for row in results:
        assert_holdout_adds_up(row)
        cohort = read_pandas(medium_dir, COHORT_TABLES[row.dataset])
        reference_auc = auc(cohort.target, weighted_logistic_scores(cohort, cohort))
        assert row.auc > 0.62 and row.auc == pytest.approx(
            reference_auc, abs=sampling_tolerance(cohort.target)
        )


def test_target_leakage_inflates_accuracy_of_every_model(spark, small_dir):
    results = {
        (row.variant, row.model_name): row
        for row in models.leakage_stress_test(spark, small_dir).collect()
    }
    assert (
        len(results) == 4
        and len({(row.n_test, row.n_positive) for row in results.values()}) == 1
    )
    for (variant, _), row in results.items():
        assert_holdout_adds_up(row)
        assert (row.accuracy > 0.98) == (variant == "leaky")
