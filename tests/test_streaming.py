"""Tests for streaming query restarts with out-of-order input. All CSV contents are synthetic."""

import shutil
from pathlib import Path

import pytest
from hemalake.sources.tables import read_table
from hemalake.streaming import intake
from tests.compare import collect_sorted_rows


def copy_input_files(source_dir: str, input_dir: Path, *part_numbers: int) -> None:
    """Copy selected part files of each table. Rows are shuffled, so duplicates and late data span micro-batches."""
    for table_dir in Path(source_dir).iterdir():
        target_dir = input_dir / table_dir.name
        target_dir.mkdir(parents=True, exist_ok=True)
        for part_number in range(3) if table_dir.stem == "districts" else part_numbers:
            name = f"part-{part_number}.parquet"
            shutil.copyfile(table_dir / name, target_dir / f".{name}").replace(
                target_dir / name
            )


def delete_last_commit(stream_dir: Path) -> None:
    """Simulate a crash between writing and committing the last micro-batch, so it is replayed on restart."""
    commits_dir = stream_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_ingestion_loads_files_exactly_once_and_quarantines_rejected_records(
    spark, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    landing_dir = tmp_path / "landing"
    (inbox_dir / "screenings").mkdir(parents=True)
    (inbox_dir / "screenings" / "a.csv").write_text(
        'Edad,id_ubigeo\n1,"10\n101"\n\n2,10101,too many\n'
    )
    intake.start_file_ingestion(spark, inbox_dir, landing_dir).awaitTermination()
    delete_last_commit(landing_dir)
    (inbox_dir / "screenings" / "b.csv").write_text(
        "id_ubigeo,Nota,Edad\n20202,x,3\n20202,x,3\n"
    )
    (inbox_dir / "screenings" / "c.csv").write_text("EDAD,id_ubigeo\n4,30303\n")
    for _ in range(2):
        intake.start_file_ingestion(spark, inbox_dir, landing_dir).awaitTermination()
    assert collect_sorted_rows(
        intake.read_ingestion_log(spark, landing_dir).drop("kind")
    ) == [
        ("a.csv", "loaded", 1, 1),
        ("b.csv", "loaded", 2, 0),
        ("c.csv", "refused", 0, 1),
    ]
    store = intake.get_landing_store(spark, landing_dir)
    assert collect_sorted_rows(store.read("screenings"), "edad", "id_ubigeo") == [
        ("1", "10\n101"),
        ("3", "20202"),
        ("3", "20202"),
    ]
    assert collect_sorted_rows(store.read("set_aside"), "line_text", "reason") == [
        ("2,10101,too many", "too_many_fields"),
        ("4,30303", "refused_file"),
    ]


def test_ingestion_quarantines_only_the_line_with_unclosed_quote(spark, tmp_path):
    (tmp_path / "inbox" / "screenings").mkdir(parents=True)
    lines = [f'{age},"10101' if age == 2 else f"{age},10101" for age in range(1000)]
    (tmp_path / "inbox" / "screenings" / "a.csv").write_text(
        "\n".join(["Edad,id_ubigeo", *lines])
    )
    intake.start_file_ingestion(
        spark, tmp_path / "inbox", tmp_path / "landing"
    ).awaitTermination()
    assert collect_sorted_rows(
        intake.read_ingestion_log(spark, tmp_path / "landing"),
        "n_stored",
        "n_set_aside",
    ) == [(999, 1)]
