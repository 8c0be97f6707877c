"""Read CSV files from an inbox folder into the DataFrame of lines that `Deliveries` expects.

Files are stored at ``<inbox>/<kind>/<file name>``, and names must be unique across kinds. A large file may be a
folder of part files, ordered by name. Both files and folders must be moved into the inbox with an atomic rename.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.sources.folders import Folder, glob_escaped
from hemalake.sources.record_lines import (
    TEXT_OPTIONS,
    join_record_lines,
    add_line_metadata,
    scan_lines,
)
from hemalake.sources.tables import UNLIMITED_FILE_AGE


def read_inbox(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read the records of all files in the inbox as ``file_name``, ``line_no``, ``kind`` and ``line_text``.

    Every action re-reads the files. Use `Deliveries.stored` for jobs that run multiple actions.
    """
    file_name, kind = _extract_file_name_and_kind(spark, inbox_dir)
    return join_record_lines(
        scan_lines(spark, [([str(inbox_dir)], kind)], file_name)
    ).records


def stream_inbox(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Stream the text lines of files as they arrive. Pass each micro-batch to `join_record_lines`."""
    reader = spark.readStream.options(**TEXT_OPTIONS, maxFileAge=UNLIMITED_FILE_AGE)
    return add_line_metadata(
        reader.text(glob_escaped(str(inbox_dir))),
        *_extract_file_name_and_kind(spark, inbox_dir),
    )


def _extract_file_name_and_kind(
    spark: SparkSession, inbox_dir: str
) -> tuple[Column, Column]:
    depth = Folder(spark, inbox_dir).uri.count("/") + 1

    def get_path_segment(offset: int) -> Column:
        return F.expr(
            f"substring_index(substring_index(_metadata.file_path, '/', {depth + offset}), '/', -1)"
        )

    return get_path_segment(2), get_path_segment(1)
