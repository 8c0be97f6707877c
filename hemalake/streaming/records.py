"""Streaming jobs that incrementally update the regional dataset and its statistics.

Records can arrive months late and their duplicates even later, and none may be dropped or double-counted.
No watermark is used, so state grows with the number of distinct records. To limit state size, records are
cleaned first, and only the 32-byte fingerprint of each remaining record is stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemalake.functions.hashing import FINGERPRINT, row_fingerprint
from hemalake.operators.cleaning import drop_incomplete_rows
from hemalake.operators.unions import union_sources
from hemalake.plans import prevalence
from hemalake.plans.datasets import regional_input_columns, build_regional_rows
from hemalake.plans.districts import DistrictRegister
from hemalake.plans.records import Source, get_labeled_records
from hemalake.registry import GLOBAL_COLUMNS, LABEL, SOURCE_FILE, VISITS
from hemalake.streaming.sinks import start_append_sink, start_snapshot_sink


def start_regional_dataset(
    visits: DataFrame,
    register: DistrictRegister,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends the regional dataset rows for each new visit."""
    labeled = _label_source(Source(VISITS, visits))
    deduplicated = deduplicate_stream(
        labeled.select(*regional_input_columns(labeled.columns))
    )
    return start_append_sink(
        build_regional_rows(deduplicated, register), folder, interval
    )


def start_monthly_prevalence(
    visits: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains prevalence by region and month. Late records update the month of their visit."""
    labeled = _label_source(Source(VISITS, visits)).select(
        FINGERPRINT, SOURCE_FILE, prevalence.VISIT_DATE, LABEL
    )
    return start_snapshot_sink(
        prevalence.prevalence_by_month(deduplicate_stream(labeled)), folder, interval
    )


def start_global_class_balance(
    sources: Sequence[Source],
    register: DistrictRegister,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the national dataset's row counts and shares by source and class."""

    def count_dataset_rows(source: Source) -> DataFrame:
        # A complete record produces one dataset row per matching district with no missing measures.
        records = register.count_matches(
            source.layout, drop_incomplete_rows(_label_source(source), GLOBAL_COLUMNS)
        )
        table_name = F.lit(source.layout.table).alias("table_name")
        return records.filter("n_complete > 0").select(
            FINGERPRINT, table_name, LABEL, "n_complete"
        )

    deduplicated = deduplicate_stream(union_sources(map(count_dataset_rows, sources)))
    totals = deduplicated.groupBy("table_name", LABEL).agg(
        F.sum("n_complete").alias("n_rows")
    )
    share_sql = "n_rows / sum(n_rows) OVER () AS share"
    return start_snapshot_sink(
        totals, folder, interval, lambda df: df.selectExpr("*", share_sql)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Keep the first row seen for each ``fingerprint``, then drop that column.

    Streaming deduplication has no map-side combine, so a heavily duplicated record would skew the shuffle toward
    one task. Deduplicating within each Arrow batch first serves as that combine step.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[FINGERPRINT]
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return (
        stream.mapInArrow(deduplicate_batches, stream.schema)
        .dropDuplicates([FINGERPRINT])
        .drop(FINGERPRINT)
    )


def _label_source(source: Source) -> DataFrame:
    with_fingerprint = source.rows.withColumn(
        FINGERPRINT, row_fingerprint(source.rows.schema)
    )
    return get_labeled_records(source._replace(rows=with_fingerprint))
