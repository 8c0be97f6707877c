"""Tests for fill-in-the-middle (FIM) and its boundary set, checked against plain slicing. All text is synthetic."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemalake.llm import queries, queries_sql
from hemalake.llm.boundary_set import (
    CONTAINER_SPAN,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from hemalake.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from tests.compare import assert_same_table, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_documents_into_duckdb,
    generate_prose,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}
TEXTS = [
    *EDGE_CASE_TEXTS * 4,
    *["has <S> inside", "<P>", "<<P <S <M", "P> S> M><", "<|mid|> and <|", "x"] * 4,
    *(generate_prose(seed, 40).replace(". ", ".\n") for seed in range(40)),
    "plain ascii " * 20_000,
    "中文 😀\n" * 30_000,
    "y" * 200_000 + "\nlast line",
]


def reference_fill_in_middle(
    doc_id: int | None, text: str, settings: InfillingConfig
) -> tuple:
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[settings.unit], text)
    if (
        not text
        or any(sentinel in text for sentinel in settings.sentinels)
        or random_values[2] % 100 >= settings.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in random_values[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    context = [settings.prefix + prefix, settings.suffix + suffix]
    form, context = (
        ("spm", context[::-1])
        if random_values[3] % 100 < settings.spm_percent
        else ("psm", context)
    )
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(context) + settings.middle + middle,
    )


@pytest.mark.parametrize(
    "settings",
    [
        InfillingConfig(),
        InfillingConfig("word", 100, 50, seed=7),
        InfillingConfig("line", 80, 50, 2, "<|pre|>", "<|suf|>", "<|mid|>"),
    ],
    ids=lambda settings: settings.unit,
)
def test_fill_in_middle_matches_reference_and_round_trips(spark, settings):
    ids = [*range(-3, len(TEXTS) - 3), None, 5]
    fim_df = fill_in_middle(
        create_documents_df(spark, [*TEXTS, "no id", TEXTS[8]], ids).coalesce(1),
        settings,
    )
    rows = fim_df.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"), settings)
    ).collect()
    assert [row.doc_id for row in rows] == ids and {row.form for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    for row in rows:
        assert row[2:] == (
            *reference_fill_in_middle(row.doc_id, row.text or "", settings),
            row.text or "",
        )
    assert "Exchange" not in get_physical_plan(fim_df)


def test_rank_and_select_match_sorted_array_for_all_container_types():
    sample_uniform = np.random.default_rng(1).random
    chunks = [
        sample_uniform(CONTAINER_SPAN) < 0.01,
        sample_uniform(CONTAINER_SPAN) < 0.5,
        np.zeros(CONTAINER_SPAN, bool),
        np.ones(CONTAINER_SPAN, bool),
        np.repeat(sample_uniform(CONTAINER_SPAN // 128) < 0.5, 128)
        & (np.arange(CONTAINER_SPAN) > 200),
        np.repeat(sample_uniform(CONTAINER_SPAN // 256) < 0.5, 256)
        & (sample_uniform(CONTAINER_SPAN) < 0.5),
        sample_uniform(30_001) < 0.5,
    ]
    mask = np.concatenate(chunks)
    boundaries = BoundarySet(mask)
    members = np.flatnonzero(mask)
    offsets = np.arange(len(mask) + CONTAINER_SPAN)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types and len(
        boundaries
    ) == len(members)
    np.testing.assert_array_equal(boundaries.select(np.arange(len(members))), members)
    np.testing.assert_array_equal(
        boundaries.rank(offsets), np.searchsorted(members, offsets)
    )
    assert BoundarySet(np.zeros(9, bool)).rank(np.array([0, 5])).tolist() == [0, 0]


@pytest.mark.parametrize(
    "wrong", [{"unit": "page"}, {"middle": "<S>"}, {"prefix": ""}, {"middle": "##"}]
)
def test_rejects_config_that_cannot_round_trip(wrong):
    with pytest.raises(ValueError):
        InfillingConfig(**wrong)


def test_query_matches_reference_sql(spark, medium_dir):
    expected = load_documents_into_duckdb(medium_dir).sql(
        queries_sql.INFILLING_ROUND_TRIP
    )
    assert_same_table(queries.infilling_round_trip(spark, medium_dir), expected)
