"""Tests for casting, filtering, labeling and column selection. Records are synthetic and intentionally malformed."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hemalake import registry
from hemalake.functions.hashing import row_fingerprint
from hemalake.operators import cleaning, columns
from hemalake.operators.unions import union_common, union_sources
from tests.compare import collect_sorted_rows


def apply_step(spark, values, step, output_column="x"):
    """Apply ``step`` to ``values`` in a string column ``x`` and return the output values in input order."""
    df = spark.createDataFrame(list(enumerate(values)), "position int, x string")
    return [
        row[output_column]
        for row in sorted(step(df).collect(), key=lambda row: row.position)
    ]


def test_coerce_numeric_accepts_only_decimal_and_scientific_notation(spark):
    valid = {" 12 ": 12, "1e1": 10, "010101": 10101, "+.5": 0.5, "5.": 5, "-1E-1": -0.1}
    invalid = [
        "12,5",
        "12d",
        "12f",
        "0x1p3",
        "NaN",
        "Infinity",
        "",
        "7\n",
        "1 2",
        ".",
        None,
    ]
    actual = apply_step(
        spark,
        [*valid, *invalid],
        lambda df: cleaning.coerce_numeric(df, ["x", "absent"]),
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_nan_in_a_numeric_column_becomes_null(spark):
    df = spark.createDataFrame([(math.nan, 3)], "a double, b bigint")
    assert collect_sorted_rows(cleaning.coerce_numeric(df, ["a", "b"])) == [(None, 3.0)]


def test_normalize_text_only_uppercases_and_trims(spark):
    names = [
        " cusco ",
        "\u00a0\tjunín\n",
        "san  juan",
        " " * 50_000 + "a" + " " * 50_000 + "b",
        None,
    ]
    actual = apply_step(spark, names, lambda df: cleaning.normalize_text(df, ["x"]))
    assert actual == ["CUSCO", "JUNÍN", "SAN  JUAN", "A" + " " * 50_000 + "B", None]


def test_derive_label_uses_first_rule_with_substring_match(spark):
    labels = {
        " normal ": 0,
        "ANORMAL": 0,
        "anemia normal": 0,
        "Sin anemia": 1,
        "x" * 9000 + "85018": 1,
        "D509": None,
    }
    actual = apply_step(
        spark,
        [*labels, None],
        lambda df: cleaning.derive_label(df, "x", registry.LABEL_RULES, "y"),
        "y",
    )
    assert actual == [*labels.values(), None]


def test_derive_label_handles_numeric_and_missing_columns(spark):
    df = spark.createDataFrame([(85018.0,)], "code double")
    assert cleaning.derive_label(df, "code", registry.LABEL_RULES, "y").first().y == 1
    assert (
        cleaning.derive_label(df, "absent", registry.LABEL_RULES, "y").first().y is None
    )


def test_convert_units_requires_exact_unit_match(spark):
    df = spark.createDataFrame(
        [(4.0, "A"), (5.0, "a"), (6.0, "A "), (7.0, None)], "age double, unit string"
    )
    assert collect_sorted_rows(
        cleaning.convert_units(df, "age", "unit", {"A": 12}), "age"
    ) == [(5,), (6,), (7,), (48,)]
    assert cleaning.convert_units(df, "age", "absent", {"A": 12}) is df


def test_filters_use_inclusive_bounds_and_drop_nulls(spark):
    ages = ["-1", "59.99", "59.995", "60", "s/d", None]
    assert apply_step(spark, ages, lambda df: cleaning.age_filter(df, "x", 59.99)) == [
        -1,
        59.99,
    ]
    readings = ["4", "20", "3.99", "20.01", None]
    assert apply_step(
        spark, readings, lambda df: cleaning.range_filter(df, "x", 4, 20)
    ) == [4, 20]
    assert (
        apply_step(
            spark, readings, lambda df: cleaning.range_filter(df, "absent", 4, 20)
        )
        == readings
    )


def test_drops_unlabeled_rows_and_keeps_null_features(spark):
    df = spark.createDataFrame([(1, None), (None, 2)], "target int, x int")
    assert collect_sorted_rows(cleaning.drop_unlabeled(df, "target")) == [(1, None)]


def test_counts_duplicates_per_file(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("b", None)], "file string, x int"
    )
    assert collect_sorted_rows(cleaning.dedup_rows(df, "n")) == [
        ("a", None, 2),
        ("b", None, 1),
    ]


def test_dedup_key_includes_columns_dropped_afterwards(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (1, None, "a"),
        (1, "a", ""),
        (2, "a", None),
    ]
    df = spark.createDataFrame(rows, "kept int, `first.note` string, second string")
    deduped_df = cleaning.dedup_rows(
        df, "n", then_drop=["first.note", "second", "absent"]
    )
    assert collect_sorted_rows(deduped_df) == [(1, 1), (1, 1), (1, 2), (2, 1)]


def test_infers_types_from_all_values(spark):
    names = ["whole", "gap", "decimal", "word", "empty", "too.big"]
    rows = [
        (" 007", "1", "1", "1", None, "1"),
        ("-2", None, "2.5", "12d", None, "9223372036854775808"),
    ]
    typed_df = cleaning.infer_types(
        spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in names))
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
        "double",
    ]
    assert collect_sorted_rows(typed_df, "whole") == [(-2,), (7,)]


def test_column_names_are_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["DISTRITO", "distrito", "Edad"])
    assert columns.prune_columns(df, ["distrito", "absent"]).first().asDict() == {
        "DISTRITO": 1,
        "Edad": 3,
    }
    assert columns.select_present(
        df, ["Edad", "absent", "distrito"]
    ).first().asDict() == {"Edad": 3, "distrito": 2}
    renamed_df = columns.harmonize_headers(
        df, {"Edad": "EdadMeses", "edad": "other", "absent": "x"}
    )
    assert renamed_df.columns == ["DISTRITO", "distrito", "EdadMeses"]


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(columns.MissingColumnsError, match="age, place"):
        columns.select_present(spark.range(1), ["id"], required=["age", "id", "place"])


def test_identifiers_are_dropped_by_prefix_or_name(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4)], ["ID_eess", "PK_REGISTRO", "sw", "idh_2019"]
    )
    assert columns.drop_id_columns(
        df, registry.ID_PREFIXES, registry.ID_NAMES
    ).columns == ["idh_2019"]


def test_drops_leaking_columns_and_reports_suspected_leakage(spark, caplog):
    df = spark.createDataFrame(
        [(1, 2, 3, 4)], ["Hbc", "hb_ajustada", "has_anemia", "age"]
    )
    result_df, suspect_columns = columns.drop_leaking_columns(
        df, "has_anemia", ["Hbc"], registry.LEAKAGE_NAME_SUBSTRINGS
    )
    assert result_df.columns == ["hb_ajustada", "has_anemia", "age"]
    assert suspect_columns == ["hb_ajustada"] and "hb_ajustada" in caplog.text
    with pytest.raises(columns.LeakageError, match="Hbc"):
        columns.drop_leaking_columns(df, "has_anemia", ["HBC"], [])


def test_selects_numeric_and_categorical_features_by_type(spark):
    df = spark.createDataFrame(
        [], "id bigint, y int, flag tinyint, x double, s string, b boolean, t timestamp"
    )
    assert columns.select_features(df, "y", ["id"]) == (["flag", "x"], ["s"])


def test_union_aligns_by_name_and_widens_mixed_types_to_string(spark):
    first_df = spark.createDataFrame([(1, 2.5)], "flag bigint, x double")
    second_df = spark.createDataFrame(
        [("z", 3, "SI")], "extra string, x int, flag string"
    )
    assert collect_sorted_rows(union_sources([first_df, second_df])) == [
        ("1", 2.5, None),
        ("SI", 3.0, "z"),
    ]
    with pytest.raises(ValueError, match="no table"):
        union_sources([])


def test_drops_rows_missing_a_column_unless_all_sources_lack_it(spark):
    with_sex_df = spark.createDataFrame([("F", 1, 9)], "sex string, age int, extra int")
    without_sex_df = spark.createDataFrame([(2,)], "age int")
    common_columns = ["age", "sex"]
    assert collect_sorted_rows(
        cleaning.drop_incomplete_rows(
            union_common([without_sex_df, with_sex_df], common_columns), common_columns
        )
    ) == [(1, "F")]
    assert collect_sorted_rows(
        cleaning.drop_incomplete_rows(
            union_common([without_sex_df, without_sex_df], common_columns),
            common_columns,
        )
    ) == [(2,), (2,)]


def test_fingerprints_match_iff_rows_are_equal(spark):
    texts = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a|1", "b"),
        ("a", "1|b"),
        ("-1", None),
        (None, "-1"),
        (None, None),
    ]
    timestamps = [
        datetime(2024, 1, 1, microsecond=micros, tzinfo=timezone.utc)
        for micros in (1, 2)
    ]
    rows = [
        (*pair, number, timestamp)
        for pair in texts
        for number in (0.0, -0.0, None)
        for timestamp in timestamps
    ]
    df = spark.createDataFrame(rows, "a string, b string, x double, t timestamp")
    reordered_df = df.select("t", "x", "b", "a")
    digests_df = df.select(row_fingerprint(df.schema)).union(
        reordered_df.select(row_fingerprint(reordered_df.schema))
    )
    assert digests_df.distinct().count() == df.distinct().count() == 32


@pytest.mark.parametrize("then_drop", [[], ["note"]])
def test_dedup_bounds_partition_size_for_large_skewed_input(
    spark, monkeypatch, then_drop
):
    df = spark.range(0, 9000, numPartitions=1).selectExpr(
        "if(id < 6000, id DIV 2, NULL) AS `the.key`",
        "if(id < 8000, if(id % 2 = 0, 0.0D, -0.0D), double('NaN')) AS x",
        "if(id < 100, string(id), NULL) AS note",
    )
    expected = collect_sorted_rows(cleaning.dedup_rows(df, "n", then_drop).drop("x"))
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 500)
    deduped_df = cleaning.dedup_rows(df, "n", then_drop)
    assert collect_sorted_rows(deduped_df.drop("x")) == expected
    assert (
        max(
            deduped_df.selectExpr("spark_partition_id() AS task")
            .toPandas()
            .task.value_counts()
        )
        < 250
    )
    assert cleaning.dedup_rows(df, then_drop=then_drop).count() == len(expected)
