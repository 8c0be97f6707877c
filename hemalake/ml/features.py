"""Feature preprocessing: fit statistics on training data and apply them to any DataFrame.

Numeric columns are imputed with the exact median, centered and scaled by the population standard deviation.
Categorical columns are imputed with a constant and one-hot encoded using the training categories. MLlib's ``Imputer``
and ``StandardScaler`` would use an approximate median and the sample standard deviation, and need a pass each; here
one scan covers all numeric columns and another all categorical columns, across all cross-validation folds.

The output is sparse: a row stores its scaled values and one entry per categorical column, regardless of cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemalake.functions.literals import constant_array, double_sql, quoted
from hemalake.ml.categories import CATEGORY_SCHEMA, CategoryIndex, index_categories
from hemalake.operators.columns import FeatureRoles, require_columns, select_features
from hemalake.operators.lookup import Lookup
from hemalake.operators.quantiles import summarize_values
from hemalake.operators.sampling import FOLD, SPLIT_SIDE
from hemalake.registry import LABEL, ROW_ID, SOURCE_FILE, UNKNOWN_CATEGORY
from hemalake.runtime import create_small_dataframe, run_concurrently
from hemalake.sources.folders import glob_escaped

SCALED_NUMERIC_COL = "scaled_numbers"
INDICATORS_COL = "set_indicators"
FEATURES_COL = "features"
NON_FEATURE_COLUMNS = (ROW_ID, SOURCE_FILE, SPLIT_SIDE, FOLD)
NO_CATEGORIES = CategoryIndex({}, None)


class NumericFeature(NamedTuple):
    column: str
    median: float
    mean: float
    scale: float


class FeatureModel(Model, MLReadable, MLWritable):
    """Fitted preprocessing stage that adds the ``features`` vector column, built entirely in the JVM."""

    statistics = Param(
        Params._dummy(), "statistics", "column, median, mean and scale of each number"
    )
    widths = Param(
        Params._dummy(), "widths", "the number of categories of each text column"
    )

    def __init__(
        self,
        numeric: Sequence[NumericFeature] = (),
        categories: CategoryIndex = NO_CATEGORIES,
    ):
        super().__init__()
        self._set(
            statistics=[list(feature) for feature in numeric], widths=categories.widths
        )
        self.lookup = categories.lookup

    @property
    def numeric(self) -> list[NumericFeature]:
        """The numeric features, excluding columns whose training values were all missing."""
        return [
            NumericFeature(*values) for values in self.getOrDefault(self.statistics)
        ]

    @property
    def categorical(self) -> dict[str, int]:
        """The number of one-hot indicators for each categorical column."""
        return self.getOrDefault(self.widths)

    @property
    def n_features(self) -> int:
        return len(self.numeric) + sum(self.categorical.values())

    @property
    def input_columns(self) -> list[str]:
        return [*(feature.column for feature in self.numeric), *self.categorical]

    @property
    def vector_metadata(self) -> dict:
        """Vector size metadata for MLlib. Indicators stay continuous because oversampling makes them fractional."""
        return {"ml_attr": {"num_attrs": self.n_features}}

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return ``feature_no``, ``feature_name``, ``column_name`` and ``category``, with numeric features first."""
        numeric_rows = [
            (i, f"num__{feature.column}", feature.column, None)
            for i, feature in enumerate(self.numeric)
        ]
        df = create_small_dataframe(
            spark,
            numeric_rows,
            "feature_no int, feature_name string, column_name string, category string",
        )
        if not self.categorical:
            return df
        column = constant_array(self.categorical, "string")[F.col("column_no")]
        name = F.concat(F.lit("cat__"), column, F.lit("_"), "category")
        return df.union(
            self.lookup.table.select(
                F.col("indicator_no") + len(numeric_rows), name, column, "category"
            )
        )

    def unscaled(self) -> FeatureModel:
        """Return a copy of this model that does not center or scale numeric features."""
        numeric = [feature._replace(mean=0.0, scale=1.0) for feature in self.numeric]
        return FeatureModel(numeric, CategoryIndex(self.categorical, self.lookup))

    def write(self) -> DefaultParamsWriter:
        return _FeatureModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FeatureModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.input_columns)
        numeric_cols = {
            f"_number_{i}": F.expr(_scaled_numeric_sql(feature))
            for i, feature in enumerate(self.numeric)
        }
        df = _with_indicator_indices(self, dataset).withColumns(numeric_cols)
        index_cols = [f"_slot_{i}" for i in range(len(self.categorical))]
        encoded_cols = [f"{name}_block" for name in index_cols]
        if index_cols:
            # The encoder reads category counts from the metadata. Unseen values map to the last index, which it drops.
            nominal_cols = (
                F.nvl(index, F.lit(size)).alias(
                    name,
                    metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
                )
                for name, index, size in zip(
                    index_cols, _slot_indices(self), self.categorical.values()
                )
            )
            df = df.select("*", *nominal_cols)
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols)
                .fit(df)
                .transform(df)
            )
        df = VectorAssembler(
            inputCols=[*numeric_cols, *encoded_cols], outputCol="_vector"
        ).transform(df)
        keep_cols = (quoted(name) for name in dataset.columns if name != FEATURES_COL)
        return df.select(
            *keep_cols,
            F.col("_vector").alias(FEATURES_COL, metadata=self.vector_metadata),
        )


class _FeatureModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.categorical:
            self.instance.lookup.table.write.parquet(f"{path}/categories")


class _FeatureModelReader(DefaultParamsReader):
    def load(self, path: str) -> FeatureModel:
        model = super().load(path)
        if model.categorical:
            categories_df = self.sparkSession.read.schema(CATEGORY_SCHEMA).parquet(
                glob_escaped(f"{path}/categories")
            )
            model.lookup = Lookup.measured(categories_df)
        return model


class FeatureEstimator(Estimator):
    """Estimator that fits a `FeatureModel`, inferring column roles from their data types."""

    def __init__(
        self, label: str = LABEL, ignored_cols: Collection[str] = NON_FEATURE_COLUMNS
    ):
        super().__init__()
        self._label = label
        self._ignored = ignored_cols

    def roles(self, df: DataFrame) -> FeatureRoles:
        return select_features(df, self._label, self._ignored)

    def _fit(self, dataset: DataFrame) -> FeatureModel:
        return self.fit_out_of_fold(dataset.withColumn(FOLD, F.lit(-1)), 0)[0]

    def fit_out_of_fold(self, df: DataFrame, n_folds: int) -> list[FeatureModel]:
        """Fit one model per fold with that fold held out, plus a final model on all rows."""
        numeric, categorical = self.roles(df.drop(FOLD))
        if not (numeric or categorical):
            raise ValueError("The table has no numeric or text column to learn from.")
        fit_results = run_concurrently(
            df.sparkSession,
            lambda: _fit_numeric_features(df, numeric, n_folds),
            lambda: _fit_categories(df, categorical, n_folds),
        )
        return list(map(FeatureModel, *fit_results))


def impute_median(
    model: FeatureModel, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute missing numeric values with the training medians. Columns with no fitted median become null."""
    imputed_sql = {
        feature.column: imputed_numeric_sql(feature) for feature in model.numeric
    }
    return df.withColumns(
        {name: F.expr(imputed_sql.get(name, "double(NULL)")) for name in columns}
    )


def impute_constant(
    df: DataFrame, columns: Sequence[str], value: str = UNKNOWN_CATEGORY
) -> DataFrame:
    """Impute missing categorical values with a constant."""
    return df.fillna(value, [quoted(name) for name in columns])


def standardize(
    model: FeatureModel, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute and standardize numeric columns using training statistics. Columns with no statistics become null."""
    scaled_sql = {
        feature.column: _scaled_numeric_sql(feature) for feature in model.numeric
    }
    return df.withColumns(
        {name: F.expr(scaled_sql.get(name, "double(NULL)")) for name in columns}
    )


def standardize_out_of_fold(
    models: Sequence[FeatureModel], df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like `standardize`, but each row uses the model fitted with its fold held out."""
    by_fold = [
        {feature.column: feature for feature in model.numeric} for model in models
    ]

    def fold_statistic_sql(name: str, statistic: str) -> str:
        values = (
            (
                double_sql(getattr(stats[name], statistic))
                if name in stats
                else "double(NULL)"
            )
            for stats in by_fold
        )
        return f"array({', '.join(values)})[{FOLD}]"

    def standardize_column(name: str) -> Column:
        median, mean, scale = (
            fold_statistic_sql(name, statistic)
            for statistic in ("median", "mean", "scale")
        )
        return F.expr(f"(coalesce({_numeric_sql(name)}, {median}) - {mean}) / {scale}")

    return df.withColumns({name: standardize_column(name) for name in columns})


def one_hot(model: FeatureModel, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per input row and categorical column, with the category and its one-hot index (null if unseen)."""
    encodings = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(filled_text(name)).alias("category"),
            F.lit(n_categories).alias("n_slots"),
            index.alias("slot_no"),
        )
        for (name, n_categories), index in zip(
            model.categorical.items(), _slot_indices(model)
        )
    ]
    return _with_indicator_indices(model, df).select(
        *keep_cols, F.inline(F.array(*encodings))
    )


def assemble_features(model: FeatureModel, df: DataFrame) -> DataFrame:
    """Add ``scaled_numbers`` and ``set_indicators`` (the ``indicator_no`` and ``value`` of each nonzero indicator).

    Unseen categories set no indicator. `with_sparse_vectors` and `to_dense_array` combine both into a full vector.
    """
    require_columns(df, model.input_columns)
    numeric = f"CAST(array({', '.join(map(_scaled_numeric_sql, model.numeric))}) AS array<double>)"
    indicators = f"transform(array_compact({INDICATORS_COL}), no -> named_struct('indicator_no', no, 'value', 1.0D))"
    return _with_indicator_indices(model, df).withColumns(
        {SCALED_NUMERIC_COL: F.expr(numeric), INDICATORS_COL: F.expr(indicators)}
    )


def with_sparse_vectors(
    model: FeatureModel, assembled_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and a sparse ``features`` vector for each assembled row. Indicators may be fractional.

    MLlib's transformers can only set indicators to 1, so the vector's fields are built as a struct and converted
    to the vector type by passing the Arrow batches through unchanged.
    """
    n_numeric = len(model.numeric)
    indicator_indices = F.transform(
        f"{INDICATORS_COL}.indicator_no", lambda index: index + n_numeric
    )
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(model.n_features).alias("size"),
        F.concat(constant_array(range(n_numeric), "int"), indicator_indices).alias(
            "indices"
        ),
        F.concat(SCALED_NUMERIC_COL, f"{INDICATORS_COL}.value").alias("values"),
    )
    schema = StructType([assembled_df.schema[name] for name in keep_cols])
    schema.add(FEATURES_COL, VectorUDT(), metadata=model.vector_metadata)
    return assembled_df.select(
        *keep_cols, vector_struct.alias(FEATURES_COL)
    ).mapInArrow(lambda batches: batches, schema)


def to_dense_array(model: FeatureModel) -> Column:
    """Return an expression that expands the assembled features into a dense array."""
    value = f"aggregate({INDICATORS_COL}, zero, (found, entry) -> if(entry.indicator_no = no, entry.value, found))"
    zeros = f"array_repeat(0.0D, {sum(model.categorical.values())})"
    return F.expr(
        f"concat({SCALED_NUMERIC_COL}, transform({zeros}, (zero, no) -> {value}))"
    )


def explode_features(
    model: FeatureModel, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and feature, with the feature's index, name and value."""
    exploded = F.posexplode(to_dense_array(model)).alias("feature_no", "feature_value")
    lookup = Lookup.measured(
        model.feature_table(df.sparkSession).select("feature_no", "feature_name")
    )
    named_df = lookup.join(
        assemble_features(model, df).select(*keep_cols, exploded),
        ["feature_no"],
        match_nulls=False,
    )
    return named_df.select(*keep_cols, "feature_no", "feature_name", "feature_value")


def describe_roles(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each column's role, null count and number of output features, with no limit on cardinality."""
    numeric, categorical = FeatureEstimator(label).roles(df)
    # Each column produces one feature per distinct value of its key expression below.
    columns = [
        (label, "label", "NULL"),
        *(
            (name, "numeric", f"nvl2({_numeric_sql(name)}, '', NULL)")
            for name in numeric
        ),
        *((name, "categorical", filled_text(name)) for name in categorical),
    ]
    names, roles, _ = zip(*columns)
    stack_args = ", ".join(
        f"{i}, {quoted(name)} IS NULL, string({key})"
        for i, (name, _, key) in enumerate(columns)
    )
    return (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_no, is_null, key)"
        )
        .groupBy("column_no")
        .agg(
            F.expr("count_if(is_null) AS n_null"),
            F.expr("count(DISTINCT key) AS n_features"),
        )
        .select(
            constant_array(names, "string")[F.col("column_no")].alias("column_name"),
            constant_array(roles, "string")[F.col("column_no")].alias("feature_role"),
            "n_null",
            "n_features",
        )
    )


def imputed_numeric_sql(feature: NumericFeature) -> str:
    """Return SQL that imputes a numeric column with its training median."""
    return f"coalesce({_numeric_sql(feature.column)}, {double_sql(feature.median)})"


def filled_text(column: str) -> str:
    """Return SQL that imputes a categorical column with `UNKNOWN_CATEGORY`."""
    return f"coalesce(string({quoted(column)}), '{UNKNOWN_CATEGORY}')"


def _numeric_sql(column: str) -> str:
    return f"nanvl(double({quoted(column)}), NULL)"


def _scaled_numeric_sql(feature: NumericFeature) -> str:
    return f"({imputed_numeric_sql(feature)} - {double_sql(feature.mean)}) / {double_sql(feature.scale)}"


def _with_indicator_indices(model: FeatureModel, df: DataFrame) -> DataFrame:
    """Add ``set_indicators`` with the indicator index of each categorical column, or null for unseen categories."""
    index_cols = [f"_indicator_{i}" for i in range(len(model.categorical))]
    for i, name in enumerate(model.categorical):
        select_exprs = ("category", f"indicator_no AS {index_cols[i]}")
        column_lookup = model.lookup.reduced(
            lambda table: table.filter(f"column_no = {i}").selectExpr(*select_exprs)
        )
        imputed_df = df.withColumn("_category", F.expr(filled_text(name)))
        df = column_lookup.join(
            imputed_df, {"_category": "category"}, match_nulls=False
        )
    return df.withColumn(INDICATORS_COL, F.array(*index_cols).cast("array<int>")).drop(
        "_category", *index_cols
    )


def _slot_indices(model: FeatureModel) -> list[Column]:
    """Convert the global indices from `_with_indicator_indices` to per-column category indices (null if unseen)."""
    offsets = accumulate(model.categorical.values(), initial=0)
    return [
        F.col(INDICATORS_COL)[i] - offset
        for i, offset in zip(range(len(model.categorical)), offsets)
    ]


def _count_values_by_fold(
    df: DataFrame, exprs: Sequence[str], value_col: str, n_folds: int
) -> DataFrame:
    """Count rows by fold, ``column_no`` and value, repeating each count for every ``model_no`` trained on that fold."""
    stack_args = ", ".join(f"{i}, {expr}" for i, expr in enumerate(exprs))
    stacked_df = df.selectExpr(
        FOLD, f"stack({len(exprs)}, {stack_args}) AS (column_no, {value_col})"
    )
    counts_df = stacked_df.groupBy(*stacked_df.columns).count()
    return counts_df.selectExpr(
        "*", f"explode(sequence(0, {n_folds})) AS model_no"
    ).filter(f"model_no != {FOLD}")


def _fit_numeric_features(
    df: DataFrame, columns: Sequence[str], n_folds: int
) -> list[list[NumericFeature]]:
    features_by_model = [[] for _ in range(n_folds + 1)]
    if columns:
        counts_df = _count_values_by_fold(
            df, list(map(_numeric_sql, columns)), "number", n_folds
        )
        summary_df = summarize_values(
            counts_df, ["model_no", "column_no"], "number", "count"
        ).filter("n_values > 0")
        for summary in sorted(summary_df.collect()):
            features_by_model[summary.model_no].append(
                _build_numeric_feature(columns[summary.column_no], summary)
            )
    return features_by_model


def _fit_categories(
    df: DataFrame, columns: Sequence[str], n_folds: int
) -> list[CategoryIndex]:
    if not columns:
        return [NO_CATEGORIES] * (n_folds + 1)
    counts_df = _count_values_by_fold(
        df, list(map(filled_text, columns)), "category", n_folds
    )
    return index_categories(counts_df, columns, n_folds + 1)


def _build_numeric_feature(column: str, summary: Row) -> NumericFeature:
    """Compute post-imputation statistics by pooling the observed values with one median per missing value."""
    if summary.min_value == summary.max_value:
        return NumericFeature(column, summary.p50, summary.p50, 1.0)
    n_rows = summary.n_values + summary.n_missing
    delta = summary.p50 - summary.mean_value
    sum_squares = (
        summary.squared_deviations
        + delta * delta * summary.n_values * summary.n_missing / n_rows
    )
    mean = summary.mean_value + delta * summary.n_missing / n_rows
    return NumericFeature(
        column, summary.p50, mean, math.sqrt(sum_squares / n_rows) or 1.0
    )
