"""Batch scoring with the national model: unlabeled records excluded from training, and district-level risk."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.functions.literals import double_sql
from hemalake.jobs.inputs import Registry, read_registry
from hemalake.ml.coefficients import with_log_odds
from hemalake.ml.pipelines import predict_labels
from hemalake.operators.lookup import Lookup
from hemalake.operators.profiling import SOURCE
from hemalake.operators.unions import union_common
from hemalake.plans.records import AGE, Source, clinical_clean
from hemalake.registry import (
    DISTRICT_MEASURES,
    GLOBAL_DATASET,
    LABEL,
    LOGISTIC_MODEL,
    RECEIVED_AT,
)
from hemalake.runtime import materialize
from hemalake.sources.stores import ModelStore, publish_table

_CHILD_FEATURES = ("sexo", AGE)


def score_unlabeled_job(
    spark: SparkSession, registry: Registry, model_dir: str, out_dir: str
) -> DataFrame:
    """Score and publish the deduplicated records in the clinical scope whose diagnosis yields no label.

    The saved national logistic regression imputes missing values for scoring only. The job fails before
    writing any output if the model or a required column is missing.
    """
    model = ModelStore(spark, model_dir).load(GLOBAL_DATASET, LOGISTIC_MODEL)
    sources, register = read_registry(spark, registry)

    def select_unlabeled(source: Source) -> DataFrame:
        in_scope_df = clinical_clean(source.distinct(keep=[RECEIVED_AT]).tagged())
        return register.enrich(source.layout, in_scope_df.filter(f"{LABEL} IS NULL"))

    unlabeled_df = union_common(
        map(select_unlabeled, sources),
        [SOURCE, RECEIVED_AT, *_CHILD_FEATURES, *DISTRICT_MEASURES],
    )
    return publish_table(predict_labels(model, unlabeled_df), out_dir)


def compute_district_risks(
    model: PipelineModel, cohort_df: DataFrame, districts_df: DataFrame
) -> DataFrame:
    """Add the ``mean_score`` and ``flagged_share`` that the whole cohort would have if it lived in each district.

    Logistic regression log odds are the sum of a child term and a district term, so each distinct child profile
    and district is scored once. The terms are then cross joined in blocks, and only partial sums of the joined
    rows are shuffled.
    """

    def add_log_odds(df: DataFrame, output_col: str) -> DataFrame:
        missing_cols = {
            column: F.lit(None)
            for column in (*_CHILD_FEATURES, *DISTRICT_MEASURES)
            if column not in df.columns
        }
        return with_log_odds(model, df.withColumns(missing_cols), output_col).drop(
            *missing_cols
        )

    spark = cohort_df.sparkSession
    n_blocks = spark.sparkContext.defaultParallelism
    baseline = add_log_odds(spark.range(1), "odds").first().odds
    child_terms_df = add_log_odds(
        cohort_df.groupBy(*_CHILD_FEATURES).count(), "odds"
    ).selectExpr(
        "count",
        f"odds - {double_sql(baseline)} AS of_child",
        f"pmod(hash(odds), {n_blocks}) AS block",
    )
    scored_districts_df = materialize(add_log_odds(districts_df, "of_place"))
    district_terms_df = (
        scored_districts_df.select("of_place")
        .distinct()
        .withColumn("block", F.expr(f"explode(sequence(0, {n_blocks - 1}))"))
    )
    risks_df = (
        materialize(child_terms_df)
        .repartition(n_blocks, "block")
        .join(district_terms_df, "block")
        .groupBy("of_place")
        .agg(
            F.expr(
                "sum(count / (1 + exp(-of_child - of_place))) / sum(count) AS mean_score"
            ),
            F.expr(
                "sum(if(of_child + of_place > 0, count, 0)) / sum(count) AS flagged_share"
            ),
        )
    )
    return (
        Lookup.measured(materialize(risks_df))
        .join(scored_districts_df, ["of_place"])
        .drop("of_place")
    )
