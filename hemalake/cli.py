"""Run a job from the command line and print its summary."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from hemalake.jobs.calibration import recalibrate_job
from hemalake.jobs.end_to_end import raw_to_report_job
from hemalake.jobs.evaluate import evaluate_job
from hemalake.jobs.incremental import MergedDataset, RefreshedDataset
from hemalake.jobs.inputs import (
    Registry,
    RegistryFiles,
    RegistryTables,
    read_dataset,
    read_rows,
)
from hemalake.jobs.prepare import (
    check_files_job,
    dataset_folders,
    delivered_files_job,
    etl_job,
    quarantine_job,
    resolve_districts_job,
)
from hemalake.jobs.profile import profile_job
from hemalake.jobs.programs import estimate_program_effects
from hemalake.jobs.releases import Releases
from hemalake.jobs.scoring import score_unlabeled_job
from hemalake.jobs.thresholds import threshold_stability_job
from hemalake.jobs.train import train_job
from hemalake.ml.classifiers import Logistic
from hemalake.ml.pipelines import predict_labels
from hemalake.operators.comparison import compare_models
from hemalake.operators.profiling import SOURCE, class_balance
from hemalake.plans.districts import DistrictRegister
from hemalake.registry import (
    DIAGNOSES,
    GLOBAL_DATASET,
    LABEL,
    LOGISTIC_MODEL,
    REGIONAL_DATASET,
)
from hemalake.session import build_session
from hemalake.sources.csv_files import CsvSource
from hemalake.sources.deliveries import Deliveries
from hemalake.sources.inbox import read_inbox
from hemalake.sources.stores import ModelStore, publish_table
from hemalake.streaming.intake import read_ingestion_log, start_file_ingestion
from hemalake.streaming.sinks import read_append_sink, read_snapshot_sink
from hemalake.streaming.tables import TABLE_STREAMS, retrain_and_score

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

SUMMARY_LINES = 200


def profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """profile the raw sources"""
    return profile_job(spark, _resolve_registry(options), options.out)


def prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """build the regional and the national training dataset"""
    return etl_job(spark, _resolve_registry(options), options.out)


def quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """write the records that cleaning discards, with their reasons"""
    return class_balance(
        quarantine_job(
            spark, _resolve_registry(options).read(spark).sources, options.out
        ),
        "reason",
        [SOURCE],
    )


def train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """tune the models of each dataset and save the winners"""
    return train_job(spark, _resolve_dataset_paths(options), options.models)


def evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """report on the saved models, using the rows that training held out"""
    return evaluate_job(
        spark, _resolve_dataset_paths(options), options.models, options.out
    )


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """prepare, train and evaluate, going on from the last finished phase"""
    return raw_to_report_job(spark, _resolve_registry(options), options.out)


def score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """score a table of children with a saved model"""
    model = ModelStore(spark, options.models).load(*options.model)
    scored = publish_table(
        predict_labels(model, read_rows(spark, options.children)), options.out
    )
    return class_balance(scored, "prediction")


def score_unlabeled(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """score the raw records that have no usable diagnosis with the saved national model"""
    scored = score_unlabeled_job(
        spark, _resolve_registry(options), options.models, options.out
    )
    return class_balance(scored, "prediction", [SOURCE])


def calibrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """save the models of a dataset again with a map from score to real risk, learned on its holdout"""
    return recalibrate_job(
        spark, _resolve_dataset_paths(options), options.models, options.out
    )


def compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """test whether one model's lead over another on the same cases is more than chance"""
    return publish_table(
        compare_models(read_rows(spark, options.scores), ["dataset"]), options.out
    )


def cut_offs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """show how far the cut-off for a wanted recall moves between folds and regions"""
    report = threshold_stability_job(
        read_rows(spark, options.children), Logistic(), options.recall
    )
    return publish_table(report, options.out)


def programs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """compare anemia among each social program's members and comparable other children"""
    return estimate_program_effects(read_dataset(spark, options.children), options.out)


def resolve_districts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """give each national diagnosis a district code, by its names, their near spellings or its position"""
    diagnoses = read_rows(spark, options.diagnoses, DIAGNOSES.separator)
    districts = read_rows(spark, options.districts)
    return class_balance(
        resolve_districts_job(diagnoses, districts, options.out), "match_type"
    )


def release(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """put datasets into folders with fixed names, as plain CSV for other tools, keeping what they replace"""
    paths = _resolve_dataset_paths(options)
    releases = Releases.below(spark, options.out, paths)
    releases.publish({name: read_rows(spark, path) for name, path in paths.items()})
    return releases.contents()


def restore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """put back what an earlier run of the release command published"""
    releases = Releases.below(spark, options.out, options.names)
    releases.restore(options.run)
    return releases.contents()


def check_inbox(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """report the malformed records of all files of an inbox, and write the others"""
    malformed = check_files_job(
        Deliveries.stored(read_inbox(spark, options.inbox)), options.out
    )
    return class_balance(malformed, "problem", ["file_name"])


def intake(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """load the new files of an inbox into a landing store"""
    start_file_ingestion(
        spark, options.inbox, options.out, options.every
    ).awaitTermination()
    return read_ingestion_log(spark, options.out)


def prepare_inbox(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """build the national dataset from all files of an inbox"""
    register = DistrictRegister(read_rows(spark, options.districts))
    dataset = delivered_files_job(
        Deliveries.stored(read_inbox(spark, options.inbox)), register, options.out
    )
    return class_balance(dataset, LABEL)


def merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """add the unseen visits of an extract to a stored regional dataset"""
    dataset = MergedDataset(
        spark, options.out, DistrictRegister(read_rows(spark, options.districts))
    )
    return spark.createDataFrame([dataset.merge(read_rows(spark, options.extract))])


def refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """replace the rows of each resent file in a stored regional dataset"""
    dataset = RefreshedDataset(
        spark, options.out, DistrictRegister(read_rows(spark, options.districts))
    )
    for path in options.files:
        dataset.refresh(PurePosixPath(path).name, read_rows(spark, path))
    return dataset.sizes()


def stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """keep a dataset or a statistic current as files are added to the tables"""
    TABLE_STREAMS[options.what](
        spark, options.tables, options.out, options.every
    ).awaitTermination()
    if options.what == "regional-dataset":
        return class_balance(read_append_sink(spark, options.out), LABEL)
    return read_snapshot_sink(spark, options.out)


def retrain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """republish the regional models as visits arrive, and score arriving children with the latest"""
    scores = retrain_and_score(
        spark, options.tables, options.models, options.out, options.every
    )
    return class_balance(scores, "prediction", ["model_version"])


def build_parser() -> argparse.ArgumentParser:
    registry = argparse.ArgumentParser(add_help=False)
    registry.add_argument(
        "--tables", help="folder of Parquet tables, in place of the four CSV options"
    )
    registry.add_argument("--regional", nargs="+", help="CSV files of regional visits")
    registry.add_argument(
        "--diagnoses", help="CSV file of national diagnoses, separated by ';'"
    )
    registry.add_argument("--screenings", help="CSV file of national screenings")
    registry.add_argument("--districts", help="CSV file of the district register")

    datasets = argparse.ArgumentParser(add_help=False)
    choice = datasets.add_mutually_exclusive_group(required=True)
    choice.add_argument("--prepared", help="output folder of the prepare command")
    choice.add_argument(
        "--dataset",
        nargs=2,
        action="append",
        metavar=("NAME", "PATH"),
        help="may be repeated",
    )

    out = _build_required_option_parser("--out", "output folder")
    models = _build_required_option_parser("--models", "folder of saved models")
    inbox = _build_required_option_parser(
        "--inbox", "folder with the subfolders regional, diagnoses and screenings"
    )
    tables = _build_required_option_parser("--tables", "folder of Parquet tables")
    districts = _build_required_option_parser(
        "--districts", "Parquet or CSV district register"
    )
    regional = _build_required_option_parser(
        "--children", "the regional dataset, or a Parquet or CSV table like it"
    )
    every = argparse.ArgumentParser(add_help=False)
    every.add_argument(
        "--every",
        help="keep running and look for new files this often, e.g. '5 minutes'",
    )

    parser = argparse.ArgumentParser(prog="hemalake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Job, *option_groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, parents=option_groups
        )
        added.set_defaults(job=job)
        return added

    for job in (profile, prepare, quarantine, run):
        command(job, registry, out)
    command(train, datasets, models)
    command(evaluate, datasets, models, out)
    command(
        score,
        _build_required_option_parser("--children", "Parquet or CSV table to score"),
        models,
        out,
    ).add_argument(
        "--model",
        nargs=2,
        default=(REGIONAL_DATASET, LOGISTIC_MODEL),
        metavar=("DATASET", "NAME"),
    )
    command(score_unlabeled, registry, models, out)
    command(calibrate, datasets, models, out)
    command(
        compare,
        _build_required_option_parser(
            "--scores", "table of dataset, model_name, case_id, target and score"
        ),
        out,
    )
    command(cut_offs, regional, out).add_argument(
        "--recall", nargs="+", type=int, default=[90], metavar="PERCENT"
    )
    command(programs, regional, out)
    command(
        resolve_districts,
        _build_required_option_parser(
            "--diagnoses", "Parquet or CSV table of diagnoses"
        ),
        districts,
        out,
    )
    command(release, datasets, out)
    restoring = command(restore, out)
    restoring.add_argument(
        "--run",
        required=True,
        type=int,
        help="number of the run, as the release command logs it",
    )
    restoring.add_argument(
        "--names",
        nargs="+",
        default=[GLOBAL_DATASET, REGIONAL_DATASET],
        help="datasets to restore",
    )
    command(check_inbox, inbox, out)
    command(intake, inbox, out, every)
    command(prepare_inbox, inbox, districts, out)
    command(
        merge,
        _build_required_option_parser("--extract", "Parquet table of visits"),
        districts,
        out,
    )
    command(refresh, districts, out).add_argument(
        "files", nargs="+", help="regional CSV files"
    )
    command(stream, tables, out, every).add_argument("what", choices=TABLE_STREAMS)
    command(retrain, tables, models, out, every)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hemalake").setLevel(logging.INFO)
    summary = options.job(build_session(f"hemalake {options.job.__name__}"), options)
    summary.orderBy(*summary.columns[:2]).show(SUMMARY_LINES, truncate=False)


def _build_required_option_parser(
    name: str, description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(name, required=True, help=description)
    return parser


def _resolve_registry(options: argparse.Namespace) -> Registry:
    if options.tables:
        return RegistryTables(options.tables)
    if not (
        options.regional
        and options.diagnoses
        and options.screenings
        and options.districts
    ):
        raise SystemExit(
            "Give --tables, or all of --regional, --diagnoses, --screenings and --districts."
        )
    return RegistryFiles(
        regional=[
            CsvSource(PurePosixPath(path).name, path) for path in options.regional
        ],
        diagnoses=CsvSource("diagnoses", options.diagnoses, DIAGNOSES.separator),
        screenings=CsvSource("screenings", options.screenings),
        districts=CsvSource("districts", options.districts),
    )


def _resolve_dataset_paths(options: argparse.Namespace) -> dict[str, str]:
    return (
        dataset_folders(options.prepared) if options.prepared else dict(options.dataset)
    )
