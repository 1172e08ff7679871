"""The command line: ``python -m reviewmill <command>``, or this file under ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reviewmill.config import (
    DEFAULT_MODEL_NAME,
    DEFAULT_RUN_NAME,
    LAYERS,
    SPLITS,
    TrainingParams,
    layer_table,
)
from reviewmill.plans import scoring, tuning
from reviewmill.plans.chain import (
    STAGES,
    csv_to_silver,
    get_raw_sources,
    get_model_registry,
    run_pipeline,
)
from reviewmill.plans.gates import QualityLimits, refresh_bronze_gated
from reviewmill.plans.layers import (
    describe_layers,
    read_layer,
    refresh_layers,
    report_layers,
)
from reviewmill.plans.merges import merge_into_gold, list_superseded_key_dirs
from reviewmill.plans.runs import mark_stale_runs_killed, read_run_history
from reviewmill.plans.training import (
    PROBABILITIES_TABLE,
    RELIABILITY_TABLE,
    evaluate_probabilities,
    train_evaluate_multiclass,
)
from reviewmill.plans.uploads import load_csv_files
from reviewmill.queries import (
    evaluation,
    features,
    layers,
    profiles,
    serving,
    streams,
    training,
    uploads,
)
from reviewmill.runtime import (
    build_session,
    log,
    report,
    session_settings,
    log_all_rows,
)
from reviewmill.sources.csv_dialects import (
    ENCODINGS,
    HEADER_MODES,
    REVIEW_SCHEMA,
    CsvDialect,
)
from reviewmill.sources.csv_files import read_uploads
from reviewmill.sources.inputs import SCHEMAS
from reviewmill.sources.published import PublishedModel, publish_model
from reviewmill.sources.warehouse import Warehouse
from reviewmill.streaming import ingest, monitors, rollout
from reviewmill.streaming import scoring as live_scoring
from reviewmill.streaming.canary import (
    CANARY_TABLE,
    CANARY_PERCENT,
    start_canary_scoring,
    evaluate_canary,
)
from reviewmill.streaming.csv_intake import start_csv_ingestion
from reviewmill.streaming.sinks import AVAILABLE_NOW, Trigger, await_queries
from reviewmill.streaming.sources import (
    get_file_listing_settings,
    read_parquet_stream,
    read_upload_stream,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        uploads,
        layers,
        profiles,
        features,
        training,
        evaluation,
        serving,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming jobs by name: the function that starts one, and the kind of rows it reads.
STREAMS = {
    "uploads": (ingest.start_upload_intake, "review_uploads"),
    "bronze": (ingest.start_bronze_intake, "new_reviews"),
    "gold": (ingest.start_gold_intake, "new_reviews"),
    "scores": (live_scoring.start_review_scoring, "new_reviews"),
    "responses": (live_scoring.start_request_serving, "scoring_requests"),
    "versioned-scores": (rollout.start_versioned_scoring, "new_reviews"),
    "versioned-responses": (rollout.start_versioned_serving, "scoring_requests"),
    "hourly-predictions": (monitors.start_hourly_monitor, "scoring_requests"),
    "rolling-accuracy": (monitors.start_accuracy_monitor, "new_reviews"),
}


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the raw tables by large CSV exports, and set bad files and records aside in export_rejects."""
    paths = {split: getattr(args, split) for split in SPLITS}
    load_csv_files(_create_warehouse(spark, args), paths)


def intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take CSV files of any dialect, with all their columns, up to silver. Bad records go to csv_rejects."""
    csv_to_silver(
        _create_warehouse(spark, args),
        _get_csv_paths(args),
        _get_csv_dialect(args),
        args.columns,
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each CSV file of any dialect to its raw table once: those that have landed, or for good with --every."""
    warehouse = _create_warehouse(spark, args)
    options = (_get_csv_dialect(args), args.columns, _get_trigger(args))
    with session_settings(spark, get_file_listing_settings(spark)):
        await_queries(
            [
                start_csv_ingestion(warehouse, split, path, *options)
                for split, path in _get_csv_paths(args).items()
            ]
        )


def gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the layers from the raw tables only if bronze meets the limits. Otherwise fail and leave them alone."""
    warehouse = _create_warehouse(spark, args)
    limits = QualityLimits(
        *(getattr(args, field.name) for field in fields(QualityLimits))
    )
    sources = get_raw_sources(warehouse)
    gated = refresh_bronze_gated(warehouse, sources, limits)
    log_all_rows("bronze audit", gated.audits)
    if not gated.published:
        raise SystemExit(
            "the raw tables break the quality limits, so no layer was replaced"
        )
    refresh_layers(warehouse, sources, LAYERS[1:])


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from two raw tables of any namespace, and list the result."""
    warehouse = _create_warehouse(spark, args)
    sources = {split: getattr(args, split) for split in SPLITS}
    report_layers(
        warehouse,
        LAYERS,
        refresh_layers(
            warehouse, sources, run_id=args.run_id, take_over=args.take_over
        ),
    )
    report(spark, {"tables": describe_layers(warehouse, sources)})


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the unseen pairs in Parquet files of review, label to a gold table. Later refreshes keep them."""
    rows = spark.read.parquet(args.source)
    merge_into_gold(_create_warehouse(spark, args), rows, args.split)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the stages from uploaded files to a registered model: all of them, or the chosen ones."""
    stages = args.stages or (STAGES if args.uploads else STAGES[1:])
    run_pipeline(
        _create_warehouse(spark, args),
        read_uploads(spark, args.uploads) if args.uploads else None,
        stages,
        params=TrainingParams(*_get_training_param_values(args)),
        model_name=args.model,
        run_name=args.run_name,
        run_id=args.run_id,
        strict_labels=args.strict_labels,
    )


def multiclass(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, test and register a model of all labels in the gold tables, or of the chosen ones."""
    warehouse = _create_warehouse(spark, args)
    train, test = (
        _select_labeled_reviews(gold, args)
        for gold in read_layer(warehouse, "gold").values()
    )
    registry = get_model_registry(warehouse, args.model)
    params = TrainingParams(*_get_training_param_values(args))
    train_evaluate_multiclass(
        warehouse, registry, train, test, params=params, run_name=args.run_name
    )


def assess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Judge the probabilities of a multiclass model on gold test: losses and ROC area per class, and reliability."""
    warehouse = _create_warehouse(spark, args)
    test = _select_labeled_reviews(warehouse.read(layer_table("gold", "test")), args)
    evaluate_probabilities(
        warehouse, get_model_registry(warehouse, args.model), test, args.version
    )
    log_all_rows("classes", warehouse.read(PROBABILITIES_TABLE).orderBy("label_idx"))
    log_all_rows(
        "reliability", warehouse.read(RELIABILITY_TABLE).orderBy("confidence_bin")
    )


def tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate every combination of the given settings on gold train, and test the best on gold test."""
    warehouse = _create_warehouse(spark, args)
    grid = [
        TrainingParams(*values) for values in product(*_get_training_param_values(args))
    ]
    registry = get_model_registry(warehouse, args.model)
    tuned = tuning.cross_validate(
        warehouse, registry, grid, folds=args.folds, register=args.register
    )
    log_all_rows(
        "cross-validation",
        warehouse.read(tuning.RESULTS_TABLE).orderBy(desc("mean_auc_roc")),
    )
    log.info(
        "the best has %s and is stored in %s", tuned.run.metrics, tuned.fitted_path
    )


def runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show all training runs, the latest first, with their status, parameters and test metrics or error."""
    warehouse = _create_warehouse(spark, args)
    if args.close_after is not None:
        mark_stale_runs_killed(warehouse, timedelta(hours=args.close_after))
    log_all_rows(
        "runs", read_run_history(warehouse).orderBy("logged_at", ascending=False)
    )


def promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a version of one model into service under another model's name, keeping its number."""
    warehouse = _create_warehouse(spark, args)
    source = get_model_registry(warehouse, args.model)
    get_model_registry(warehouse, args.target).promote(
        source, args.version or source.number_in_service()
    )


def canary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score arriving reviews with the live model, and a share with the newest candidate. Then compare the two."""
    warehouse = _create_warehouse(spark, args)
    reviews = read_parquet_stream(spark, args.source, SCHEMAS["new_reviews"])
    live = get_model_registry(warehouse, args.live)
    candidates = get_model_registry(warehouse, args.model)
    with session_settings(spark, get_file_listing_settings(spark)):
        await_queries(
            start_canary_scoring(
                warehouse, reviews, live, candidates, args.percent, _get_trigger(args)
            )
        )
    trials(spark, args)


def trials(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show whether each candidate in canary_scores has so far done better or worse than the live model."""
    verdicts = evaluate_canary(_create_warehouse(spark, args).read(CANARY_TABLE))
    log_all_rows("trials", verdicts.orderBy("candidate_version", "live_version"))


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a version out of service. Running streams go back to the one before it at their next batch."""
    registry = get_model_registry(_create_warehouse(spark, args), args.model)
    (registry.reinstate if args.undo else registry.withdraw)(args.version)
    log.info("version %d of %s is in service", registry.number_in_service(), args.model)


def correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score again, into corrected_scores, the reviews that withdrawn versions scored in versioned_scores."""
    warehouse = _create_warehouse(spark, args)
    reviews = spark.read.option("recursiveFileLookup", True).parquet(args.source)
    rollout.rescore_after_rollback(
        warehouse, reviews, get_model_registry(warehouse, args.model)
    )


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that a table no longer uses, oldest first, for a retention job to remove."""
    warehouse = _create_warehouse(spark, args)
    folders = warehouse.superseded(args.table)
    del folders[max(0, len(folders) - args.keep) :]
    for split in SPLITS:
        if args.table == layer_table("gold", split):
            folders += list_superseded_key_dirs(warehouse, split)
    for folder in folders:
        print(folder)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a registered model as an MLlib pipeline that Spark can load alone, with its signature and example."""
    registry = get_model_registry(_create_warehouse(spark, args), args.model)
    version = registry.load(args.version)
    log.info(
        "exported to %s",
        publish_model(
            version, registry.input_example(version.number), args.target, args.model
        ),
    )


def apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score Parquet files with an exported model, unless they do not fit its signature."""
    published = PublishedModel.load(spark, args.exports, args.model, args.version)
    published.score(spark.read.parquet(args.source)).write.parquet(args.output)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score Parquet files of review_id, review into the table review_scores."""
    warehouse = _create_warehouse(spark, args)
    reviews = spark.read.parquet(args.source)
    scoring.score_table(
        warehouse, get_model_registry(warehouse, args.model), reviews, args.version
    )


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer Parquet files of request_id, body into the table responses."""
    warehouse = _create_warehouse(spark, args)
    requests = spark.read.parquet(args.source)
    scoring.serve_requests(
        warehouse, get_model_registry(warehouse, args.model), requests, args.version
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a folder until it has caught up, or for good with --every."""
    warehouse = _create_warehouse(spark, args)
    start, kind = STREAMS[args.job]
    is_csv = kind == "review_uploads"
    rows = (
        read_upload_stream(spark, args.source)
        if is_csv
        else read_parquet_stream(spark, args.source, SCHEMAS[kind])
    )
    options = {"trigger": _get_trigger(args)}
    if "model" in inspect.signature(start).parameters:
        options["model"] = (
            get_model_registry(warehouse, args.model).load(args.version).model
        )
    if "registry" in inspect.signature(start).parameters:
        if args.version is not None:
            raise SystemExit(
                f"{args.job} follows the registry, so it takes no --version"
            )
        options["registry"] = get_model_registry(warehouse, args.model)
    with session_settings(spark, get_file_listing_settings(spark)):
        await_queries(start(warehouse, rows, **options))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables, and show or store its result."""
    result = QUERIES[args.name](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        log_all_rows(args.name, result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewmill", description="Review refinement and sentiment jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, has_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        if has_warehouse:
            options.add_argument(
                "--namespace", required=True, help="catalog namespace of the tables"
            )
            options.add_argument(
                "--location",
                required=True,
                help="shared folder of tables, models and checkpoints",
            )
            options.add_argument(
                "--views",
                action="store_true",
                help="name tables by views, which readers never miss",
            )
        return options

    options = command(load)
    for split in SPLITS:
        options.add_argument(
            f"--{split}",
            required=True,
            metavar="PATH",
            help=f"CSV file or folder of {split} rows",
        )

    _add_csv_options(command(intake))

    options = command(follow)
    _add_csv_options(options)
    options.add_argument(
        "--every", metavar="INTERVAL", help='time between batches, such as "1 minute"'
    )

    options = command(gate)
    for field in fields(QualityLimits):
        options.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=type(field.default),
            default=field.default,
        )

    options = command(refresh)
    for split in SPLITS:
        options.add_argument(
            f"--{split}",
            required=True,
            metavar="TABLE",
            help=f"qualified name of the {split} table",
        )
    options.add_argument(
        "--run-id", help="repeat it after a failure to keep the tables already written"
    )
    options.add_argument(
        "--take-over",
        action="store_true",
        help="replace managed layer tables of other jobs",
    )

    options = command(merge)
    options.add_argument("split", choices=SPLITS)
    options.add_argument("source", help="file or folder to read")

    options = command(run)
    options.add_argument(
        "--model", default=DEFAULT_MODEL_NAME, help="name to register the model under"
    )
    options.add_argument(
        "--uploads",
        metavar="FOLDER",
        help="CSV files below train/ and test/; else the raw tables",
    )
    options.add_argument("--stages", nargs="+", choices=STAGES)
    options.add_argument(
        "--run-id",
        help="repeat it after a failure to keep the layer tables already written",
    )
    options.add_argument("--run-name", default=DEFAULT_RUN_NAME)
    options.add_argument(
        "--strict-labels",
        action="store_true",
        help="fail on training labels other than 1 and 2",
    )
    _add_training_options(options)

    options = command(multiclass)
    options.add_argument(
        "--model", required=True, help="name to register the model under"
    )
    options.add_argument(
        "--labels", type=int, nargs="+", help="the raw labels that are classes"
    )
    options.add_argument("--run-name", default=DEFAULT_RUN_NAME)
    _add_training_options(options)

    options = command(assess)
    options.add_argument("--model", required=True, help="name of the registered model")
    options.add_argument(
        "--version", type=int, help="model version; by default the one in service"
    )
    options.add_argument(
        "--labels", type=int, nargs="+", help="the raw labels that are classes"
    )

    options = command(tune)
    options.add_argument(
        "--model",
        default=DEFAULT_MODEL_NAME,
        help="name of the model that the run belongs to",
    )
    options.add_argument("--folds", type=int, default=tuning.NUM_FOLDS)
    options.add_argument(
        "--register", action="store_true", help="put the best model in service"
    )
    _add_training_options(options, several=True)

    command(runs).add_argument(
        "--close-after",
        type=float,
        metavar="HOURS",
        help="mark older open runs as killed",
    )

    options = command(canary)
    options.add_argument("source", help="folder to read")
    options.add_argument(
        "live", help="name of the model to which candidates are promoted"
    )
    options.add_argument(
        "--model",
        default=DEFAULT_MODEL_NAME,
        help="name under which candidates are registered",
    )
    options.add_argument(
        "--percent",
        type=int,
        default=CANARY_PERCENT,
        help="share of the reviews for a candidate",
    )
    options.add_argument(
        "--every", metavar="INTERVAL", help='time between batches, such as "1 minute"'
    )

    command(trials)

    options = command(withdraw)
    options.add_argument("version", type=int)
    options.add_argument(
        "--model", default=DEFAULT_MODEL_NAME, help="name of the registered model"
    )
    options.add_argument(
        "--undo", action="store_true", help="put a withdrawn version back"
    )

    options = command(correct)
    options.add_argument("source", help="the folder that the stream reads")
    options.add_argument(
        "--model", default=DEFAULT_MODEL_NAME, help="name of the registered model"
    )

    options = command(superseded)
    options.add_argument("table")
    options.add_argument(
        "--keep",
        type=int,
        default=1,
        help="how many of the newest of them to leave out",
    )

    for action in (score, serve, stream, promote, export, apply):
        options = command(action, has_warehouse=action is not apply)
        if action is stream:
            options.add_argument("job", choices=STREAMS)
            options.add_argument(
                "--every",
                metavar="INTERVAL",
                help='time between batches, such as "1 minute"',
            )
        if action is apply:
            options.add_argument(
                "exports", help="folder that the model was exported to"
            )
            options.add_argument(
                "--output",
                required=True,
                metavar="PATH",
                help="new folder for the scored rows",
            )
        if action is export:
            options.add_argument(
                "target",
                help="folder below which the model is stored by name and version",
            )
        elif action is promote:
            options.add_argument(
                "target", help="name of the model that gains the version"
            )
        else:
            options.add_argument("source", help="file or folder to read")
        options.add_argument(
            "--model", default=DEFAULT_MODEL_NAME, help="name of the registered model"
        )
        options.add_argument(
            "--version", type=int, help="model version; by default the one in service"
        )

    options = command(query, has_warehouse=False)
    options.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    options.add_argument("folder")
    options.add_argument(
        "--output", metavar="PATH", help="new folder for the whole result as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reviewmill").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, args.location, as_views=args.views)


def _get_trigger(args: argparse.Namespace) -> Trigger:
    return {"processingTime": args.every} if args.every else AVAILABLE_NOW


def _select_labeled_reviews(gold: DataFrame, args: argparse.Namespace) -> DataFrame:
    wanted = (
        col("label").isin(args.labels) if args.labels else col("label_idx").isNotNull()
    )
    return gold.filter(wanted).select("review", "label_idx")


def _add_csv_options(options: argparse.ArgumentParser) -> None:
    for split in SPLITS:
        options.add_argument(
            f"--{split}", metavar="PATH", help=f"CSV file or folder of {split} rows"
        )
    options.add_argument(
        "--columns",
        default=REVIEW_SCHEMA,
        help="declared names and types; others are inferred",
    )
    options.add_argument("--separator", default=CsvDialect.separator)
    options.add_argument("--quote", default=CsvDialect.quote)
    options.add_argument(
        "--escape",
        help="stands before a quote inside quotes; by default that is doubled",
    )
    options.add_argument("--encoding", default=CsvDialect.encoding, choices=ENCODINGS)
    options.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="no text holds a line feed",
    )
    options.add_argument(
        "--header",
        default=CsvDialect.header,
        choices=HEADER_MODES,
        help="which header each file has",
    )
    options.add_argument(
        "--null-text",
        default=CsvDialect.null_text,
        help="stands for null, besides an empty field",
    )
    options.add_argument("--decimal-mark", default=CsvDialect.decimal_mark)
    options.add_argument("--date-format", help="a Spark pattern, such as dd.MM.yyyy")


def _get_csv_paths(args: argparse.Namespace) -> dict[str, str]:
    paths = {split: getattr(args, split) for split in SPLITS if getattr(args, split)}
    if not paths:
        raise SystemExit("give --train, --test or both")
    return paths


def _get_csv_dialect(args: argparse.Namespace) -> CsvDialect:
    return CsvDialect(*(getattr(args, field.name) for field in fields(CsvDialect)))


def _add_training_options(
    options: argparse.ArgumentParser, several: bool = False
) -> None:
    for field in fields(TrainingParams):
        values = (
            {"nargs": "+", "default": [field.default]}
            if several
            else {"default": field.default}
        )
        options.add_argument(
            f"--{field.name.replace('_', '-')}", type=type(field.default), **values
        )


def _get_training_param_values(args: argparse.Namespace) -> list:
    return [getattr(args, field.name) for field in fields(TrainingParams)]


if __name__ == "__main__":
    main()
