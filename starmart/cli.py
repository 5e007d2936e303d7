"""Command-line interface with one subcommand per job. Run `python -m starmart --help`."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart import tables
from starmart.functions.csv_fields import CsvFormat
from starmart.jobs import (
    analysis,
    customers,
    feedback,
    intake,
    refresh,
    reporting,
    scoring,
    training,
    upserts,
    withdrawal,
)
from starmart.ml import evaluation, monitoring
from starmart.ml.classifiers import DEFAULT_THRESHOLD
from starmart.ml.inputs import MissingLabelError
from starmart.ml.registry import (
    FORWARD_MODEL,
    PROPENSITY_MODEL,
    ModelNotFoundError,
    ModelRegistry,
)
from starmart.operators.frames import create_literal_df
from starmart.plans import export_audit, features, quality
from starmart.plans.star import sale_lines
from starmart.queries.catalog import QUERIES
from starmart.session import get_session
from starmart.sources import merge
from starmart.sources.landing import read_exports
from starmart.sources.warehouse import TableNotReadyError, Warehouse
from starmart.streaming import totals
from starmart.streaming.ingest import import_history, ingest
from starmart.streaming.runner import UntrackedRowsError, has_checkpoint
from starmart.streaming.star import maintain_star

MAX_DISPLAY_ROWS = 40

_EXPECTED_ERRORS = (
    tables.SchemaMismatchError,
    TableNotReadyError,
    UntrackedRowsError,
    MissingLabelError,
    ModelNotFoundError,
)

_UPSERTS = {
    "monthly-totals": upserts.INCREMENTAL_MONTHLY_TOTALS,
    "customer-features": upserts.INCREMENTAL_FEATURES,
}

_STREAMS = {
    "star": maintain_star,
    "daily-revenue": totals.maintain_daily_revenue,
    "customer-activity": totals.maintain_customer_activity,
    "load-quality": totals.maintain_load_quality,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        args.handler(args)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"starmart: {error}") from error


def _refresh(args: argparse.Namespace) -> None:
    """Ingest new ERP files into bronze, then bring silver and the gold star up to date."""
    warehouse = _get_warehouse(args)
    if args.history:
        import_history(warehouse, warehouse.spark.read.parquet(args.history))
    refresh.run(
        warehouse,
        args.landing,
        csv=_get_csv_format(args),
        full=args.full,
        count_failures=args.summary,
    )
    if args.summary:
        _show(refresh.table_summary(warehouse))


def _ingest(args: argparse.Namespace) -> None:
    """Ingest new ERP files into bronze only."""
    if args.audit:
        _show(
            intake.audit_and_ingest(
                _get_warehouse(args), args.landing, _get_csv_format(args)
            )
        )
    else:
        ingest(_get_warehouse(args), args.landing, csv=_get_csv_format(args))


def _withdraw(args: argparse.Namespace) -> None:
    """Take ingested files out of bronze, the star and the running tables."""
    rows = [{"source_file": path} for path in args.files]
    withdrawal.withdraw_files(
        _get_warehouse(args),
        create_literal_df(_get_spark(), {"source_file": "string"}, rows),
    )


def _upsert(args: argparse.Namespace) -> None:
    """Add the bronze batches that the monthly totals or the stored features have not had yet."""
    target = _UPSERTS[args.target]
    (target.rebuild if args.full else target.catch_up)(_get_warehouse(args))


def _compact(args: argparse.Namespace) -> None:
    """Drop the superseded rows of the tables that are upserted by appending versions."""
    warehouse = _get_warehouse(args)
    for target in _UPSERTS.values():
        if warehouse.exists(target.table):
            target.compact(warehouse)
    if has_checkpoint(warehouse, tables.CUSTOMER_ACTIVITY):
        merge.compact(warehouse, tables.CUSTOMER_ACTIVITY)


def _stream(args: argparse.Namespace) -> None:
    """Apply the bronze rows that a running total, or a stream-kept star, has not had yet."""
    warehouse = _get_warehouse(args)
    _STREAMS[args.target](warehouse, warehouse.stream(tables.BRONZE))


def _reports(args: argparse.Namespace) -> None:
    """Publish the fifteen business reports from the stored star."""
    _show(reporting.publish_reports(_get_warehouse(args)))


def _audit(args: argparse.Namespace) -> None:
    """Audit the stored layers and quarantine rejected rows; or, with --landing, audit its files."""
    warehouse = _get_warehouse(args)
    if args.landing:
        _show(intake.audit_folder(warehouse, args.landing, _get_csv_format(args)))
        _show(warehouse.read(tables.RESCUED_VALUES))
        _show(
            export_audit.find_duplicate_files(
                *read_exports(warehouse.spark, args.landing, _get_csv_format(args))
            )
        )
        return
    bronze = warehouse.read(tables.BRONZE)
    refresh.refresh_quarantine(warehouse, bronze)
    _show(quality.expectation_report(bronze))
    _show(quality.check_key_constraints(refresh.load_star(warehouse)))
    _show(quality.layer_reconciliation(bronze).orderBy("sale_month", ascending=False))


def _features(args: argparse.Namespace) -> None:
    """Build the customer feature table from the stored star."""
    _write_or_show(
        features.features_from_star(refresh.load_star(_get_warehouse(args))),
        args.output,
    )


def _snapshots(args: argparse.Namespace) -> None:
    """Store customer features as they were known at each quarter end."""
    warehouse = _get_warehouse(args)
    snapshots_df = customers.store_snapshots(
        warehouse, _read_sale_lines(warehouse), args.only
    )
    _show(snapshots_df.groupBy("snapshot_date").count().orderBy("snapshot_date"))


def _recommend(args: argparse.Namespace) -> None:
    """Store product lists for new customers, and compare their outcome with a control group."""
    warehouse = _get_warehouse(args)
    lines = _read_sale_lines(warehouse)
    is_recent = lines.data_id >= args.since
    history_df = lines.filter(~is_recent)
    recent_df = lines.filter(is_recent)
    _show(customers.run_recommendation_experiment(warehouse, history_df, recent_df))


def _train(args: argparse.Namespace) -> None:
    """Fit three classifiers, log the run and register the best as a new model version."""
    warehouse = _get_warehouse(args)
    if args.feedback:
        args.model = FORWARD_MODEL
        runs_df = warehouse.read(ModelRegistry(warehouse).log(tables.TRAINING_RUNS))
        run = training.train_on_feedback(
            warehouse, runs_df, _read_sale_lines(warehouse)
        )
    elif args.model == FORWARD_MODEL:
        run = training.train_forward(warehouse, _read_sale_lines(warehouse))
    else:
        run = training.train(warehouse)
    metrics_df = warehouse.read(
        ModelRegistry(warehouse, args.model).log(tables.RUN_METRICS)
    )
    _show(metrics_df.filter(metrics_df.run_id == run.run_id).drop("feature_names"))


def _score(args: argparse.Namespace) -> None:
    """Score every customer with a stored model and replace the score table."""
    warehouse = _get_warehouse(args)
    model_version = ModelRegistry(warehouse, args.model).load(args.version)
    scoring.score(warehouse, model_version, args.threshold)


def _train_and_score(args: argparse.Namespace) -> None:
    """Train on the eleven core inputs, register the winner, read it back and score everyone."""
    scoring.train_and_score(_get_warehouse(args))


def _rescore(args: argparse.Namespace) -> None:
    """Ingest new ERP files, refresh the star and score everyone again, without retraining."""
    _show(
        scoring.rescore(_get_warehouse(args), args.landing, _get_csv_format(args))
        .groupBy("is_new")
        .count()
    )


def _monitor(args: argparse.Namespace) -> None:
    """Store the leaderboard and the real outcomes of logged runs; show their drift and lift."""
    warehouse = _get_warehouse(args)
    registry = ModelRegistry(warehouse)
    runs_df = warehouse.read(registry.log(tables.TRAINING_RUNS))
    prediction_log_df = warehouse.read(registry.log(tables.HOLDOUT_PREDICTIONS))
    predictions_df = evaluation.deduplicate_predictions(prediction_log_df)
    labels_df = feedback.store_feedback_labels(
        warehouse, prediction_log_df, runs_df, _read_sale_lines(warehouse)
    )
    _show(feedback.store_leaderboard(warehouse, prediction_log_df, runs_df))
    _show(monitoring.score_drift(predictions_df, runs_df))
    _show(
        monitoring.lift_deciles(predictions_df, labels_df).orderBy(
            *evaluation.MODEL_KEY, "decile"
        )
    )


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL on the stored tables, under names such as gold.fct_vendas."""
    _write_or_show(analysis.run_sql(_get_warehouse(args), args.statement), args.output)


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(QUERIES[args.name].run(_get_spark(), args.data_dir), args.output)


def _list(args: argparse.Namespace) -> None:
    """List the named queries with their purposes."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.purpose}")


def _build_parser() -> argparse.ArgumentParser:
    env_parser = argparse.ArgumentParser(add_help=False)
    env_parser.add_argument(
        "--root", required=True, help="folder that holds the environments"
    )
    env_parser.add_argument("--env", default="dev", help="environment (default: dev)")
    csv_parser = argparse.ArgumentParser(add_help=False)
    for name, default in vars(CsvFormat()).items():
        option = f"--{name.replace('_', '-')}"
        csv_parser.add_argument(
            option, default=default, help="of the ERP's files (default: %(default)s)"
        )
    landing_parser = argparse.ArgumentParser(add_help=False, parents=[csv_parser])
    landing_parser.add_argument(
        "--landing", required=True, help="folder into which the ERP drops files"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument(
        "--model", choices=[PROPENSITY_MODEL, FORWARD_MODEL], default=PROPENSITY_MODEL
    )

    parser = argparse.ArgumentParser(
        prog="starmart", description="Retail sales analytics on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    command = add_command("refresh", _refresh, env_parser, landing_parser)
    command.add_argument(
        "--history", help="Parquet table of earlier bronze rows, imported once"
    )
    command.add_argument(
        "--full", action="store_true", help="rebuild silver and gold from all bronze"
    )
    command.add_argument(
        "--summary", action="store_true", help="count rule failures and all tables"
    )
    command = add_command("ingest", _ingest, env_parser, landing_parser)
    command.add_argument(
        "--audit", action="store_true", help="audit first and account for each file"
    )
    command = add_command("withdraw", _withdraw, env_parser)
    command.add_argument(
        "files", nargs="*", help="paths as in the source_file column of bronze"
    )
    command = add_command("upsert", _upsert, env_parser)
    command.add_argument("target", choices=_UPSERTS)
    command.add_argument(
        "--full", action="store_true", help="rebuild the table from all bronze"
    )
    add_command("compact", _compact, env_parser)
    add_command("stream", _stream, env_parser).add_argument("target", choices=_STREAMS)
    add_command("reports", _reports, env_parser)
    add_command("audit", _audit, env_parser, csv_parser).add_argument(
        "--landing", help="folder of CSV files"
    )
    add_command("features", _features, env_parser, output_parser)
    command = add_command("snapshots", _snapshots, env_parser)
    command.add_argument(
        "--only", type=date.fromisoformat, help="replace just this quarter end"
    )
    command = add_command("recommend", _recommend, env_parser)
    command.add_argument(
        "--since", required=True, type=date.fromisoformat, help="start of the trial"
    )
    command = add_command("train", _train, env_parser, model_parser)
    command.add_argument(
        "--feedback", action="store_true", help="fit on the outcomes from monitor"
    )
    command = add_command("score", _score, env_parser, model_parser)
    command.add_argument(
        "--version", type=int, help="model version (default: the latest)"
    )
    command.add_argument(
        "--threshold", type=float, default=DEFAULT_THRESHOLD, help="cut for class 1"
    )
    add_command("train-and-score", _train_and_score, env_parser)
    add_command("rescore", _rescore, env_parser, landing_parser)
    add_command("monitor", _monitor, env_parser)
    add_command("sql", _sql, env_parser, output_parser).add_argument("statement")
    command = add_command("query", _query, output_parser)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    command.add_argument("data_dir", help="folder of input tables")
    add_command("list", _list)
    return parser


def _get_spark() -> SparkSession:
    return get_session("starmart")


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark(), args.root, args.env)


def _get_csv_format(args: argparse.Namespace) -> CsvFormat:
    return CsvFormat(args.pattern, args.encoding, args.delimiter, args.date_format)


def _read_sale_lines(warehouse: Warehouse) -> DataFrame:
    return sale_lines(warehouse.read(tables.SILVER))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)
