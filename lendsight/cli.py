"""Command-line interface. Spark itself is configured through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lendsight.functions.scoring import BUILTIN_MODELS
from lendsight.learning.defaults import train_default_model, with_default_probability
from lendsight.learning.linear import LinearFit
from lendsight.operators.changes import with_state_ttl
from lendsight.operators.scoring import score_loans
from lendsight.plans.customer_load import (
    load_lines,
    load_to_json,
    load_to_table,
    build_table_report,
)
from lendsight.plans.customer_refresh import CustomerTable
from lendsight.plans.incremental_load import IncrementalLoad
from lendsight.plans.loan_book import LoanBook
from lendsight.plans.loan_files import export_csv, generate_csv
from lendsight.plans.loan_history import LoanHistory
from lendsight.plans.master_table import build_master_table
from lendsight.plans.monthly_store import MonthlyStore
from lendsight.plans.published import STREAMS, publish, read_named_table
from lendsight.plans.reject_replay import replay_rejects
from lendsight.plans.verification import verify_table
from lendsight.portfolio.restatement import restate_report
from lendsight.queries import QUERIES
from lendsight.risk.backtest import with_outcomes
from lendsight.session import build_session
from lendsight.sources.deliveries import read_lines
from lendsight.sources.feeds import stream_folder
from lendsight.sources.tables import read_path
from lendsight.streaming.alerts import BandAlerts
from lendsight.streaming.live_book import LiveCategoryReport

_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv`` or on the command line."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if getattr(args, "publish_as", None):
        publish(spark, args.publish_as, args.job, args.output)
    args.run(spark, args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the customer table with records from the input CSV files."""
    load_to_table(
        spark, args.input, args.output, BUILTIN_MODELS[args.model], args.as_of
    )
    if args.report:
        build_table_report(spark, args.output).show(truncate=False)


def _load_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write customer records from the input CSV files as JSON Lines."""
    load_to_json(spark, args.input, args.output, BUILTIN_MODELS[args.model], args.as_of)


def _load_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new files from a landing directory into a customer table."""
    IncrementalLoad(spark, args.output).load_new_files(args.landing)


def _load_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the customer table from archived lines, so that rejected records can be replayed."""
    load_lines(read_path(spark, args.lines, "loan_lines"), args.output)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the rejects that only need their formatting mended to a table made by load-archive."""
    results_df = replay_rejects(args.table, read_path(spark, args.lines, "loan_lines"))
    results_df.groupBy("reject_reason", "status").count().show(truncate=False)


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile a stored customer table against the input CSV files."""
    _write_or_show(verify_table(args.table, read_lines(spark, args.input)), args.output)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the current rows of a table by name."""
    _write_or_show(read_named_table(spark, args.table), args.output)


def _build_master(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the master table with one record per loan from the book, files and change feed."""
    paths = {
        "loans": args.loans,
        "loan_lines": args.lines,
        "loan_changes": args.changes,
    }
    build_master_table(
        *(read_path(spark, paths[name], name) for name in paths), args.output
    )


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restate the category report as of past timestamps."""
    versions = LoanHistory(spark, args.history).versions()
    _write_or_show(
        restate_report(read_path(spark, args.loans, "loans"), versions, args.at),
        args.output,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the customer count and mean amount borrowed per risk category."""
    build_table_report(spark, args.table).show(truncate=False)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write synthetic loans as CSV files."""
    generate_csv(spark, args.rows, args.seed, args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the valid loans in a loan book as CSV files."""
    export_csv(read_path(spark, args.loans, "loans"), args.output)


def _merge_book(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge loan changes into the stored loan book, which is initialized from --loans."""
    book = LoanBook(spark, args.output)
    book.open(read_path(spark, args.loans, "loans"))
    book.merge(read_path(spark, args.changes, "loan_changes"))


def _refresh_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the stored customer records affected by changes to --loans."""
    table = CustomerTable(spark, args.output)
    table.open(read_path(spark, args.loans, "loans"))
    _write_or_show(
        table.refresh(read_path(spark, args.changes, "loan_changes")), args.report
    )


def _record_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge loan changes into the version history."""
    LoanHistory(spark, args.output).record(
        read_path(spark, args.changes, "loan_changes")
    )


def _store_by_month(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write scored loans partitioned by issue month, or reload a single month."""
    store = MonthlyStore(spark, args.output)
    loans = read_path(spark, args.loans, "loans")
    if args.month:
        store.reload_month(loans, args.month)
    else:
        store.load(loans)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the loan default model on all loans with a known outcome and save it."""
    book = score_loans(read_path(spark, args.loans, "loans"))
    labelled_df = with_outcomes(book, read_path(spark, args.outcomes, "loan_outcomes"))
    train_default_model(labelled_df).save(spark, args.output)


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict loan default probabilities with a saved model."""
    book = score_loans(read_path(spark, args.loans, "loans"))
    _write_or_show(
        with_default_probability(book, LinearFit.load(spark, args.model)), args.output
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    job_class, source_table = STREAMS[args.job]
    job = job_class(spark, args.output)
    if isinstance(job, (LiveCategoryReport, BandAlerts)):
        if not args.loans:
            raise SystemExit(f"{args.job} needs --loans, the book that it starts from")
        job.open(read_path(spark, args.loans, "loans"))
    stream = stream_folder(spark, args.input, source_table)
    if args.forget_after and source_table == "loan_changes":
        stream = with_state_ttl(stream, args.forget_after)
    job.start(stream, args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendsight", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    csv_help = "CSV file, folder or glob"
    loans_help = "Parquet loan book"
    changes_help = "Parquet change feed"
    table_dir_help = "folder of the table"
    overwrite_help = "folder to replace"
    output_help = "new folder for the rows as Parquet (default: print the first rows)"

    load_table = add_command("load", _load, input=csv_help, output="database.table")
    load_table.add_argument(
        "--report", action="store_true", help="print the report afterwards"
    )
    load_json = add_command(
        "load-json", _load_json, input=csv_help, output=overwrite_help
    )
    for load_parser, model in ((load_table, "tiered"), (load_json, "flat")):
        load_parser.add_argument("--model", choices=BUILTIN_MODELS, default=model)
        load_parser.add_argument(
            "--as-of", type=_parse_timestamp, help="ISO time to stamp (default: now)"
        )

    add_command(
        "load-new",
        _load_new,
        landing="folder where files arrive",
        output=table_dir_help,
    )

    archive_help = "Parquet archive of delivered lines"
    table_name_help = "database.table"
    add_command(
        "load-archive", _load_archive, lines=archive_help, output=table_name_help
    )
    add_command("replay", _replay, lines=archive_help, table=table_name_help)
    add_command(
        "master",
        _build_master,
        loans=loans_help,
        lines=archive_help,
        changes=changes_help,
        output=table_name_help,
    )
    add_command("report", _report, table=table_name_help)
    restate = add_command(
        "restate", _restate, loans=loans_help, history="folder of record-history"
    )
    restate.add_argument(
        "--at", type=_parse_timestamp, nargs="+", required=True, help="ISO times"
    )
    verify = add_command("verify", _verify, table=table_name_help, input=csv_help)
    for read_parser in (
        restate,
        verify,
        add_command("show", _show, table=table_name_help),
    ):
        read_parser.add_argument("--output", help=output_help)

    generate = add_command("generate", _generate, output=overwrite_help)
    generate.add_argument("--rows", type=int, default=500)
    generate.add_argument("--seed", type=int, default=0)

    add_command("export", _export, loans=loans_help, output=overwrite_help)
    add_command(
        "merge-book",
        _merge_book,
        loans=loans_help,
        changes=changes_help,
        output=table_dir_help,
    )
    add_command(
        "record-history", _record_history, changes=changes_help, output=table_dir_help
    )

    refresh = add_command(
        "refresh",
        _refresh_customers,
        loans=loans_help,
        changes=changes_help,
        output=table_dir_help,
    )
    refresh.add_argument("--report", help=output_help)

    by_month = add_command(
        "store-by-month", _store_by_month, loans=loans_help, output=table_dir_help
    )
    by_month.add_argument(
        "--month", help="YYYY-MM or unknown (default: replace all months)"
    )

    add_command(
        "train",
        _train,
        loans=loans_help,
        outcomes="Parquet outcomes",
        output=overwrite_help,
    )
    predict = add_command(
        "predict", _predict, loans=loans_help, model="folder that train wrote"
    )
    predict.add_argument("--output", help=output_help)

    stream = add_command(
        "stream", _stream, input="folder where files arrive", output=table_dir_help
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--loans", help="opening book for category-report and band-alerts"
    )
    stream.add_argument(
        "--every", help="like '1 minute' (default: stop when caught up)"
    )
    stream.add_argument(
        "--forget-after", help="how long to keep messages (default: for ever)"
    )

    for job in ("load-new", "merge-book", "record-history", "refresh", "stream"):
        upsert_parser = subparsers.choices[job]
        upsert_parser.add_argument(
            "--publish-as", help="database.table that names the current rows"
        )
        if upsert_parser is not stream:
            upsert_parser.set_defaults(job=job)

    query = add_command(
        "query", _query, data="folder that holds loans.parquet and the other tables"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--output", help=output_help)
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}: {inspect.getdoc(func)}" for name, func in QUERIES.items()
    )
    return parser
