"""Command-line interface for running jobs."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cashloom.catalogue import all_queries
from cashloom.compare.cells import Tolerances
from cashloom.compare.saved_plans import as_saved_plan
from cashloom.compare.summaries import write_comparison
from cashloom.discovery.changes import TimeWindow, load_base_tables, export_changes
from cashloom.discovery.queries import WATCHED_TABLES
from cashloom.errors import JobRejectedError
from cashloom.history.clean import DEFAULT_COUNT, write_clean_payments
from cashloom.operators.joins import row_counts
from cashloom.plans.plan import read_plan, write_plan
from cashloom.plans.readiness import VERDICT
from cashloom.plans.stamp import Stamp
from cashloom.posting.post import PostingMode, post_plan
from cashloom.posting.uploads import post_uploads
from cashloom.posting.working_copy import as_ledger
from cashloom.reconcile import scopes
from cashloom.reconcile.report import reconcile_exports
from cashloom.session import build_session
from cashloom.sources.exports import read_file, read_payments
from cashloom.sources.ledger import Ledger
from cashloom.sources.outputs import write_table
from cashloom.sources.sheets import write_sheet
from cashloom.sources.store import TableStore

Options = argparse.Namespace

# Optional query parameters, each mapped to its argument parser and help text.
_QUERY_OPTION_SPECS = {
    "interval": (str, 'keep a streaming job running, for example "1 minute"'),
    "as_of": (date.fromisoformat, "the day on which invoices are aged"),
    "since": (
        datetime.fromisoformat,
        "the time from which the first revalidation starts",
    ),
    "look_back_days": (int, "how late a row may arrive and still be revalidated"),
    "count": (int, "the number of clean receipts"),
    "size": (int, "the number of receipts to sample per company and currency mode"),
    "seed": (int, "another seed gives another sample"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show the first rows of its summary. Return exit code 2 if the job is rejected."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        options.job(SparkSession.getActiveSession() or build_session(), options).show(
            truncate=60
        )
    except JobRejectedError as error:
        print(f"cashloom: {error}", file=sys.stderr)
        return 2
    return 0


def _plan(spark: SparkSession, options: Options) -> DataFrame:
    """Generate proposed ledger rows and a readiness report from payments."""
    plan = write_plan(
        _load_ledger(spark, options),
        options.output,
        _build_audit_stamp(options),
        payments=(
            read_payments(spark, options.payments, options.multi_line)
            if options.payments
            else None
        ),
        overrides=read_file(spark, options.overrides) if options.overrides else None,
        strict=options.strict,
    )
    return plan["validation"].groupBy(*VERDICT).count()


def _export(spark: SparkSession, options: Options) -> DataFrame:
    """Export a plan's sheets as CSV, each with a sidecar table of its null and blank cells."""
    sheets = read_plan(spark, options.plan)
    for name, sheet_df in sheets.items():
        write_sheet(sheet_df, f"{options.output}/{name}")
    return row_counts(sheets)


def _post(spark: SparkSession, options: Options) -> DataFrame:
    """Post the ready receipts of a plan to the working copy in the output folder."""
    return post_plan(
        _load_ledger(spark, options), options.plan, options.output, options.mode
    )


def _post_uploads(spark: SparkSession, options: Options) -> DataFrame:
    """Post each new upload file atomically to the working copy in the output folder."""
    notices_df = post_uploads(
        _load_ledger(spark, options),
        options.output,
        _build_audit_stamp(options),
        options.mode,
    )
    return notices_df.groupBy("outcome").count()


def _validate_exports(spark: SparkSession, options: Options) -> DataFrame:
    """Reconcile exported headers, lines and balances."""
    paths = (options.headers, options.lines, options.balances, options.output)
    kwargs = {
        name: getattr(options, name)
        for name in ("header_lines", "history_lines", "multi_line")
    }
    return reconcile_exports(spark, *paths, **kwargs)["overview"]


def _validate(spark: SparkSession, options: Options) -> DataFrame:
    """Reconcile the ledger's most recent receipts, or an explicit list of receipts."""
    ledger = _load_ledger(spark, options)
    if options.doc_nos:
        scope = scopes.listed_scope(spark, options.doc_nos)
    else:
        recent_filter = scopes.RecentReceiptFilter(
            options.count, options.first_day, options.last_day, options.currency_mode
        )
        scope = scopes.recent_scope(ledger, recent_filter)
    return scopes.reconcile_selection(
        scopes.select_receipts(ledger, scope), options.output
    )["overview"]


def _compare(spark: SparkSession, options: Options) -> DataFrame:
    """Compare a plan with the ledger, cell by cell."""
    ledger = _load_ledger(spark, options)
    plan_rows_df = (
        as_saved_plan(read_plan(spark, options.plan), options.plan)
        if options.plan
        else ledger["plan_rows"]
    )
    tolerances = Tolerances(
        **{name: getattr(options, f"{name}_tolerance") for name in vars(Tolerances())}
    )
    return write_comparison(plan_rows_df, ledger, options.output, tolerances)["tables"]


def _clean_history(spark: SparkSession, options: Options) -> DataFrame:
    """Write recent, fully consistent receipts as payment input."""
    ledger = _load_ledger(spark, options)
    return write_clean_payments(
        ledger, options.output, options.count, options.first_day, options.last_day
    )


def _changes(spark: SparkSession, options: Options) -> DataFrame:
    """Export the rows added or updated in a time window."""
    if options.database and not options.tables:
        tables = load_base_tables(spark, options.database)
    else:
        ledger = _load_ledger(spark, options)
        tables = {
            name: ledger.stored(name) for name in options.tables or WATCHED_TABLES
        }
    changes_df = export_changes(
        tables,
        TimeWindow(options.start, options.end),
        TableStore(spark, options.output),
    )
    return changes_df.groupBy("table_name", "audit_column").count()


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a registered query on a data directory and write its result, unless it writes its own output tables."""
    query = all_queries()[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name in _QUERY_OPTION_SPECS
        if (value := getattr(options, name)) is not None
    }
    if unsupported := [name for name in kwargs if name not in query_params]:
        raise JobRejectedError(
            f"{options.name} takes no {' or '.join(map(_to_cli_flag, unsupported))}"
        )
    if "output" in query_params:
        return query(spark, options.data, output=options.output, **kwargs)
    return write_table(
        query(spark, options.data, **kwargs), f"{options.output}/{options.name}"
    )


def _build_audit_stamp(options: Options) -> Stamp:
    return (
        Stamp(options.user, options.process_time)
        if options.process_time
        else Stamp(options.user)
    )


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _load_ledger(spark: SparkSession, options: Options) -> Ledger:
    if options.jdbc:
        ledger = Ledger.from_jdbc(spark, **json.loads(options.jdbc.read_text()))
    elif options.database:
        ledger = Ledger.from_catalog(spark, options.database)
    else:
        ledger = Ledger.from_folder(spark, options.data)
    return (
        as_ledger(TableStore(spark, options.copy), ledger) if options.copy else ledger
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cashloom", description="Cash receipts of a receivables ledger, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, job: Callable, *, needs_ledger: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--output", required=True, help="folder for the results")
        if needs_ledger:
            source = subparser.add_mutually_exclusive_group(required=True)
            source.add_argument(
                "--data", help="folder with one <table>.parquet per table"
            )
            source.add_argument(
                "--database", help="database of the Spark catalog that holds the tables"
            )
            source.add_argument(
                "--jdbc",
                type=Path,
                help="JSON file with the arguments of Ledger.from_jdbc",
            )
            subparser.add_argument(
                "--copy", help="working copy whose posted tables replace the ledger's"
            )
        return subparser

    def add_recency_arguments(
        subparser: argparse.ArgumentParser, default_count: int
    ) -> None:
        subparser.add_argument(
            "--count", type=int, default=default_count, help="number of receipts"
        )
        subparser.add_argument("--first-day", type=date.fromisoformat)
        subparser.add_argument("--last-day", type=date.fromisoformat, help="included")

    plan = add_command("plan", _plan)
    plan.add_argument(
        "--payments", help="payment file; by default the ledger's payments table"
    )
    plan.add_argument(
        "--overrides",
        help="counter overrides: role, companyno, division, counter_before[, place]",
    )
    plan.add_argument(
        "--strict",
        action="store_true",
        help="stop on ambiguous invoices and conflicting counters",
    )

    export = add_command("export", _export, needs_ledger=False)
    export.add_argument(
        "--plan", required=True, help="folder written by the plan command"
    )

    post = add_command("post", _post)
    post.add_argument(
        "--plan", required=True, help="folder written by the plan command"
    )

    uploads = add_command("post-uploads", _post_uploads)
    for audited_parser in (plan, uploads):
        audited_parser.add_argument(
            "--user", required=True, help="user code for the audit columns"
        )
        audited_parser.add_argument(
            "--process-time", type=datetime.fromisoformat, help="by default now"
        )
    for posting_parser in (post, uploads):
        posting_parser.add_argument(
            "--mode",
            type=PostingMode,
            choices=list(PostingMode),
            default=PostingMode.COMMIT,
        )

    exports = add_command("validate-exports", _validate_exports, needs_ledger=False)
    for name in ("--headers", "--lines", "--balances"):
        exports.add_argument(name, required=True)
    exports.add_argument(
        "--header-lines", help="all lines of the receipts, if --lines is a selection"
    )
    exports.add_argument(
        "--history-lines",
        help="all payments of the invoices, if --lines is a selection",
    )
    for input_parser in (plan, exports):
        input_parser.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks in cells; one task per file",
        )

    validate = add_command("validate", _validate)
    add_recency_arguments(validate, scopes.RecentReceiptFilter.count)
    validate.add_argument(
        "--currency-mode",
        choices=scopes.CURRENCY_MODES,
        default=scopes.RecentReceiptFilter.currency_mode,
    )
    validate.add_argument(
        "--doc-nos", help="comma-separated receipts to take instead, without any filter"
    )

    compare = add_command("compare", _compare)
    compare.add_argument(
        "--plan",
        help="folder written by the plan command; by default the ledger's saved plans",
    )
    for name, default in vars(Tolerances()).items():
        compare.add_argument(f"--{name}-tolerance", type=Decimal, default=default)

    add_recency_arguments(add_command("clean-history", _clean_history), DEFAULT_COUNT)

    changes = add_command("changes", _changes)
    changes.add_argument("--start", type=datetime.fromisoformat, required=True)
    changes.add_argument(
        "--end", type=datetime.fromisoformat, required=True, help="included"
    )
    changes.add_argument(
        "--tables",
        nargs="+",
        choices=WATCHED_TABLES,
        help="by default all of these, or every table of --database",
    )

    query = add_command("query", _query, needs_ledger=False)
    query.add_argument("name", choices=list(all_queries()), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    for name, (parse, help_text) in _QUERY_OPTION_SPECS.items():
        query.add_argument(_to_cli_flag(name), type=parse, help=help_text)
    return parser
