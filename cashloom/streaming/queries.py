"""Entry points for the streaming jobs over a directory of tables.

Each job processes the files added since its last run against ``output`` and returns the table it
maintains there. With a trigger ``interval``, it runs until stopped instead. Jobs that validate rows
against the ledger reload it for each micro-batch to pick up new data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cashloom.ledger.keys import LINE_KEY_COLUMNS, RECEIPT_KEY
from cashloom.ledger.rates import CURRENCY_PAIR, current_rates
from cashloom.plans.payments import IS_PAYMENT
from cashloom.reconcile.lines import STORED_AMOUNTS
from cashloom.sources.ledger import Ledger
from cashloom.sources.scratch import scratch_folder
from cashloom.sources.store import TableStore
from cashloom.streaming import uploads
from cashloom.streaming.ledger import (
    ACTIVITY_KEY,
    PAID_TOTALS_KEY,
    change_activity,
    failing_lines,
    paid_totals,
    receipt_balances,
)
from cashloom.streaming.runner import (
    BatchHandler,
    Destination,
    read_stream,
    await_queries,
)


def _resolve_destination(
    spark: SparkSession, output: str | None, interval: str | None
) -> Destination:
    return Destination(output or scratch_folder(spark, "stream"), interval)


def _run_aggregate_stream(
    aggregate: DataFrame, table: str, keys: Sequence[str], destination: Destination
) -> DataFrame:
    await_queries(destination.upsert(aggregate, table, keys))
    return destination.store(aggregate.sparkSession).read(table)


def _run_batch_handler(
    stream: DataFrame, handler: BatchHandler, destination: Destination
) -> TableStore:
    await_queries(destination.maintain(stream, handler))
    return destination.store(stream.sparkSession)


def stream_line_checks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate receipt lines on arrival and return those that failed."""

    def validate_batch(batch: DataFrame, store: TableStore) -> None:
        store.append(
            "exceptions", failing_lines(batch, Ledger.from_folder(spark, data_dir))
        )

    lines = read_stream(spark, data_dir, "check_line").selectExpr(
        *LINE_KEY_COLUMNS, *STORED_AMOUNTS
    )
    return _run_batch_handler(
        lines, validate_batch, _resolve_destination(spark, output, interval)
    ).read("exceptions")


def stream_paid_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain cumulative paid totals per invoice."""
    totals = paid_totals(read_stream(spark, data_dir, "check_line"))
    return _run_aggregate_stream(
        totals,
        "paid_totals",
        PAID_TOTALS_KEY,
        _resolve_destination(spark, output, interval),
    )


def stream_current_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest exchange rate per currency pair. A late-arriving row never replaces a newer one."""
    rates = current_rates(read_stream(spark, data_dir, "tblconv"))
    return _run_aggregate_stream(
        rates,
        "current_rates",
        CURRENCY_PAIR,
        _resolve_destination(spark, output, interval),
    )


def stream_receipt_balancing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Reconcile each receipt's header with its lines, updating the status as either arrives."""
    balances = receipt_balances(
        read_stream(spark, data_dir, "check_hdr"),
        read_stream(spark, data_dir, "check_line"),
    )
    return _run_aggregate_stream(
        balances,
        "receipt_balances",
        RECEIPT_KEY,
        _resolve_destination(spark, output, interval),
    )


def stream_change_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the ledger rows each user added and updated per 15-minute window."""
    tables = {
        name: read_stream(spark, data_dir, name)
        for name in ("check_hdr", "check_line", "account_ar_ap")
    }
    return _run_aggregate_stream(
        change_activity(tables),
        "change_activity",
        ACTIVITY_KEY,
        _resolve_destination(spark, output, interval),
    )


def stream_receipt_assembly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Assemble new receipts from payment lines across uploads. Rows with missing keys go to ``output/keyless``."""
    rows = read_stream(spark, data_dir, "payments")
    destination = _resolve_destination(spark, output, interval)
    await_queries(
        destination.append(rows.filter(f"NOT {IS_PAYMENT}"), "keyless"),
        destination.maintain(
            uploads.receipt_parts(rows), uploads.assemble_receipts, "update"
        ),
    )
    return destination.store(spark).read("receipts")


def stream_redelivered_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Flag uploads that duplicate the content of an earlier upload, regardless of file name."""
    files = read_stream(spark, data_dir, "upload_files")
    return uploads.find_redeliveries(
        _run_batch_handler(
            files,
            uploads.register_uploads,
            _resolve_destination(spark, output, interval),
        )
    )


def watch_drop_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route each upload to the processed or error folder, and return its destination and any failure reason."""

    def route_batch(files: DataFrame, store: TableStore) -> None:
        uploads.route_uploads(
            files, store, Ledger.from_folder(spark, data_dir)["account_ar_ap"]
        )

    store = _run_batch_handler(
        read_stream(spark, data_dir, "upload_files"),
        route_batch,
        _resolve_destination(spark, output, interval),
    )
    return store.read("notices").select(
        "file_id", "folder", "reason", "missing_columns", "payment_count"
    )
