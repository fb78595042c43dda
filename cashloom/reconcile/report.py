"""Build the line, header and balance reconciliation reports, and a summary of all three."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cashloom.functions.expressions import literal, named_columns
from cashloom.operators.joins import count_by, union_by_name
from cashloom.reconcile.balances import diagnose_balances
from cashloom.reconcile.headers import REPORT_COLUMNS, check_headers
from cashloom.reconcile.lines import check_lines
from cashloom.session import apply_defaults
from cashloom.sources.exports import read_export
from cashloom.sources.outputs import run_concurrently, write_table, write_tables

# Each detail report's name in the summary, and whether a mismatch in it fails the reconciliation.
AREAS = {
    "lines": ("CHECK_LINE_CORE", "YES"),
    "headers": ("CHECK_HDR_CORE", "YES"),
    "balances": ("ARAP_CUMULATIVE_DIAGNOSTIC", "NO"),
}
STATUSES = (
    "MATCH",
    "MATCH_WITHIN_FACTOR_PRECISION",
    "MATCH_WITHIN_ROUNDING",
    "MISMATCH",
    "REVIEW",
    "OUT_OF_SCOPE",
    "NOT_TESTED",
)


def reconcile(
    headers: DataFrame,
    lines: DataFrame,
    balances: DataFrame,
    *,
    header_lines: DataFrame | None = None,
    history_lines: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the detail reports for lines, headers and balances.

    When ``lines`` is a subset, pass all lines of its receipts as ``header_lines`` and
    all payments of its invoices as ``history_lines``.
    """
    header_lines = lines if header_lines is None else header_lines
    history_lines = lines if history_lines is None else history_lines
    return {
        "lines": check_lines(lines, headers, balances),
        "headers": check_headers(headers, header_lines).selectExpr(*REPORT_COLUMNS),
        "balances": diagnose_balances(balances, history_lines),
    }


def status_counts(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by area and status."""
    statuses = union_by_name(
        reports[name].select(
            "status", *named_columns(area=literal(area), gating=literal(gating))
        )
        for name, (area, gating) in AREAS.items()
    )
    return count_by(statuses, ["area", "status", "gating"], "row_count")


def overview(counts: DataFrame) -> DataFrame:
    """Pivot ``status_counts`` into one row per area, with a ``total`` and a column per status."""
    by_status = {
        status.lower(): f"sum(if(status = '{status}', row_count, 0))"
        for status in STATUSES
    }
    return counts.groupBy("area", "gating").agg(
        *named_columns(total="sum(row_count)", **by_status)
    )


def write_reconciliation(
    reports: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Write the reports, then their ``summary`` and an ``overview`` with one row per area."""
    written_reports = write_tables(reports, output)
    summary = write_table(status_counts(written_reports), f"{output}/summary")
    return written_reports | {
        "summary": summary,
        "overview": write_table(overview(summary), f"{output}/overview"),
    }


def reconcile_exports(
    spark: SparkSession,
    headers: str,
    lines: str,
    balances: str,
    output: str,
    *,
    header_lines: str | None = None,
    history_lines: str | None = None,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Reconcile the three table exports at the given paths and write the reports."""
    apply_defaults(spark)
    exports = {
        "headers": (headers, "check_hdr"),
        "lines": (lines, "check_line"),
        "balances": (balances, "account_ar_ap"),
        "header_lines": (header_lines, "check_line"),
        "history_lines": (history_lines, "check_line"),
    }
    read_tasks = {
        name: partial(read_export, spark, *export, multi_line)
        for name, export in exports.items()
        if export[0]
    }
    return write_reconciliation(
        reconcile(**run_concurrently(spark, read_tasks)), output
    )
