"""Streaming aggregations and validation of incoming ledger rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import total
from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.findings import match_count_error
from cashloom.functions.numbers import exact_subtract, within
from cashloom.functions.text import standard
from cashloom.ledger.keys import (
    INVOICE_KEY,
    IS_INVOICE_LINE,
    RECEIPT_KEY,
    with_header_keys,
    with_line_keys,
)
from cashloom.operators.joins import semi_join, union_by_name
from cashloom.reconcile.lines import check_lines
from cashloom.sources.ledger import Ledger
from cashloom.sources.scratch import save

PAID_TOTALS_KEY = ("pay_doc_no", *INVOICE_KEY)
ACTIVITY_KEY = ("window_start", "table_name", "change_kind", "user_code")


def failing_lines(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the incoming lines that fail validation. Only headers and balances they reference are counted."""
    lines = save(lines)
    headers = semi_join(ledger["check_hdr"], lines, ["doc_no"])
    balances = semi_join(
        ledger["account_ar_ap"],
        lines.select(*named_columns(doc_no="pay_doc_no")),
        ["doc_no"],
    )
    checked_lines = check_lines(lines, headers, balances)
    return checked_lines.filter("status = 'MISMATCH'").select(
        *RECEIPT_KEY, "line", "errors"
    )


def paid_totals(lines: DataFrame) -> DataFrame:
    """Compute cumulative paid totals per invoice."""
    return (
        with_line_keys(lines.filter(f"{IS_INVOICE_LINE} AND pay_doc_no IS NOT NULL"))
        .groupBy(*PAID_TOTALS_KEY)
        .agg(
            *named_columns(
                line_count="count(*)",
                paid_total=total("netamount"),
                c_paid_total=total("c_netamount"),
                last_added="max(added_dte)",
            )
        )
    )


def receipt_balances(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each receipt's header with the lines received so far, regardless of arrival order.

    Uses a union and an aggregation rather than a stream-stream join, so the state is one row per
    receipt instead of every line ever seen.
    """
    events = union_by_name(
        [
            with_header_keys(headers).select(
                *RECEIPT_KEY, *named_columns(is_header="true", header_amount="c_amount")
            ),
            with_line_keys(lines).select(
                *RECEIPT_KEY,
                *named_columns(is_header="false", line_amount="c_netamount"),
            ),
        ]
    )
    receipts = events.groupBy(*RECEIPT_KEY).agg(
        *named_columns(
            header_count="count_if(is_header)",
            line_count="count_if(NOT is_header)",
            header_total="if(count_if(is_header) = 1, max(header_amount), NULL)",
            line_total=total("line_amount"),
        )
    )
    balance_status = f"""CASE WHEN line_count = 0 THEN 'NO_CHECK_LINE'
                       WHEN header_total IS NULL THEN 'NOT_TESTED'
                       WHEN {within(exact_subtract("header_total", "line_total"))} THEN 'MATCH'
                       ELSE 'MISMATCH' END"""
    header_error = match_count_error(
        "header_count", "MISSING_CHECK_HDR", "CHECK_HDR_NOT_UNIQUE"
    )
    return derive_columns(
        receipts, status=f"coalesce({header_error}, {balance_status})"
    )


def change_activity(
    tables: Mapping[str, DataFrame], window: str = "15 minutes"
) -> DataFrame:
    """Count added and updated rows per user, table and tumbling window over the audit timestamps."""
    unpivot = f"""stack(2, 'ADDED', added_dte, {standard("added_usr")}, 'UPDATED', updated_dte, {standard("updated_usr")})
                AS (change_kind, changed_at, user_code)"""
    changes = union_by_name(
        df.selectExpr(f"{literal(name)} AS table_name", unpivot)
        for name, df in tables.items()
    )
    windows = changes.groupBy(
        *named_columns(period=f"window(changed_at, {literal(window)})"),
        *ACTIVITY_KEY[1:],
    )
    counts = windows.agg(*named_columns(row_count="count(*)"))
    return counts.select(
        *named_columns(window_start="period.start"), *ACTIVITY_KEY[1:], "row_count"
    )
