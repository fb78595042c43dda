"""Reconcile selected receipts together with their invoices and those invoices' full payment history."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from cashloom.errors import InvalidScopeError
from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.text import currency_code
from cashloom.functions.times import in_date_range
from cashloom.ledger.keys import (
    IS_INVOICE_LINE,
    IS_INVOICE_ROW,
    IS_R2,
    IS_STANDARD_HEADER,
)
from cashloom.operators.joins import count_by, semi_join, lookup_join
from cashloom.reconcile.balances import BALANCE_INPUT, HISTORY_INPUT
from cashloom.reconcile.headers import HEADER_INPUT
from cashloom.reconcile.lines import LINE_INPUT
from cashloom.reconcile.report import reconcile, write_reconciliation
from cashloom.sources.ledger import Ledger
from cashloom.sources.local import local_table
from cashloom.sources.scratch import (
    materialize,
    materialize_all,
    save,
    save_with_metrics,
)

CURRENCY_MODES = ("all", "same", "cross")


def newest_first() -> list[Column]:
    """Return the sort order used to select the most recent receipts."""
    return [desc_nulls_last("check_date"), desc("doc_no")]


@dataclass(frozen=True)
class RecentReceiptFilter:
    """Criteria for selecting the ``count`` most recent receipts in a date range.

    ``currency_mode`` selects receipts paid in the invoice currency (``same``), another (``cross``) or either (``all``).
    """

    count: int = 1000
    first_day: date | None = None
    last_day: date | None = None
    currency_mode: str = "all"

    def __post_init__(self):
        if self.count < 1:
            raise InvalidScopeError(
                f"the number of receipts must be at least 1, not {self.count}"
            )
        if self.currency_mode not in CURRENCY_MODES:
            raise InvalidScopeError(
                f"the currency mode must be one of {', '.join(CURRENCY_MODES)}"
            )


@dataclass(frozen=True)
class ReceiptSelection:
    """The selected receipts and all ledger rows needed to reconcile them."""

    scope: DataFrame
    headers: DataFrame
    lines: DataFrame
    invoices: DataFrame
    history: DataFrame

    def per_receipt(self, df: DataFrame, count_column: str) -> DataFrame:
        """Count the rows of ``df`` per selected receipt, matching its invoice lines on ``pay_doc_no``."""
        receipt_invoices = (
            self.lines.filter(IS_INVOICE_LINE).select("doc_no", "pay_doc_no").distinct()
        )
        counts = lookup_join(
            receipt_invoices,
            count_by(df, ["pay_doc_no"], count_column),
            ["pay_doc_no"],
            "inner",
        )
        return counts.groupBy("doc_no").agg(
            *named_columns(**{count_column: f"sum({count_column})"})
        )


def candidate_headers(ledger: Ledger, receipt_filter: RecentReceiptFilter) -> DataFrame:
    """Return the standard headers that pay an invoice and match the filter, with their ``currency_mode``."""
    mode_expr = f"""CASE {currency_code("account_currency")} = {currency_code("curency_conv")}
               WHEN true THEN 'same' WHEN false THEN 'cross' END"""
    in_range = in_date_range(
        "check_date", receipt_filter.first_day, receipt_filter.last_day
    )
    headers_in_range = ledger["check_hdr"].filter(
        f"{IS_STANDARD_HEADER} AND {in_range}"
    )
    headers = headers_in_range.select(
        "doc_no", "check_date", *named_columns(currency_mode=mode_expr)
    )
    if receipt_filter.currency_mode != "all":
        headers = headers.filter(f"currency_mode = '{receipt_filter.currency_mode}'")
    return semi_join(
        headers,
        ledger["check_line"].filter(f"{IS_R2} AND {IS_INVOICE_LINE}"),
        ["doc_no"],
    )


def recent_scope(ledger: Ledger, receipt_filter: RecentReceiptFilter) -> DataFrame:
    """Return the ``doc_no`` of the most recent receipts, with the filter parameters as columns."""
    latest_headers = (
        candidate_headers(ledger, receipt_filter)
        .orderBy(*newest_first())
        .limit(receipt_filter.count)
    )
    return derive_columns(
        latest_headers.select("doc_no"),
        requested_count=str(receipt_filter.count),
        first_day=f"date({literal(receipt_filter.first_day)})",
        last_day=f"date({literal(receipt_filter.last_day)})",
        currency_mode=literal(receipt_filter.currency_mode),
    )


def listed_scope(spark: SparkSession, doc_numbers: str) -> DataFrame:
    """Parse comma-separated document numbers into a DataFrame with a ``doc_no`` column."""
    tokens = [token.strip() for token in doc_numbers.split(",") if token.strip()]
    if invalid_tokens := [
        token for token in tokens if not re.fullmatch(r"[+-]?[0-9]{1,18}", token)
    ]:
        raise InvalidScopeError(f"not document numbers: {', '.join(invalid_tokens)}")
    return local_table(spark, [[int(token)] for token in tokens], "doc_no bigint")


def select_receipts(
    ledger: Ledger, scope: DataFrame, *, allow_empty: bool = False
) -> ReceiptSelection:
    """Load the ledger rows for a scope, with one table scan each for headers, lines, invoices and history.

    The join keys are saved first, so that Spark can broadcast a small key set and avoid shuffling the ledger.
    """
    scope, metrics = save_with_metrics(scope.distinct(), receipts="count(*)")
    if not metrics["receipts"] and not allow_empty:
        raise InvalidScopeError("no receipt lies in the requested scope")

    def read_matching_rows(
        table: str,
        predicate: str,
        join_key: str,
        keys_df: DataFrame,
        columns: Sequence[str],
    ) -> DataFrame:
        return lookup_join(
            ledger[table].filter(predicate).selectExpr(*columns),
            keys_df.toDF(join_key),
            [join_key],
            "left_semi",
        )

    receipt_keys = scope.select("doc_no")
    lines = materialize(
        read_matching_rows("check_line", IS_R2, "doc_no", receipt_keys, LINE_INPUT)
    )
    invoice_keys = save(lines.filter(IS_INVOICE_LINE).select("pay_doc_no").distinct())
    headers, invoices, history = materialize_all(
        read_matching_rows(
            "check_hdr", IS_STANDARD_HEADER, "doc_no", receipt_keys, HEADER_INPUT
        ),
        read_matching_rows(
            "account_ar_ap", IS_INVOICE_ROW, "doc_no", invoice_keys, BALANCE_INPUT
        ),
        read_matching_rows(
            "check_line", IS_INVOICE_LINE, "pay_doc_no", invoice_keys, HISTORY_INPUT
        ),
    )
    return ReceiptSelection(scope, headers, lines, invoices, history)


def reconcile_selection(
    selection: ReceiptSelection, output_dir: str
) -> dict[str, DataFrame]:
    """Reconcile the selected invoice lines, headers and invoices, then write the reports and the sorted ``scope``."""
    reports = reconcile(
        selection.headers,
        selection.lines.filter(IS_INVOICE_LINE),
        selection.invoices,
        header_lines=selection.lines,
        history_lines=selection.history,
    )
    return write_reconciliation(
        reports | {"scope": selection.scope.orderBy("doc_no")}, output_dir
    )
