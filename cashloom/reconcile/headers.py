"""Validate stored receipt headers against their line totals."""

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import concat_distinct_codes, total
from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.findings import (
    concat_messages,
    prefix_with_label,
    concat_matching_names,
)
from cashloom.functions.numbers import (
    FACTOR_TOLERANCE,
    beyond,
    finite,
    exact_subtract,
    zero_if_null,
    exact_add,
    safe_divide,
    usable,
    within,
)
from cashloom.functions.text import BLANK_KEY
from cashloom.ledger.keys import RECEIPT_KEY, with_header_keys, with_line_keys
from cashloom.operators.joins import lookup_join

# Maps each header total to the line column that it sums.
LINE_SUMS = {
    "applied": "amount",
    "amount": "netamount",
    "discount": "discount",
    "c_applied": "c_amount",
    "c_amount": "c_netamount",
    "c_discount": "c_discount",
}
# Maps each header factor to its converted amount column (base amount * factor).
FACTORS = {"account_factor": "account_amount", "curency_factor": "c_amount"}

# The ten equality checks in reporting order, mapping each header column to what it must equal.
IDENTITIES = {
    "applied": "SUM_LINE_AMOUNT",
    "amount": "SUM_LINE_NETAMOUNT",
    "netamount": "AMOUNT",
    "discount": "SUM_LINE_DISCOUNT",
    "c_applied": "SUM_LINE_C_AMOUNT",
    "c_amount": "SUM_LINE_C_NETAMOUNT",
    "c_netamount": "C_AMOUNT",
    "c_discount": "SUM_LINE_C_DISCOUNT",
    "account_factor": "ACCOUNT_AMOUNT_DIV_AMOUNT",
    "curency_factor": "C_AMOUNT_DIV_AMOUNT",
}
_VIOLATION_CONDITIONS = {
    column: (
        beyond(f"{column}_diff", FACTOR_TOLERANCE)
        if column in FACTORS
        else beyond(f"{column}_diff")
    )
    for column in IDENTITIES
}

# The header columns read by the checks.
HEADER_INPUT = (*RECEIPT_KEY, "check_no", "check_date", "account_amount", *IDENTITIES)
REPORT_COLUMNS = (
    *RECEIPT_KEY,
    *"check_no check_date status classification errors warnings failed_checks has_lines line_count".split(),
    *"iv_line_count pay_doc_categories applied_residual amount_residual".split(),
    *IDENTITIES,
    *(f"expected_{column}" for column in (*LINE_SUMS, *FACTORS)),
    *(f"{column}_diff" for column in IDENTITIES),
)


def line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines by receipt key into counts, paid document categories and six ``expected_<total>`` sums.

    Lines are pre-aggregated by category, so the step that scans every line needs no collection
    aggregate and can use whole-stage code generation.
    """
    sums = {f"expected_{column}": amount for column, amount in LINE_SUMS.items()}
    per_category = (
        with_line_keys(lines)
        .groupBy(
            *RECEIPT_KEY,
            *named_columns(
                category=f"coalesce(nullif(pay_doc_category, ''), '{BLANK_KEY}')"
            ),
        )
        .agg(
            *named_columns(
                row_count="count(*)",
                line_count="count(line)",
                **{name: f"sum({a})" for name, a in sums.items()},
            )
        )
    )
    return per_category.groupBy(*RECEIPT_KEY).agg(
        *named_columns(
            line_count="sum(line_count)",
            iv_line_count="sum(if(category = 'IV', row_count, 0))",
            has_other_lines="max(category <> 'IV')",
            pay_doc_categories=concat_distinct_codes("category"),
            other_categories=concat_distinct_codes("nullif(category, 'IV')"),
            **{name: total(name) for name in sums},
        )
    )


def check_headers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each header with the difference for every equality check, its ``failed_checks`` and its ``status``.

    The source system sometimes derives the two base totals from a reduced-precision header factor instead
    of summing the lines. These headers are ``MATCH_WITHIN_FACTOR_PRECISION``. The rules for advances
    and miscellaneous lines are unknown, so receipts that contain them are ``OUT_OF_SCOPE``.
    """

    def build_residual_expr(column: str) -> str:
        return f"{column} - {safe_divide(zero_if_null(f'c_{column}'), usable('curency_factor'))}"

    keyed_headers = with_header_keys(headers).selectExpr(*HEADER_INPUT)
    with_diffs = derive_columns(
        lookup_join(
            keyed_headers, line_totals(lines), RECEIPT_KEY, counts=["iv_line_count"]
        ),
        has_lines="line_count IS NOT NULL",
        **{
            f"{column}_diff": exact_subtract(column, f"expected_{column}")
            for column in LINE_SUMS
        },
        netamount_diff=exact_subtract("netamount", "amount"),
        c_netamount_diff=exact_subtract("c_netamount", "c_amount"),
        **{
            f"expected_{factor}": safe_divide(converted, "amount")
            for factor, converted in FACTORS.items()
        },
        **{
            f"{factor}_diff": f"{finite(factor)} - expected_{factor}"
            for factor in FACTORS
        },
        applied_residual=build_residual_expr("applied"),
        amount_residual=build_residual_expr("amount"),
    )
    with_status = derive_columns(
        with_diffs,
        failed_checks=concat_matching_names(
            {
                column.upper(): condition
                for column, condition in _VIOLATION_CONDITIONS.items()
            }
        ),
        failed_identities=concat_matching_names(
            {
                f"{c.upper()}_EQ_{IDENTITIES[c]}": condition
                for c, condition in _VIOLATION_CONDITIONS.items()
            }
        ),
        status=f"""CASE WHEN has_other_lines THEN 'OUT_OF_SCOPE'
                        WHEN failed_checks = '' THEN 'MATCH'
                        WHEN failed_checks IN ('APPLIED', 'AMOUNT', 'APPLIED,AMOUNT')
                             AND {within("applied_residual", FACTOR_TOLERANCE)}
                             AND {within("amount_residual", FACTOR_TOLERANCE)} THEN 'MATCH_WITHIN_FACTOR_PRECISION'
                        ELSE 'MISMATCH' END""",
    )

    def build_status_message(status: str, label: str) -> str:
        return f"if(status = '{status}', {prefix_with_label(label, 'failed_identities')}, NULL)"

    return derive_columns(
        with_status,
        classification="""CASE status WHEN 'MATCH' THEN 'STANDARD_IV_MATCH'
                                       WHEN 'MISMATCH' THEN 'UNEXPLAINED_CORE_MISMATCH'
                                       WHEN 'OUT_OF_SCOPE' THEN concat('OUT_OF_SCOPE_NON_IV_LINES:', other_categories)
                                       ELSE 'FACTOR_PRECISION_ONLY' END""",
        errors=concat_messages(
            "if(has_lines, NULL, 'NO_CHECK_LINE')",
            build_status_message("MISMATCH", "HDR_AMOUNT_MISMATCH"),
        ),
        warnings=concat_messages(
            "if(status = 'OUT_OF_SCOPE', classification, NULL)",
            build_status_message("OUT_OF_SCOPE", "HISTORICAL_HEADER_DIFFERENCE"),
            build_status_message(
                "MATCH_WITHIN_FACTOR_PRECISION", "HEADER_BASE_AMOUNT_FACTOR_PRECISION"
            ),
        ),
    )


def explain_non_invoice_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return headers with non-invoice lines, classified by how those lines affect the header's ``c_amount``.

    The ``treatment`` is ``INCLUDED`` if the amount equals the sum with those lines, ``LEFT_OUT`` if it equals
    the sum without them, ``NO_EFFECT`` if it equals both, and ``UNEXPLAINED`` otherwise.
    """
    is_non_invoice = "pay_doc_category <> 'IV'"
    sums = named_columns(
        other_line_count=f"count_if({is_non_invoice})",
        invoice_amount=total(f"if({is_non_invoice}, NULL, c_netamount)"),
        other_amount=total(f"if({is_non_invoice}, c_netamount, NULL)"),
    )
    receipt_totals = (
        with_line_keys(lines)
        .groupBy(*RECEIPT_KEY)
        .agg(*sums)
        .filter("other_line_count > 0")
    )
    receipts = lookup_join(
        with_header_keys(headers).select(*RECEIPT_KEY, "c_amount"),
        receipt_totals,
        RECEIPT_KEY,
        "inner",
    )
    matches_all_lines = within(
        exact_subtract("c_amount", exact_add("invoice_amount", "other_amount"))
    )
    matches_invoice_lines = within(exact_subtract("c_amount", "invoice_amount"))
    treatment = f"""CASE WHEN {matches_all_lines} AND {matches_invoice_lines} THEN 'NO_EFFECT'
                         WHEN {matches_all_lines} THEN 'INCLUDED'
                         WHEN {matches_invoice_lines} THEN 'LEFT_OUT'
                         ELSE 'UNEXPLAINED' END"""
    return derive_columns(receipts, treatment=treatment)
