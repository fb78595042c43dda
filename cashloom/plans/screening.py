"""Screen pending payments for duplicates and overpayments."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.numbers import (
    AMOUNT_TOLERANCE,
    exact_subtract,
    zero_if_null,
    exact_add,
)
from cashloom.functions.text import standard
from cashloom.ledger.keys import (
    INVOICE_KEY,
    IS_INVOICE_LINE,
    IS_R2,
    IS_VOID,
    with_line_keys,
)
from cashloom.ledger.parties import CUSTOMER_KEY, IS_CUSTOMER
from cashloom.operators.bands import count_within_tolerance
from cashloom.operators.joins import semi_join, lookup_join
from cashloom.operators.ordered import running_totals
from cashloom.plans.payments import GROUP, match_payments
from cashloom.plans.receipts import INPUT_AGGREGATES, group_receipts, with_payee
from cashloom.sources.ledger import Ledger
from cashloom.sources.scratch import save


def find_already_posted(payments_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return payments that match a non-void ledger line on invoice, date and amount (within tolerance)."""
    join_keys = (*INVOICE_KEY, "day")
    receipt_dates_df = group_receipts(payments_df, INPUT_AGGREGATES).select(
        GROUP, *named_columns(day="date(check_date)")
    )
    pending_df = payments_df.filter(
        "invoice_number <> '' AND c_paid_amount IS NOT NULL"
    ).select("input_row", GROUP, *INVOICE_KEY, *named_columns(amount="c_paid_amount"))
    pending_df = save(
        lookup_join(
            pending_df, receipt_dates_df.filter("day IS NOT NULL"), [GROUP], "inner"
        )
    )

    active_lines_df = lines_df.filter(
        f"{IS_R2} AND {IS_INVOICE_LINE} AND NOT {IS_VOID} AND c_netamount IS NOT NULL"
    )
    posted_df = with_line_keys(active_lines_df).select(
        *INVOICE_KEY,
        *named_columns(
            day="date(pay_apply)", amount="c_netamount", posted_doc_no="doc_no"
        ),
    )
    posted_df = semi_join(posted_df, pending_df, join_keys)
    duplicates_df = count_within_tolerance(
        pending_df, posted_df, join_keys, AMOUNT_TOLERANCE, "posted_doc_no"
    )
    return lookup_join(
        pending_df, duplicates_df, [*join_keys, "amount"], "inner"
    ).select(
        "input_row", GROUP, "posted_doc_no", *named_columns(line_count="nearby_count")
    )


def find_overpayments(ledger: Ledger) -> DataFrame:
    """Return payments whose running paid total, including earlier payments in the batch, exceeds the invoice total."""
    payments_df = (
        match_payments(ledger, ["c_paid_total"])
        .filter("c_paid_amount IS NOT NULL AND inv_hdr.c_doc_total IS NOT NULL")
        .select(
            *INVOICE_KEY,
            "input_row",
            "pay_doc_no",
            "c_paid_amount",
            "invoice.c_paid_total",
            "inv_hdr.c_doc_total",
        )
    )
    running_totals_df = derive_columns(
        running_totals(
            payments_df,
            ["pay_doc_no", *INVOICE_KEY],
            ["input_row"],
            "place",
            paid_in_batch="c_paid_amount",
        ),
        running_c_paid=exact_add(zero_if_null("c_paid_total"), "paid_in_batch"),
        c_excess=exact_subtract("running_c_paid", "c_doc_total"),
    )
    return running_totals_df.filter(f"c_excess > {literal(AMOUNT_TOLERANCE)}").select(
        "input_row",
        "pay_doc_no",
        "running_c_paid",
        "c_excess",
        *named_columns(earlier_payments="place - 1"),
    )


def find_missing_customer_names(
    receipts_df: DataFrame, parties_df: DataFrame
) -> DataFrame:
    """Return the ``cause`` for each account and sub-account that has new receipts but no resolved customer name.

    Receipts with no matched invoice are excluded: they have no sub-account, regardless of the customer table.
    """
    missing_names_df = (
        with_payee(receipts_df.filter("matched_count > 0"), parties_df)
        .filter("payee IS NULL")
        .groupBy(
            *named_columns(acctno="acctno_key", subc="subc_key"),
            "customer_count",
            "name_count",
        )
        .agg(
            *named_columns(receipt_count="count(*)", payment_count="sum(payment_count)")
        )
    )
    accounts_df = parties_df.groupBy(*named_columns(acctno=standard("acctno"))).agg(
        *named_columns(is_customer=f"some({IS_CUSTOMER})")
    )
    cause_expr = """CASE WHEN is_customer IS NULL THEN 'UNKNOWN_ACCOUNT'
                    WHEN NOT is_customer THEN 'NOT_A_CUSTOMER'
                    WHEN customer_count = 0 THEN 'UNKNOWN_SUB_ACCOUNT'
                    WHEN name_count = 0 THEN 'NO_NAME'
                    ELSE 'SEVERAL_NAMES' END"""
    joined_df = lookup_join(missing_names_df, accounts_df, ["acctno"])
    return joined_df.select(
        *CUSTOMER_KEY,
        *named_columns(cause=cause_expr),
        "receipt_count",
        "payment_count",
    )
