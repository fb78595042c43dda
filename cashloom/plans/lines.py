"""Proposed receipt lines: payment validation, amount calculation and line fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import concat_distinct_codes
from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.findings import SEPARATOR, format_details
from cashloom.functions.numbers import (
    as_amount,
    as_stored_amount,
    exact_subtract,
    zero_if_null,
    exact_add,
    safe_divide,
)
from cashloom.functions.text import filled
from cashloom.functions.times import midnight_after
from cashloom.ledger.invoices import (
    CURRENCY_COLUMNS,
    FACTOR_COLUMNS,
    with_invoice_factor,
    with_invoice_header,
    with_stated_factor,
)
from cashloom.ledger.rates import current_rates
from cashloom.operators.joins import lookup_join, union_by_name
from cashloom.operators.ordered import concat_in_order
from cashloom.plans.payments import GROUP, IS_PAYMENT, payments_with_invoices
from cashloom.plans.receipts import (
    select_invoice_aggregates,
    group_receipts,
    with_account_rate,
)
from cashloom.plans.stamp import Stamp
from cashloom.sources.ledger import Ledger
from cashloom.sources.scratch import materialize, save

# General ledger accounts for a line. A payment can override the discount account.
RECEIVABLES_ACCOUNT = "110101-00"
DISCOUNT_ACCOUNT = "750201-00"
# Line factors are rounded to this many decimal places before comparison.
FACTOR_PLACES = 9

LINE_AMOUNTS = (
    "amount",
    "netamount",
    "discount",
    "c_amount",
    "c_netamount",
    "c_discount",
    "account_amount",
)
BASE_AMOUNTS = {
    name: as_amount(safe_divide(f"c_{name}", "factor"))
    for name in ("amount", "netamount")
}
# Invoice balance columns required to build a line and its balance update.
PRICING_COLUMNS = (
    *CURRENCY_COLUMNS,
    "doc_type",
    "doc_date",
    "paid_total",
    "c_paid_total",
)
# Columns required to validate and convert a payment, in addition to its invoice's ``FACTOR_COLUMNS``.
_PRICING_INPUT_COLUMNS = (
    "input_row",
    "c_paid_amount",
    "paid_currency",
    "check_date",
    "invoice_base",
    "match_count",
    "pay_doc_no",
)
_PRICING_TABLES = ("payments", "account_ar_ap", "inv_hdr", "tblconv")

# Rejection reasons that do not depend on the payment's receipt.
_PAYMENT_ERROR = "coalesce(match_problem, total_problem, if(c_paid_amount IS NULL, 'MISSING_C_PAID_AMOUNT', NULL))"
_REJECT_REASON = """
    CASE WHEN own_problem IS NOT NULL THEN own_problem
         WHEN factor IS NULL THEN 'NO_LINE_CURENCY_FACTOR'
         WHEN account_factor IS NULL THEN 'NO_PAYMENT_ACCOUNT_FACTOR' END"""

_LINE_MESSAGE = f"""
    concat(reject_reason, '_', pay_doc_no, CASE reject_reason
        WHEN 'NO_LINE_CURENCY_FACTOR' THEN concat(':', {format_details(BASE="base_currency", CONV="invoice_currency")})
        WHEN 'NO_PAYMENT_ACCOUNT_FACTOR'
            THEN concat(':', {format_details(BASE="base_currency", ACCOUNT_CURRENCY="account_currency")})
        ELSE '' END)"""

_PAID_TOTALS_AFTER = {
    "paid_total": exact_add(zero_if_null("invoice.paid_total"), "netamount"),
    "c_paid_total": exact_add(zero_if_null("invoice.c_paid_total"), "c_netamount"),
}
# Computed amounts stored on a line and its balance update. A very small factor can make them overflow the money type.
_COMPUTED_AMOUNTS = (
    "amount",
    "netamount",
    "discount",
    "c_discount",
    *_PAID_TOTALS_AFTER.values(),
)
_OVERFLOWS = " OR ".join(
    f"{as_stored_amount(amount)} IS NULL" for amount in _COMPUTED_AMOUNTS
)


def price_payments(
    matched_df: DataFrame,
    receipts_df: DataFrame,
    rates_df: DataFrame,
    *,
    annotated: bool = True,
) -> DataFrame:
    """Add the conversion factor and amounts in all three currencies to payments that have both invoice structs.

    A payment with no ``reject_reason`` is ``accepted`` and produces a line. The home currency,
    account rate and date are receipt-level values taken from ``receipts_df``.
    ``annotated`` adds ``factor_date`` and ``line_message``, which require the invoice's date and paid totals.
    """
    receipt_terms_df = receipts_df.select(
        GROUP,
        "home_currency",
        "account_currency",
        "account_factor",
        *named_columns(receipt_date="check_date"),
    )
    # Extract struct fields before the join so Spark can prune the structs unless they are read downstream.
    stated_factor_df = with_stated_factor(
        derive_columns(matched_df, c_amount="inv_hdr.c_doc_total")
    )
    validated_df = derive_columns(stated_factor_df, own_problem=_PAYMENT_ERROR).drop(
        "total_problem"
    )
    priced_df = derive_columns(
        with_invoice_factor(
            lookup_join(validated_df, receipt_terms_df, [GROUP]),
            rates_df,
            dated=annotated,
        ),
        reject_reason=_REJECT_REASON,
        c_netamount="c_paid_amount",
        c_discount=exact_subtract("c_amount", "c_paid_amount"),
        **BASE_AMOUNTS,
        discount=exact_subtract("amount", "netamount"),
        account_amount=as_amount("netamount * account_factor"),
        accepted="reject_reason IS NULL",
        compared_factor=f"if(reject_reason IS NULL, round(factor, {FACTOR_PLACES}), NULL)",
        conversion_mode="""if(account_currency = invoice_currency,
                              'PAYMENT_EQUALS_INVOICE_CURRENCY', 'PAYMENT_DIFFERS_FROM_INVOICE_CURRENCY')""",
    ).drop("own_problem")
    if not annotated:
        return priced_df
    overflow_message = "concat('AMOUNT_OUT_OF_RANGE_', pay_doc_no)"
    return derive_columns(
        priced_df,
        line_message=f"if(accepted AND ({_OVERFLOWS}), {overflow_message}, {_LINE_MESSAGE})",
    )


def save_pricing_input(
    ledger: Ledger,
    extra_columns: Sequence[str] = (),
    invoice_columns: Sequence[str] = (),
) -> DataFrame:
    """Save the pricing columns of ``payments_with_invoices``, plus ``extra_columns`` and extra ``invoice`` fields.

    Spark cannot prune columns across a save, so every saved column is carried through the upstream joins.
    """
    ledger.require(*_PRICING_TABLES)
    invoice_fields = ", ".join(
        f"invoice.{name}" for name in (*FACTOR_COLUMNS, *invoice_columns)
    )
    payments_df = payments_with_invoices(ledger, PRICING_COLUMNS)
    return save(
        payments_df.select(
            GROUP,
            *_PRICING_INPUT_COLUMNS,
            *extra_columns,
            *named_columns(invoice=f"struct({invoice_fields})"),
        )
    )


def priced_payments(
    ledger: Ledger, pricing_input_df: DataFrame | None = None
) -> DataFrame:
    """Apply ``price_payments`` to the ledger's pending payments, scanning each invoice table once.

    ``pricing_input_df`` takes the output of ``save_pricing_input``. It is cheaper to join, but the result
    is not ``annotated``.
    """
    ledger.require(*_PRICING_TABLES)
    payments_df = (
        save(payments_with_invoices(ledger, PRICING_COLUMNS))
        if pricing_input_df is None
        else pricing_input_df
    )
    rates_df = current_rates(ledger["tblconv"])
    aggregates = select_invoice_aggregates(
        "home_currency", "account_currency", "check_date"
    )
    receipts_df = with_account_rate(group_receipts(payments_df, aggregates), rates_df)
    return price_payments(
        with_invoice_header(payments_df, ledger["inv_hdr"]),
        receipts_df,
        rates_df,
        annotated=pricing_input_df is None,
    )


def line_fields(stamp: Stamp) -> dict[str, str]:
    """Return SQL expressions that derive a line's references, dates and accounts from an accepted payment."""
    applied_at = f"coalesce(receipt_date, {literal(stamp.at)})"
    return {
        "pay_doc_no": "pay_doc_no",
        "pay_user_doc": "invoice_number",
        "acctno": "acctno",
        "pay_apply": applied_at,
        "pay_doc_date": midnight_after(
            f"coalesce(invoice.doc_date, {applied_at})", days=2
        ),
        "pay_type": f"coalesce({filled('invoice.doc_type')}, 'I')",
        "gl_code_amt": literal(RECEIVABLES_ACCOUNT),
        "gl_code_disc": f"coalesce(gl_code_disc, {literal(DISCOUNT_ACCOUNT)})",
        "subc": "invoice.subc",
        "companyno": "invoice.companyno",
        "division": "invoice.division",
        "depart": "invoice.depart",
    }


def balance_fields(stamp: Stamp) -> dict[str, str]:
    """Return SQL expressions for one accepted payment's invoice balance update, ignoring other payments."""
    return {
        "user_doc": "invoice_number",
        "doc_total": "inv_hdr.doc_total",
        "c_doc_total": "inv_hdr.c_doc_total",
        **_PAID_TOTALS_AFTER,
        **stamp.audit_columns("updated"),
    }


def rejected_rows(input_df: DataFrame, priced_df: DataFrame) -> DataFrame:
    """Return rejected input rows with their original values, plus ``pay_doc_no`` and the first rejection ``reason``."""
    reasons_df = priced_df.filter("NOT accepted").select(
        "input_row", "pay_doc_no", *named_columns(reason="reject_reason")
    )
    null_key_df = derive_columns(
        input_df.filter(f"NOT {IS_PAYMENT}"), reason="'NULL_KEY'"
    )
    return union_by_name([input_df.join(reasons_df, "input_row"), null_key_df])


def line_details(priced_df: DataFrame) -> DataFrame:
    """Return one row per line with its conversion details and the invoice's paid totals before and after."""
    return priced_df.filter("accepted").select(
        *(
            "input_row",
            GROUP,
            "pay_doc_no",
            "invoice_number",
            "account_currency",
            "base_currency",
            "invoice_currency",
        ),
        *("factor", "factor_source", "factor_date", "conversion_mode", "c_netamount"),
        *named_columns(
            netamount="double(netamount)",
            account_amount="double(account_amount)",
            doc_total_diff=f"double({exact_subtract('amount', 'inv_hdr.doc_total')})",
            paid_total_before="invoice.paid_total",
            paid_total_after=f"double({_PAID_TOTALS_AFTER['paid_total']})",
            c_paid_total_before="invoice.c_paid_total",
            c_paid_total_after=_PAID_TOTALS_AFTER["c_paid_total"],
        ),
    )


def payment_traces(priced_df: DataFrame) -> DataFrame:
    """Build one trace string per receipt, listing its invoices and their conversion details in input order."""
    conversion_details = format_details(
        PAY_USER_DOC_INPUT="invoice_number",
        BASE="base_currency",
        INVOICE_CURRENCY="invoice_currency",
        MODE="conversion_mode",
    )
    trace_columns = named_columns(
        trace=f"if(accepted, concat('PAY_DOC_NO_DERIVED=', pay_doc_no, ':', {conversion_details}), NULL)",
        mode="if(accepted, conversion_mode, NULL)",
    )
    traces_df = materialize(priced_df.select(GROUP, "input_row", *trace_columns))
    modes_df = traces_df.groupBy(GROUP).agg(
        *named_columns(conversion_modes=concat_distinct_codes("mode"))
    )
    return concat_in_order(traces_df, [GROUP], "input_row", "trace", SEPARATOR).join(
        modes_df, GROUP
    )
