"""Backtests that check whether the planning rules reproduce the values stored by the source system."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import single_distinct_value
from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.numbers import (
    AMOUNT_TOLERANCE,
    FACTOR_TOLERANCE,
    beyond,
    finite,
    exact_subtract,
    safe_divide,
    usable,
)
from cashloom.functions.text import filled, standard, standardize_currency
from cashloom.history.clean import RECEIPT_GROUP_EXPR, payment_lines
from cashloom.ledger.invoices import (
    CURRENCY_COLUMNS,
    with_invoice,
    with_invoice_factor,
    with_invoice_header,
    with_stated_factor,
)
from cashloom.ledger.keys import (
    BALANCE_KEY,
    DEFAULT_CURRENCY,
    IS_INVOICE_LINE,
    IS_R2,
    IS_STANDARD_HEADER,
    RECEIPT_KEY,
    with_header_keys,
    get_keyed_invoices,
    with_line_keys,
)
from cashloom.ledger.parties import (
    BANK_KEY,
    CUSTOMER_KEY,
    build_bank_lookup,
    build_customer_lookup,
)
from cashloom.ledger.rates import current_rates
from cashloom.operators.joins import lookup_join, get_unique_row_by_key
from cashloom.plans.assessment import assess_payments
from cashloom.plans.payments import GROUP
from cashloom.plans.readiness import VERDICT, all_messages
from cashloom.sources.ledger import Ledger
from cashloom.sources.scratch import save


def _amounts_match(actual: str, expected: str) -> str:
    return f"abs({actual} - ({expected})) <= {literal(AMOUNT_TOLERANCE)}"


def _header_factor_matches(expected: str) -> str:
    return (
        f"abs({finite('curency_factor')} - {expected}) <= {literal(FACTOR_TOLERANCE)}"
    )


# Candidate rules for how line and header fields are derived. Each evaluates to null if an operand is null.
LINE_RULES = {
    "DISCOUNT": _amounts_match("c_discount", "c_amount - c_netamount"),
    "BALANCE_TOTAL": _amounts_match("c_amount", "balance_total"),
    "INVOICE_TOTAL": _amounts_match("c_amount", "invoice_total"),
    "PAID_TOTAL": _amounts_match("c_netamount", "balance_paid"),
    "HEADER_FACTOR": _amounts_match(
        "netamount", safe_divide("c_netamount", "header_factor")
    ),
    "PAY_DOC_DATE": "datediff(date(pay_doc_date), date(invoice_date)) = 2",
}
HEADER_RULES = {
    "PAYEE": f"{filled('stored_payee')} = payee",
    "ACCOUNT_NO": f"{filled('account_no')} = nullif(bank.account_no, '')",
    "GL_CODE": f"{filled('gl_code')} = nullif(bank.gl_code, '')",
    "PAYMENT_DATE": "date(payment_date) = date(check_date)",
    "GREATEST_STATE": "curency_state = greatest_state",
    "LEAST_STATE": "curency_state = least_state",
    "COMMON_FACTOR": _header_factor_matches("common_factor"),
    "EFFECTIVE_FACTOR": _header_factor_matches(safe_divide("c_amount", "amount")),
}


def _get_posted_invoice_lines(ledger: Ledger) -> DataFrame:
    return with_line_keys(ledger["check_line"].filter(f"{IS_R2} AND {IS_INVOICE_LINE}"))


def _compute_match_rates(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the number of testable rows, the number of matching rows and the match rate for each rule."""
    stats_exprs = (
        f"struct('{name}' AS rule_name, count({name}) AS tested, count_if({name}) AS matched)"
        for name in rules
    )
    rule_stats = df.select(*named_columns(**rules)).selectExpr(
        f"inline(array({', '.join(stats_exprs)}))"
    )
    return derive_columns(rule_stats, match_rate=safe_divide("matched", "tested"))


def compute_line_match_rates(ledger: Ledger) -> DataFrame:
    """Compute the match rate of each rule in ``LINE_RULES`` on the posted invoice lines."""
    headers = with_header_keys(ledger["check_hdr"]).select(
        *RECEIPT_KEY, *named_columns(header_factor=usable("curency_factor"))
    )
    balances = get_keyed_invoices(ledger["account_ar_ap"]).select(
        *BALANCE_KEY,
        *named_columns(
            balance_total="c_doc_total",
            balance_paid="c_paid_total",
            invoice_date="doc_date",
        ),
    )
    invoices = ledger["inv_hdr"].select(
        *named_columns(pay_doc_no="doc_no", invoice_total="c_doc_total")
    )

    lines = _get_posted_invoice_lines(ledger)
    for lookup_df, join_keys in (
        (balances, BALANCE_KEY),
        (invoices, ("pay_doc_no",)),
        (headers, RECEIPT_KEY),
    ):
        lines = lookup_join(
            lines,
            get_unique_row_by_key(lookup_df, join_keys, "copies").drop("copies"),
            join_keys,
        )
    return _compute_match_rates(lines, LINE_RULES)


def compute_header_match_rates(ledger: Ledger) -> DataFrame:
    """Compute the match rate of each rule in ``HEADER_RULES`` on the standard headers.

    Currency states and factors come from the headers of the invoices paid by each receipt's invoice lines.
    """
    invoices = ledger["inv_hdr"].select(
        "curency_state",
        *named_columns(pay_doc_no="doc_no", factor=usable("curency_factor")),
    )
    matched_lines = lookup_join(
        _get_posted_invoice_lines(ledger),
        get_unique_row_by_key(invoices, ["pay_doc_no"], "copies"),
        ["pay_doc_no"],
        "inner",
    )
    invoice_aggregates = matched_lines.groupBy("doc_no").agg(
        *named_columns(
            greatest_state="max(curency_state)",
            least_state="min(curency_state)",
            common_factor=single_distinct_value("factor"),
        )
    )
    headers = derive_columns(
        ledger["check_hdr"]
        .filter(IS_STANDARD_HEADER)
        .withColumnRenamed("payee", "stored_payee"),
        **{name: standard(name) for name in ("bank_id", *CUSTOMER_KEY)},
        account_currency=standardize_currency("account_currency"),
    )
    headers = lookup_join(
        headers, build_bank_lookup(ledger["banks_accounts"]), BANK_KEY
    )
    headers = lookup_join(
        headers, build_customer_lookup(ledger["custvend"]), CUSTOMER_KEY
    )
    return _compute_match_rates(
        lookup_join(headers, invoice_aggregates, ["doc_no"]), HEADER_RULES
    )


def recompute_lines(ledger: Ledger) -> DataFrame:
    """Recompute each posted invoice line's base amounts as planning would today, and add a comparison ``status``."""
    lines = _get_posted_invoice_lines(ledger).withColumnRenamed(
        "pay_doc_no", "stored_pay_doc_no"
    )
    lines_with_invoice = with_invoice(
        lines, ledger["account_ar_ap"], CURRENCY_COLUMNS, selective=False
    )
    enriched_lines = with_invoice_header(
        lines_with_invoice, ledger["inv_hdr"], selective=False
    )
    enriched_lines = derive_columns(
        enriched_lines, home_currency=literal(DEFAULT_CURRENCY)
    )
    required_columns = (
        "inv_hdr.c_doc_total",
        "factor",
        "amount",
        "netamount",
        "c_netamount",
    )
    return derive_columns(
        with_invoice_factor(
            with_stated_factor(enriched_lines), current_rates(ledger["tblconv"])
        ),
        testable=" AND ".join(f"{name} IS NOT NULL" for name in required_columns),
        expected_amount=f"if(testable, {safe_divide('inv_hdr.c_doc_total', 'factor')}, NULL)",
        expected_netamount=f"if(testable, {safe_divide('c_netamount', 'factor')}, NULL)",
        status=f"""CASE WHEN NOT testable THEN 'NOT_TESTED'
                        WHEN NOT stored_pay_doc_no <=> pay_doc_no THEN 'OTHER_INVOICE'
                        WHEN {beyond("netamount - expected_netamount")} THEN 'NETAMOUNT_DIFFERS'
                        WHEN {beyond("amount - expected_amount")} THEN 'AMOUNT_DIFFERS'
                        ELSE 'MATCH' END""",
    )


def replay_receipts(receipts: DataFrame, ledger: Ledger) -> DataFrame:
    """Replan the output of ``get_clean_receipts`` from its lines and compare each result with the stored amounts.

    Each receipt has one row per message, ordered by ``step`` and stored ``line``, or one row with a null message.
    ``outcome`` is ``NOT_READY``, ``AMOUNT_DIFFERS`` or ``REPRODUCED``. No document numbers are allocated, so only
    the order within a receipt matters, and the stored line number can be used as ``input_row``.
    """
    payments = save(
        derive_columns(payment_lines(receipts, ledger), input_row="coalesce(line, 0)")
    )
    assessment = assess_payments(ledger.with_tables(payments=payments))
    stored_amounts = receipts.select(
        "doc_no",
        *named_columns(
            input_hdr_group_id=RECEIPT_GROUP_EXPR,
            stored_amount="amount",
            stored_c_amount="c_amount",
        ),
    )
    outcomes = assessment.receipts.join(stored_amounts, GROUP).select(
        "doc_no",
        GROUP,
        "line_count",
        *named_columns(
            amount_diff=exact_subtract("amount", "stored_amount"),
            c_amount_diff=exact_subtract("c_amount", "stored_c_amount"),
            outcome=f"""CASE WHEN ready_to_insert = 'N' THEN 'NOT_READY'
                             WHEN {beyond("amount_diff")} OR {beyond("c_amount_diff")} THEN 'AMOUNT_DIFFERS'
                             ELSE 'REPRODUCED' END""",
        ),
    )
    messages = lookup_join(
        all_messages(assessment.receipts, assessment.payments), outcomes, [GROUP]
    )
    return messages.select(
        *outcomes.columns,
        *VERDICT,
        "step",
        *named_columns(line="input_row"),
        "route",
        "message",
    )
