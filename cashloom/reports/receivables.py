"""Reports on open invoices, payment history and cash received."""

from datetime import date

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import total
from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.numbers import (
    AMOUNT_TOLERANCE,
    zero_if_null,
    safe_divide,
    usable,
)
from cashloom.functions.text import filled_currency, standard, standardize_currency
from cashloom.functions.times import month_start
from cashloom.ledger.keys import (
    DEFAULT_CURRENCY,
    IS_INVOICE_LINE,
    IS_INVOICE_ROW,
    IS_STANDARD_HEADER,
    IS_VOID,
)
from cashloom.ledger.rates import with_rate

# Maximum days overdue (inclusive) for each ageing bucket.
AGE_BUCKETS = {"CURRENT": 0, "1-30": 30, "31-60": 60, "61-90": 90}


def _open_invoices(balances: DataFrame, prefix: str) -> DataFrame:
    """Return the invoices whose ``outstanding`` amount exceeds the tolerance.

    ``prefix`` selects the amount columns: ``""`` for base currency or ``"c_"`` for invoice currency.
    """
    amount_columns = ("doc_total", "paid_total", "discount_amt", "void_total")
    outstanding_expr = " - ".join(
        zero_if_null(prefix + name) for name in amount_columns
    )
    invoices = derive_columns(
        balances.filter(IS_INVOICE_ROW), outstanding=outstanding_expr
    )
    return invoices.filter(f"outstanding > {literal(AMOUNT_TOLERANCE)}")


def ageing(balances: DataFrame, as_of: date) -> DataFrame:
    """Aggregate outstanding balances by customer, base currency and ageing bucket on the ``as_of`` date."""
    days_overdue_expr = (
        f"datediff({literal(as_of)}, date(coalesce(due_date, doc_date)))"
    )
    invoices = derive_columns(_open_invoices(balances, ""), days=days_overdue_expr)
    bucket_clauses = " ".join(
        f"WHEN days <= {max_days} THEN '{name}'"
        for name, max_days in AGE_BUCKETS.items()
    )
    return invoices.groupBy(
        *named_columns(
            acctno=standard("acctno"),
            curency_base=f"coalesce({filled_currency('curency_base')}, '{DEFAULT_CURRENCY}')",
            age_bucket=f"CASE WHEN days IS NULL THEN 'UNDATED' {bucket_clauses} ELSE 'OVER_90' END",
        )
    ).agg(*named_columns(invoice_count="count(*)", open_amount=total("outstanding")))


def revaluation(balances: DataFrame, rates: DataFrame) -> DataFrame:
    """Value open foreign-currency invoices at booked and current rates, per company and currency pair."""
    foreign_invoices = derive_columns(
        _open_invoices(balances, "c_"),
        curency_base=filled_currency("curency_base"),
        curency_conv=filled_currency("curency_conv"),
    ).filter(f"curency_base <> curency_conv AND {usable('curency_factor')} IS NOT NULL")
    booked_value_expr = safe_divide("outstanding", "curency_factor")
    positions = foreign_invoices.groupBy(
        "companyno", "curency_base", "curency_conv"
    ).agg(
        *named_columns(
            invoice_count="count(*)",
            c_open=total("outstanding"),
            booked_value=f"sum({booked_value_expr})",
        )
    )
    positions_with_rate = with_rate(
        positions, rates, "curency_base", "curency_conv", "rate"
    )
    return positions_with_rate.select(
        *positions.columns, *named_columns(current_value=safe_divide("c_open", "rate"))
    )


def payment_history(lines: DataFrame) -> DataFrame:
    """Return daily and running payment totals per invoice and payment date.

    The window runs over daily totals, so its partition size is bounded by the number of days, not lines.
    """
    daily_totals = (
        lines.filter(
            f"{IS_INVOICE_LINE} AND pay_doc_no IS NOT NULL AND pay_apply IS NOT NULL"
        )
        .groupBy("pay_doc_no", *named_columns(pay_day="date(pay_apply)"))
        .agg(
            *named_columns(
                line_count="count(*)",
                paid=total("netamount"),
                c_paid=total("c_netamount"),
            )
        )
    )
    window = "OVER (PARTITION BY pay_doc_no ORDER BY pay_day)"
    return derive_columns(
        daily_totals,
        paid_total=f"sum(paid) {window}",
        c_paid_total=f"sum(c_paid) {window}",
        days_since_previous=f"datediff(pay_day, lag(pay_day) {window})",
    ).drop("paid")


def cash_by_scenario(headers: DataFrame) -> DataFrame:
    """Aggregate cash received by month, bank, currency and conversion scenario."""
    receipts = derive_columns(
        headers.filter(f"{IS_STANDARD_HEADER} AND NOT {IS_VOID}"),
        **{
            name: standardize_currency(name)
            for name in ("account_currency", "curency_base", "curency_conv")
        },
    )
    scenario_expr = """CASE WHEN '' IN (account_currency, curency_conv, curency_base) THEN 'UNKNOWN'
                       WHEN account_currency <> curency_conv THEN 'CROSS_CURRENCY'
                       WHEN curency_conv <> curency_base THEN 'INVOICE_CURRENCY'
                       ELSE 'BASE_CURRENCY' END"""
    return receipts.groupBy(
        *named_columns(
            check_month=month_start("check_date"), bank_id=standard("bank_id")
        ),
        "account_currency",
        "curency_base",
        *named_columns(scenario=scenario_expr),
    ).agg(
        *named_columns(
            header_count="count(*)",
            **{name: total(name) for name in ("account_amount", "amount", "discount")},
        )
    )
