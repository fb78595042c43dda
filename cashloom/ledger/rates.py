"""Current exchange rates, taken from the latest row per currency pair. Rates are never inverted or chained."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.numbers import usable
from cashloom.functions.text import filled_currency
from cashloom.operators.joins import lookup_join

CURRENCY_PAIR = ("fr_code", "to_code")


def current_rates(rate_history: DataFrame) -> DataFrame:
    """Return the latest valid factor for each pair of different currencies. Supports streaming DataFrames."""
    latest_rates = (
        rate_history.filter(f"{usable('factor')} IS NOT NULL")
        .groupBy(
            *named_columns(
                fr_code=filled_currency("fr_code"), to_code=filled_currency("to_code")
            )
        )
        .agg(
            *named_columns(
                newest="max(struct(added_dte, convdate, tblconv_doc_no, factor))"
            )
        )
    )
    return latest_rates.filter("fr_code <> to_code").select(
        *CURRENCY_PAIR,
        "newest.factor",
        *named_columns(factor_date="coalesce(newest.convdate, newest.added_dte)"),
        "newest.tblconv_doc_no",
    )


def with_rate(
    df: DataFrame, rates: DataFrame, source_col: str, target_col: str, rate_col: str
) -> DataFrame:
    """Add the current rate between two currency code columns as ``rate_col``.

    ``<rate_col>_date`` is the date of a looked-up rate, and ``<rate_col>_status`` records how the rate was
    resolved: ``SAME`` currency, ``LOOKUP``, ``NO_RATE`` or ``INVALID_CURRENCY`` for a null code.
    """
    column_mapping = {
        source_col: "fr_code",
        target_col: "to_code",
        rate_col: "factor",
        f"{rate_col}_date": "factor_date",
    }
    status_expr = f"""CASE WHEN {source_col} IS NULL OR {target_col} IS NULL THEN 'INVALID_CURRENCY'
                      WHEN {source_col} = {target_col} THEN 'SAME'
                      WHEN {rate_col} IS NOT NULL THEN 'LOOKUP'
                      ELSE 'NO_RATE' END"""
    joined = lookup_join(
        df, rates.select(*named_columns(**column_mapping)), [source_col, target_col]
    )
    return derive_columns(
        joined,
        **{
            f"{rate_col}_status": status_expr,
            rate_col: f"if({source_col} = {target_col}, 1D, {rate_col})",
        },
    )
