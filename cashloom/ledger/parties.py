"""Lookup tables with one row per customer and one row per bank account."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import single_distinct_value
from cashloom.functions.expressions import named_columns
from cashloom.functions.text import has_code, standard, standardize_currency, trimmed
from cashloom.operators.joins import get_unique_row_by_key

BANK_KEY = ("bank_id", "account_currency")
CUSTOMER_KEY = ("acctno", "subc")
IS_CUSTOMER = has_code("cust_vend", "C")

_ACCOUNT_FIELDS = ("account_no", "gl_code", "company", "division", "depart")


def build_bank_lookup(banks: DataFrame) -> DataFrame:
    """Return ``bank_count`` per bank and currency and, if the account is unique, its trimmed fields as the struct ``bank``."""
    fields = ", ".join(f"{trimmed(name)} AS {name}" for name in _ACCOUNT_FIELDS)
    key_cols = named_columns(
        bank_id=standard("bank_id"),
        account_currency=standardize_currency("curency_base"),
    )
    return get_unique_row_by_key(
        banks.select(*key_cols, *named_columns(bank=f"struct({fields})")),
        BANK_KEY,
        "bank_count",
    )


def get_customer_names(
    parties: DataFrame, normalize: Callable[[str], str] = standard
) -> DataFrame:
    """Return the account, sub-account and ``name`` of each customer row, normalized for comparison."""
    return parties.filter(f"{normalize('cust_vend')} = 'C'").select(
        *named_columns(
            acctno=normalize("acctno"),
            subc=normalize("subc"),
            name=f"nullif({normalize('name')}, '')",
        )
    )


def build_customer_lookup(
    parties: DataFrame, normalize: Callable[[str], str] = standard
) -> DataFrame:
    """Return row and distinct name counts per account and sub-account, with the name as ``payee`` if it is unique."""
    aggregations = named_columns(
        customer_count="count(*)",
        name_count="count(DISTINCT name)",
        payee=single_distinct_value("name"),
    )
    return (
        get_customer_names(parties, normalize).groupBy(*CUSTOMER_KEY).agg(*aggregations)
    )
