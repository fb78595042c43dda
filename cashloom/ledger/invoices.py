"""Look up invoices by invoice number and resolve their currency factors.

Invoice data is attached to each row as two structs of unmodified values: ``invoice`` from the balance table and
``inv_hdr`` from the invoice headers. The fields of each struct are null unless exactly one stored row matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, named_columns, quoted
from cashloom.functions.findings import match_count_error
from cashloom.functions.numbers import zero_if_null, usable
from cashloom.functions.records import as_struct
from cashloom.functions.text import filled_currency, invoice_number, is_filled, standard
from cashloom.ledger.keys import INVOICE_KEY, IS_INVOICE_ROW
from cashloom.ledger.rates import with_rate
from cashloom.operators.joins import semi_join, lookup_join, get_unique_row_by_key
from cashloom.sources.ledger import Ledger

FACTOR_COLUMNS = ("curency_base", "curency_conv", "curency_factor")
CURRENCY_COLUMNS = ("curency_state", *FACTOR_COLUMNS, "curency_date")
MATCH_ERRORS = (
    "MISSING_ARAP",
    "ARAP_NOT_UNIQUE",
    "MISSING_INV_HDR",
    "INV_HDR_NOT_UNIQUE",
)

_TOTAL_ERROR_EXPR = """CASE WHEN doc_total IS NULL THEN 'MISSING_INV_DOC_TOTAL'
                         WHEN c_doc_total IS NULL THEN 'MISSING_INV_C_DOC_TOTAL' END"""
_FACTOR_DATE_EXPR = """
    CASE factor_source WHEN 'SAME_CURRENCY_PAIR' THEN coalesce(inv_hdr.curency_date, invoice.curency_date)
                       WHEN 'INV_HDR' THEN inv_hdr.curency_date
                       WHEN 'ARAP' THEN invoice.curency_date
                       ELSE fallback_date END"""


def _with_unique_match(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    struct_name: str,
    count_name: str,
    selective: bool,
) -> DataFrame:
    """Add each row's match count in ``lookup`` (null if none) and, for unique matches, the other lookup columns.

    Spark shuffles an entire struct even if only some fields are used. The struct is therefore
    flattened before the join, so that column pruning can skip reading unused fields.
    """
    fields = {
        f"_{struct_name}_{index}": quoted(name)
        for index, name in enumerate(lookup.schema[struct_name].dataType.names)
    }
    lookup = derive_columns(
        lookup, **{column: f"{struct_name}.{field}" for column, field in fields.items()}
    ).drop(struct_name)
    if selective:
        lookup = semi_join(lookup, df, join_keys)
    joined = lookup_join(
        df, get_unique_row_by_key(lookup, join_keys, count_name), join_keys
    )
    field_exprs = ", ".join(f"{column} AS {field}" for column, field in fields.items())
    return derive_columns(joined, **{struct_name: f"struct({field_exprs})"}).drop(
        *fields
    )


def with_invoice(
    df: DataFrame,
    balances: DataFrame,
    columns: Sequence[str] = (),
    *,
    selective: bool = True,
) -> DataFrame:
    """Add ``match_count``, ``pay_doc_no`` and the ``invoice`` struct by joining on ``invoice_number`` and ``acctno``.

    Only the given ``columns`` of the balance table are read. ``selective`` prefilters that table with a
    semi join, which is faster unless ``df`` references most of the invoices.
    """
    invoices = balances.filter(f"{IS_INVOICE_ROW} AND {is_filled('user_doc')}").select(
        *named_columns(
            invoice_number=invoice_number("user_doc"),
            acctno=standard("acctno"),
            invoice=as_struct(["doc_no", *columns]),
        )
    )
    joined = _with_unique_match(
        df, invoices, INVOICE_KEY, "invoice", "match_count", selective
    )
    return derive_columns(
        joined, match_count="coalesce(match_count, 0)", pay_doc_no="invoice.doc_no"
    )


def with_invoice_header(
    df: DataFrame, invoice_headers: DataFrame, *, selective: bool = True
) -> DataFrame:
    """Add ``inv_hdr_count`` and ``inv_hdr`` to the result of ``with_invoice``.

    ``match_problem`` is the first of ``MATCH_ERRORS`` that applies, or null if both lookups have a unique match.
    ``total_problem`` identifies a missing header total, so that checking the totals does not shuffle the amounts.
    ``selective`` prefilters the headers to the invoices in ``df``, which should then be a saved table.
    """
    headers = invoice_headers.select(
        *named_columns(
            pay_doc_no="doc_no",
            inv_hdr=as_struct(["doc_total", "c_doc_total", *CURRENCY_COLUMNS]),
        ),
        *named_columns(total_problem=_TOTAL_ERROR_EXPR),
    )
    joined = _with_unique_match(
        df, headers, ["pay_doc_no"], "inv_hdr", "inv_hdr_count", selective
    )
    header_count = zero_if_null("inv_hdr_count")
    invoice_error = match_count_error("match_count", "MISSING_ARAP", "ARAP_NOT_UNIQUE")
    header_error = match_count_error(
        header_count, "MISSING_INV_HDR", "INV_HDR_NOT_UNIQUE"
    )
    return derive_columns(
        joined,
        inv_hdr_count=header_count,
        match_problem=f"coalesce({invoice_error}, {header_error})",
    )


def get_stored_invoices(ledger: Ledger, df: DataFrame) -> DataFrame:
    """Return the full balance row, as the ``stored`` struct, for each invoice that ``df`` references by ``pay_doc_no``.

    Columns missing from the balance table are joined from the optional ``balance_extras`` table.
    """
    documents = df.select(*named_columns(doc_no="pay_doc_no"))
    invoices = semi_join(
        ledger.stored("account_ar_ap").filter(IS_INVOICE_ROW), documents, ["doc_no"]
    )
    if ledger.has("balance_extras"):
        extras = ledger["balance_extras"].drop(
            *(name for name in invoices.columns if name != "doc_no")
        )
        invoices = lookup_join(
            invoices, semi_join(extras, documents, ["doc_no"]), ["doc_no"]
        )
    key_columns = named_columns(
        pay_doc_no="doc_no",
        invoice_number=invoice_number("user_doc"),
        acctno=standard("acctno"),
    )
    return invoices.select(
        *key_columns, *named_columns(stored=as_struct(invoices.columns))
    )


def with_stated_factor(df: DataFrame) -> DataFrame:
    """Add the currencies and usable factor recorded on each invoice, from the ``FACTOR_COLUMNS`` of both structs.

    The invoice header takes precedence over the balance row.
    """

    def resolve_column(column: str) -> str:
        return (
            f"if({is_filled(f'inv_hdr.{column}')}, inv_hdr.{column}, invoice.{column})"
        )

    header_factor = usable("inv_hdr.curency_factor")
    balance_factor = usable("invoice.curency_factor")
    return derive_columns(
        df,
        stated_base=resolve_column("curency_base"),
        stated_conv=resolve_column("curency_conv"),
        stated_factor=f"coalesce({header_factor}, {balance_factor})",
        stated_source=f"""CASE WHEN {header_factor} IS NOT NULL THEN 'INV_HDR'
                               WHEN {balance_factor} IS NOT NULL THEN 'ARAP' END""",
    )


def with_invoice_factor(
    df: DataFrame, rates: DataFrame, *, dated: bool = True
) -> DataFrame:
    """Add each invoice's currencies and factor, with the factor's source and, if ``dated``, its date.

    ``df`` is the output of ``with_stated_factor``. A missing factor falls back to the current rate, and a missing
    base currency to the row's ``home_currency``. The date requires ``curency_date`` in both structs.
    """
    with_currencies = derive_columns(
        df,
        base_currency=f"coalesce({filled_currency('stated_base')}, home_currency)",
        invoice_currency=f"coalesce({filled_currency('stated_conv')}, base_currency)",
    )
    with_factor = derive_columns(
        with_rate(
            with_currencies, rates, "base_currency", "invoice_currency", "fallback"
        ),
        factor="if(fallback_status = 'SAME', 1D, coalesce(stated_factor, fallback))",
        factor_source="""if(fallback_status = 'SAME', 'SAME_CURRENCY_PAIR',
                            coalesce(stated_source, concat('TBLCONV_FALLBACK:', fallback_status)))""",
    )
    if dated:
        with_factor = derive_columns(with_factor, factor_date=_FACTOR_DATE_EXPR)
    return with_factor.drop(
        "stated_base",
        "stated_conv",
        "stated_factor",
        "stated_source",
        "fallback",
        "fallback_date",
        "fallback_status",
    )
