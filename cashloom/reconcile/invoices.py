"""Reconcile each invoice's two records, its balance row and its invoice header. Posting copies the header's totals."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import named_columns
from cashloom.functions.findings import match_count_error, concat_matching_names
from cashloom.functions.numbers import beyond, exact_subtract, usable
from cashloom.functions.text import filled_currency, invoice_number, standard
from cashloom.ledger.keys import IS_INVOICE_ROW
from cashloom.operators.joins import lookup_join, get_unique_row_by_key

FACTOR_MATCH_TOLERANCE = 1e-8

# Fields shared by both tables, in reporting order, normalized for comparison with missing values as null.
_COMPARED_FIELDS = {
    "user_doc": f"nullif({invoice_number('user_doc')}, '')",
    "doc_total": "doc_total",
    "c_doc_total": "c_doc_total",
    "curency_state": "curency_state",
    "curency_base": filled_currency("curency_base"),
    "curency_conv": filled_currency("curency_conv"),
    "curency_factor": usable("curency_factor"),
}
_TOTALS = ("doc_total", "c_doc_total")


def compare_invoice_tables(
    balances: DataFrame, invoice_headers: DataFrame
) -> DataFrame:
    """Compare each invoice row with its unique invoice header, returning mismatched fields and differences in totals."""
    fields_struct = f"struct({', '.join(f'{value} AS {name}' for name, value in _COMPARED_FIELDS.items())})"
    invoices = balances.filter(IS_INVOICE_ROW).select(
        "doc_no", *named_columns(acctno=standard("acctno"), own=fields_struct)
    )
    headers = get_unique_row_by_key(
        invoice_headers.select("doc_no", *named_columns(header=fields_struct)),
        ["doc_no"],
        "header_count",
    )

    differences = {
        name: exact_subtract(f"header.{name}", f"own.{name}") for name in _TOTALS
    }
    mismatch_conditions = {
        name: f"header.{name} <> own.{name}" for name in _COMPARED_FIELDS
    }
    mismatch_conditions |= {
        name: beyond(difference) for name, difference in differences.items()
    }
    mismatch_conditions["curency_factor"] = beyond(
        "header.curency_factor - own.curency_factor", FACTOR_MATCH_TOLERANCE
    )
    lookup_error = match_count_error(
        "header_count", "MISSING_INV_HDR", "INV_HDR_NOT_UNIQUE"
    )
    return lookup_join(invoices, headers, ["doc_no"], counts=["header_count"]).select(
        "doc_no",
        "acctno",
        *named_columns(
            differing_fields=concat_matching_names(
                {
                    name.upper(): condition
                    for name, condition in mismatch_conditions.items()
                }
            ),
            **{f"{name}_diff": difference for name, difference in differences.items()},
            status=f"coalesce({lookup_error}, if(differing_fields = '', 'MATCH', 'MISMATCH'))",
        ),
    )
