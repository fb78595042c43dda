"""Test that jobs prune unused invoice columns and handle edge cases the same way as the full plan."""

import re

import pytest
from cashloom.plans.lines import LINE_AMOUNTS, priced_payments, save_pricing_input
from cashloom.sources.ledger import Ledger
from tests.builders import (
    counters,
    with_upload_metadata,
    invoice,
    invoice_header,
    master_data,
    payment,
    write_ledger,
)
from tests.comparing import rows
from tests.plans import recorded_plans
from tests.sessions import configured

# Source columns that appear only in a plan's output rows.
DETAIL_COLUMNS = set(
    "note gl_code_disc depart doc_type doc_date paid_total c_paid_total curency_state curency_date".split()
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write a synthetic ledger covering null, blank and duplicate keys and every rejection reason."""
    data_dir = tmp_path_factory.mktemp("odd")
    tables = master_data()
    tables["counterstbl"] += counters(2, "EAST", 500, ["R2_LINE_NO"])
    missing_currency = {
        "curency_base": " ",
        "curency_conv": None,
        "curency_factor": None,
    }
    write_ledger(
        spark,
        data_dir,
        **tables,
        account_ar_ap=[
            *map(invoice, (1, 2, 2, 3, 4, 5)),
            invoice(6, companyno=2, division="EAST "),
            invoice(7, curency_conv="rmb", curency_factor=4.0),
            invoice(8, curency_factor=0.0),
            invoice(9, **missing_currency),
            invoice(10, user_doc=None, acctno=None),
        ],
        inv_hdr=[
            *map(invoice_header, (1, 2, 3, 3)),
            invoice_header(4, doc_total=None, c_doc_total=None),
            invoice_header(5, c_doc_total=None),
            invoice_header(7, **missing_currency),
            invoice_header(8, curency_factor=float("nan")),
            invoice_header(9, **missing_currency | {"curency_conv": "EUR"}),
        ],
        payments=with_upload_metadata(
            payment("mixed", 1),
            payment("east", 6),
            payment("east", 1),
            payment(" ", 1),
            payment("mixed ", 7, 380),
            payment("", 1),
            payment("rated", 9),
            *(payment("rejected", doc_no) for doc_no in (2, 3, 4, 5, 8, 10)),
            payment("rejected", 1, None),
            payment("unrated", 1, account_currency=None),
            payment(None, 1),
            payment("keyless", 1, acctno=None),
        ),
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_ledger(spark, data_dir)
    return str(data_dir)


def get_scanned_columns(query, spark, data_dir: str) -> list[set[str]]:
    """Run the query and return the columns read by each scan of payments, balances and invoice headers."""
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    ), recorded_plans() as plans:
        query(spark, data_dir).toArrow()
    schemas = re.findall(
        r"/(?:payments|account_ar_ap|inv_hdr)\.parquet.*ReadSchema: (\S+)",
        "\n".join(plans),
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_pruned_pricing_input_gives_same_results_as_full_input(spark, odd_dir):
    ledger = Ledger.from_folder(spark, odd_dir)
    result_columns = (
        "input_row",
        "reject_reason",
        "invoice_currency",
        "factor",
        "factor_source",
        *LINE_AMOUNTS,
    )
    priced_rows = rows(
        priced_payments(ledger, save_pricing_input(ledger)), *result_columns
    )
    assert priced_rows == rows(priced_payments(ledger), *result_columns)
    assert {input_row: reason for input_row, reason, *_ in priced_rows if reason} == {
        2: "MISSING_INV_HDR",
        8: "ARAP_NOT_UNIQUE",
        9: "INV_HDR_NOT_UNIQUE",
        10: "MISSING_INV_DOC_TOTAL",
        11: "MISSING_INV_C_DOC_TOTAL",
        12: "NO_LINE_CURENCY_FACTOR",
        13: "MISSING_ARAP",
        14: "MISSING_C_PAID_AMOUNT",
        15: "NO_PAYMENT_ACCOUNT_FACTOR",
    }
