"""Test audit, backtest and valuation queries on small ledgers with hand-computed expected results."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from cashloom.catalogue import all_queries
from cashloom.discovery.queries import build_column_inventory
from tests.builders import (
    DAY,
    counters,
    header,
    invoice,
    invoice_header,
    line,
    master_data,
    write_ledger,
)
from tests.comparing import rows
from tests.concurrency import prefetch_results


def timestamp_after(seconds: int) -> datetime:
    return DAY + timedelta(seconds=seconds)


def make_counter_snapshot(label: str, value: int) -> list[dict]:
    return [
        row | {"snapshot_label": label}
        for row in counters(1, None, value, ["CHECK_DOC_NO", "R2_LINE_NO"])
    ]


NUMBERING_TABLES = {
    "counterstbl": make_counter_snapshot("LIVE", 102)
    + make_counter_snapshot("BEFORE", 100)
    + make_counter_snapshot("AFTER", 104),
    "check_hdr": [
        *(
            header(doc_no, company="1", check_no=check_no)
            for doc_no, check_no in [(100, "7"), (101, "008"), (103, "8")]
        ),
        *[header(105, company="1", check_no="12")] * 2,
        header(102, company="1", division="", check_no="10"),
        header(104, company="2", check_no="n/a"),
    ],
    "check_line": [
        line(100, line=102, companyno=1),
        line(100, line=103, companyno=1, doc_category="R1"),
    ],
}

# Query name -> (input tables, columns to select, expected rows).
CASES = {
    "counters_behind_ledger": (
        NUMBERING_TABLES,
        "role highest_used numbers_ahead status",
        [("CHECK_DOC_NO", 105, 2, "BEHIND"), ("R2_LINE_NO", 102, 0, "OK")],
    ),
    "audit_snapshot_numbers": (
        NUMBERING_TABLES,
        "role issued found missing",
        [("CHECK_DOC_NO", 4, 2, 2), ("R2_LINE_NO", 4, 1, 3)],
    ),
    "check_number_gaps": (
        NUMBERING_TABLES,
        "*",
        [("1", "<NULL>", "GAP", 9, 11, 3), ("1", "<NULL>", "REUSED", 8, 8, 2)],
    ),
    "ledger_link_integrity": (
        master_data()
        | {
            "check_hdr": [
                header(1, acctno="ACME", subc="S1"),
                header(2),
                header(2),
                header(3, bank_id="B9"),
            ],
            "check_line": [
                line(1),
                line(1, 2),
                line(1, 9),
                line(2),
                line(4, pay_doc_category="MS"),
            ],
            "account_ar_ap": [invoice(1), invoice(1, line=1), invoice(2), invoice(2)],
            "inv_hdr": [invoice_header(2)],
        },
        "*",
        [
            ("HEADER_BANK", 1, 3, 0, 1),
            ("HEADER_CUSTOMER", 3, 1, 0, 1),
            ("HEADER_LINE", 1, 2, 1, 3),
            ("INVOICE_INV_HDR", 1, 2, 0, 1),
            ("LINE_BALANCE", 1, 2, 1, 2),
            ("LINE_HEADER", 1, 3, 1, 2),
        ],
    ),
    "infer_table_write_order": (
        {
            "check_hdr": [
                *(header(doc_no, added_dte=DAY) for doc_no in (1, 2, 3)),
                header(4),
            ],
            "check_line": [
                line(n, n, added_dte=timestamp_after(delay))
                for n, delay in [(1, 120), (1, 500), (2, 0), (3, -121)]
            ],
            "account_ar_ap": [
                invoice(1, updated_dte=timestamp_after(400)),
                invoice(2, updated_dte=timestamp_after(121)),
                invoice(3),
            ],
        },
        "*",
        [("HEADER_LINE", 1, 1, 1, 2), ("LINE_BALANCE", 1, 0, 1, 1)],
    ),
    "explain_review_invoices": (
        {
            "account_ar_ap": [
                invoice(1, doc_status=9),
                *(invoice(doc_no, paid_total=95) for doc_no in (2, 3, 4)),
                invoice(5, paid_total=100),
                invoice(6, paid_total=90, updated_dte=timestamp_after(121)),
                invoice(7, paid_total=90, updated_dte=timestamp_after(120)),
                invoice(8, paid_total="95.05"),
            ],
            "check_line": [
                *(line(1, doc_no, added_dte=DAY) for doc_no in range(1, 9)),
                line(2, 2, doc_status=9),
                line(2, 3, netamount=-10),
                line(2, 4, doc_category="R1"),
            ],
        },
        "doc_no paid_diff cause",
        [
            (1, -95, "VOID_INVOICE"),
            (2, -95, "VOID_LINES"),
            (3, 10, "NEGATIVE_LINES"),
            (4, -95, "OTHER_CATEGORIES"),
            (5, 5, "DISCOUNT_INCLUDED"),
            (6, -5, "LATER_CORRECTION"),
            (7, -5, "UNEXPLAINED"),
        ],
    ),
    "recompute_posted_lines": (
        {
            "account_ar_ap": [invoice(1)],
            "inv_hdr": [invoice_header(1)],
            "check_line": [
                line(1),
                line(2, netamount=96),
                line(3, amount=99),
                line(4, 7, pay_user_doc="1.0"),
                line(5, 2),
            ],
        },
        "doc_no expected_amount expected_netamount status",
        [
            (1, 100, 95, "MATCH"),
            (2, 100, 95, "NETAMOUNT_DIFFERS"),
            (3, 100, 95, "AMOUNT_DIFFERS"),
            (4, 100, 95, "OTHER_INVOICE"),
            (5, None, None, "NOT_TESTED"),
        ],
    ),
    "mapping_rule_match_rates": (
        {
            "account_ar_ap": [invoice(1), invoice(2, c_doc_total=900)],
            "inv_hdr": [invoice_header(1), invoice_header(2), invoice_header(2)],
            "check_hdr": [header(1), header(2, curency_factor=7.0)],
            "check_line": [
                line(1, pay_doc_date=datetime(2026, 8, 5)),
                line(2, 2, pay_doc_date=DAY),
            ],
        },
        "*",
        [
            ("BALANCE_TOTAL", 2, 1, 0.5),
            ("DISCOUNT", 2, 2, 1),
            ("HEADER_FACTOR", 2, 1, 0.5),
            ("INVOICE_TOTAL", 1, 1, 1),
            ("PAID_TOTAL", 0, 0, None),
            ("PAY_DOC_DATE", 2, 1, 0.5),
        ],
    ),
    "header_rule_match_rates": (
        master_data()
        | {
            "inv_hdr": [
                invoice_header(1, curency_state=0),
                invoice_header(2, curency_state=1, curency_factor=7.0),
            ],
            "check_hdr": [
                header(
                    1,
                    acctno="ACME",
                    subc="S1",
                    payee="Acme Ltd ",
                    account_no="000-1",
                    curency_state=1,
                ),
                header(
                    2,
                    acctno="ACME",
                    subc="S1",
                    payee="Other",
                    payment_date=timestamp_after(60),
                    curency_factor=7.0,
                ),
            ],
            "check_line": [line(1, 1), line(1, 2), line(2, 2)],
        },
        "rule_name tested matched",
        [
            ("ACCOUNT_NO", 1, 1),
            ("COMMON_FACTOR", 1, 1),
            ("EFFECTIVE_FACTOR", 2, 1),
            ("GL_CODE", 0, 0),
            ("GREATEST_STATE", 1, 1),
            ("LEAST_STATE", 1, 0),
            ("PAYEE", 2, 1),
            ("PAYMENT_DATE", 1, 1),
        ],
    ),
    "revalue_open_invoices": (
        master_data()
        | {
            "account_ar_ap": [
                invoice(
                    1,
                    curency_conv="EUR",
                    curency_factor=4.0,
                    c_paid_total=340,
                    c_discount_amt=60,
                ),
                invoice(
                    2,
                    curency_conv="eur ",
                    curency_factor=1.0,
                    c_doc_total=840,
                    c_void_total=40,
                ),
                invoice(3),
                invoice(4, c_paid_total="799.95"),
                invoice(5, curency_conv="USD"),
            ]
        },
        "*",
        [(1, "USD", "EUR", 2, 1200, 900, 600), (1, "USD", "HKD", 1, 800, 100, None)],
    ),
    "reconcile_invoice_tables": (
        {
            "account_ar_ap": [
                invoice(1, curency_conv="rmb"),
                invoice(2, curency_state=1),
                invoice(3),
                invoice(4),
            ],
            "inv_hdr": [
                invoice_header(
                    1,
                    user_doc="1.0",
                    doc_total="100.05",
                    curency_conv="CNY",
                    curency_factor=0.0,
                ),
                invoice_header(
                    2,
                    user_doc="X",
                    c_doc_total=790,
                    curency_state=0,
                    curency_base=" ",
                    curency_factor=8.1,
                ),
                *[invoice_header(3)] * 2,
            ],
        },
        "doc_no differing_fields c_doc_total_diff status",
        [
            (1, "", 0, "MATCH"),
            (2, "USER_DOC,C_DOC_TOTAL,CURENCY_STATE,CURENCY_FACTOR", -10, "MISMATCH"),
            (3, "", None, "INV_HDR_NOT_UNIQUE"),
            (4, "", None, "MISSING_INV_HDR"),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("audits")

    def run_query(name: str) -> list[tuple]:
        tables, columns, _ = CASES[name]
        write_ledger(spark, root / name, **tables)
        return rows(all_queries()[name](spark, str(root / name)), *columns.split())

    yield from prefetch_results(request, run_query)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    assert outcomes[name].result() == CASES[name][2]


def test_column_inventory_is_written_in_sorted_order(spark, small_dir, tmp_path):
    build_column_inventory(spark, small_dir, str(tmp_path))
    inventory = pq.read_table(
        tmp_path / "column_inventory",
        columns=["schema_name", "object_name", "column_position"],
    )
    assert inventory.num_rows > 0
    assert inventory == inventory.sort_by(
        [(name, "ascending") for name in inventory.column_names],
        null_placement="at_start",
    )
