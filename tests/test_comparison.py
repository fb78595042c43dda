from datetime import datetime
from decimal import Decimal

import pytest

from cashloom.compare.cells import Tolerances, compare_ledger_cells
from cashloom.compare.summaries import summarize_rows
from tests.builders import header, table, write_ledger
from tests.comparing import rows

CASES = [
    ("AMOUNT", "95.05", None, "MATCH"),
    ("AMOUNT", "95.06", None, "MISMATCH"),
    ("AMOUNT", "9.5e1", None, "MISMATCH"),
    ("CURENCY_FACTOR", "8.000000009", None, "MATCH"),
    ("CURENCY_FACTOR", "8.00000002", None, "MISMATCH"),
    ("ADDED_DTE", "2026-03-08 01:59:00", None, "MATCH"),
    ("ADDED_DTE", "2026-03-08 01:58:59", None, "MISMATCH"),
    ("CHECK_NO", "42.0", None, "MATCH"),
    ("CURENCY_BASE", " rmb", None, "MATCH"),
    ("PAYEE", "Acme", None, "MATCH"),
    ("PAYEE", " Acme", None, "MISMATCH"),
    ("NOTE", None, "BLANK", "MATCH"),
    ("NOTE", None, "NULL", "MISMATCH"),
    ("NOTE", "", None, "EMPTY_STATE_UNKNOWN"),
    ("PAYEE", None, None, "MISMATCH"),
    ("TABLENAME", "dbo.CHECK_HDR", None, "OUTPUT_ONLY_COLUMN"),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    added_at = datetime(2026, 3, 8, 2, 1)
    stored_header = header(
        1,
        check_no="000042",
        curency_base="CNY",
        payee="Acme  ",
        note=" ",
        added_dte=added_at,
    )
    return write_ledger(
        spark,
        tmp_path_factory.mktemp("comparison"),
        check_hdr=[stored_header, header(2), header(2)],
    )


def planned(row_id: int, doc_no: int | None, cases: list[tuple]) -> dict:
    cells = [
        {"name": name, "value": value, "state": state}
        for name, value, state, _ in cases
    ]
    return {
        "plan_row_id": row_id,
        "sheet": "CHECK_HDR",
        "doc_no": doc_no,
        "cells": cells,
    }


def test_cell_comparison_applies_type_specific_tolerances(spark, ledger):
    cells_df = compare_ledger_cells(
        table(spark, "plan_rows", planned(1, 1, CASES)), ledger, Tolerances()
    )
    assert [status for _, status in rows(cells_df, "position", "status")] == [
        case[-1] for case in CASES
    ]


def test_tolerances_can_be_widened(spark, ledger):
    wide_tolerances = Tolerances(
        amount=Decimal(1), factor=Decimal("1e-7"), seconds=Decimal(121)
    )
    cells_df = compare_ledger_cells(
        table(spark, "plan_rows", planned(1, 1, [CASES[1], CASES[4], CASES[6]])),
        ledger,
        wide_tolerances,
    )
    differences = (-121, Decimal("2e-8"), Decimal("0.06"))
    assert rows(cells_df, "difference", "status") == [
        (difference, "MATCH") for difference in differences
    ]


def test_summary_aggregates_cell_statuses_per_row(spark, ledger):
    uncertain_cases = [CASES[0], CASES[13], CASES[15]]
    plan_rows = [
        planned(row_id, doc_no, uncertain_cases)
        for row_id, doc_no in enumerate((1, 2, None), 1)
    ] + [planned(4, 9, [])]
    summary_df = summarize_rows(
        compare_ledger_cells(
            table(spark, "plan_rows", *plan_rows), ledger, Tolerances()
        )
    )
    assert rows(
        summary_df,
        "plan_row_id",
        "stored_count",
        "mismatch_columns",
        "uncertain_columns",
        "row_status",
    ) == [
        (1, 1, "", "NOTE", "EMPTY_STATE_UNKNOWN"),
        (2, 2, "AMOUNT, NOTE", "", "MISMATCH"),
        (3, 0, "AMOUNT, NOTE", "", "MISMATCH"),
        (4, 0, "", "", "MATCH"),
    ]
