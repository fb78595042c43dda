from datetime import datetime

import pytest
from cashloom.posting.resume import resume_posting
from cashloom.posting.working_copy import open_working_copy
from tests import builders as make
from tests.comparing import rows

EXPECTED_COUNTS = [
    ("account_ar_ap", 4, 0, 2, 4),
    ("check_hdr", 1, 2, 0, 3),
    ("check_line", 1, 3, 0, 4),
    ("counterstbl", 11, 0, 6, 11),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("posting")


@pytest.fixture(scope="module")
def ledger(spark, folder):
    tables = make.master_data()
    tables["counterstbl"] += make.counters(
        1, None, 100, ["R2_LINE_NO"]
    ) + make.counters(2, None, 7)
    return make.write_ledger(
        spark,
        folder,
        **tables,
        account_ar_ap=[
            make.invoice(1, paid_total=95, c_paid_total=760, term_code=" N30 "),
            make.invoice(2),
            make.invoice(2, line=1),
            make.invoice(3, subc="S9"),
        ],
        inv_hdr=[make.invoice_header(doc_no) for doc_no in (1, 2, 3)],
        check_hdr=[make.header(50)],
        check_line=[make.line(50)],
        payments=make.with_upload_metadata(
            make.payment("a", 1, 40),
            make.payment("a", 2, 80),
            make.payment("not ready", 3),
            make.payment("b", 2, 160),
            make.payment("unknown", 99),
        ),
    )


def test_resume_inserts_missing_rows_idempotently(spark, ledger, tmp_path):
    def make_plan_row(
        row_id: int, sheet: str, doc_no: int | None, line: int | None = None, **cells
    ) -> dict:
        cell_records = [
            {"name": name, "value": value, "state": state}
            for name, (value, state) in cells.items()
        ]
        return {
            "plan_row_id": row_id,
            "sheet": sheet,
            "doc_no": doc_no,
            "line": line,
            "cells": cell_records,
        }

    edge_case_cells = {
        "NOTE": (None, "BLANK"),
        "PAYEE": (" ", None),
        "CHECK_NO": ("007", None),
        "AMOUNT": ("n/a", None),
    }
    plan_df = make.table(
        spark,
        "plan_rows",
        make_plan_row(1, "CHECK_HDR", 50),
        make_plan_row(2, "CHECK_HDR", 60, **edge_case_cells),
        make_plan_row(3, "CHECK_HDR", 60, 9),
        make_plan_row(
            4,
            "CHECK_LINE",
            60,
            1,
            PAY_APPLY=("2026-08-03", None),
            DIVISION=("x", "NULL"),
        ),
        make_plan_row(5, "CHECK_LINE", 60),
    )
    for expected_actions in (
        ["INSERTED", "DUPLICATE", "INSERTED"],
        ["ALREADY_STORED"] * 3,
    ):
        working_copy = open_working_copy(ledger, str(tmp_path))
        results = rows(resume_posting(plan_df, working_copy), "plan_row_id", "action")
        assert [action for _, action in results] == [
            "ALREADY_STORED",
            *expected_actions,
            "REJECTED",
        ]
        headers = rows(
            working_copy.read("check_hdr"),
            "doc_no",
            "note",
            "payee",
            "check_no",
            "amount",
        )
        assert headers[1:] == [(60, "", None, "007", None)]
        lines = rows(
            working_copy.read("check_line"),
            "doc_no",
            "pay_apply",
            "division",
            "orig_amount",
        )
        assert lines[1:] == [(60, datetime(2026, 8, 3), None, 0)]
        assert rows(working_copy.read("unreadable_cells")) == [(2, "AMOUNT", "n/a")]
        assert rows(working_copy.read("rejected_plan_rows"), "plan_row_id") == [(5,)]
