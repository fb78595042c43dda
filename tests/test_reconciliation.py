from datetime import date, datetime

import pytest

from cashloom.errors import InvalidScopeError
from cashloom.reconcile import queries, scopes
from cashloom.reconcile.balances import diagnose_balances
from cashloom.reconcile.headers import check_headers
from cashloom.reconcile.incremental import revalidate
from cashloom.reconcile.lines import check_lines
from cashloom.reconcile.scopes import RecentReceiptFilter
from cashloom.sources.ledger import Ledger
from cashloom.sources.store import TableStore
from tests.builders import (
    add_file,
    arrow_table,
    header,
    invoice,
    line,
    table,
    write_ledger,
)
from tests.comparing import rows


def test_header_validation_statuses_and_messages(spark):
    headers_df = table(
        spark,
        "check_hdr",
        header(1, applied="100.05"),
        header(2, applied="100.050000000001"),
        header(3),
        header(4, discount=6),
        header(5),
        header(6, amount=None, curency_factor=float("nan")),
    )
    lines_df = table(
        spark,
        "check_line",
        line(1),
        line(2),
        line(3, amount=101),
        line(4, pay_doc_category=" "),
        line(6),
    )
    discount_warning = "HISTORICAL_HEADER_DIFFERENCE:DISCOUNT_EQ_SUM_LINE_DISCOUNT"
    assert rows(
        check_headers(headers_df, lines_df), "doc_no", "status", "errors", "warnings"
    ) == [
        (1, "MATCH", "", ""),
        (2, "MISMATCH", "HDR_AMOUNT_MISMATCH:APPLIED_EQ_SUM_LINE_AMOUNT", ""),
        (
            3,
            "MATCH_WITHIN_FACTOR_PRECISION",
            "",
            "HEADER_BASE_AMOUNT_FACTOR_PRECISION:APPLIED_EQ_SUM_LINE_AMOUNT",
        ),
        (
            4,
            "OUT_OF_SCOPE",
            "",
            f"OUT_OF_SCOPE_NON_IV_LINES:<BLANK> | {discount_warning}",
        ),
        (5, "MATCH", "NO_CHECK_LINE", ""),
        (6, "MATCH", "", ""),
    ]


def test_line_errors_are_ordered_and_adjustments_only_warn(spark):
    lines = [
        line(1, pay_user_doc="1.0", orig_amount=-1),
        line(2, 2, discount=0),
        line(1, line=2, amount=0, discount=None),
    ]
    balances_df = table(
        spark, "account_ar_ap", invoice(1), invoice(1, line=1), invoice(2), invoice(2)
    )
    result_df = check_lines(
        table(spark, "check_line", *lines),
        table(spark, "check_hdr", header(1)),
        balances_df,
    )
    assert rows(result_df, "doc_no", "line", "errors", "warnings") == [
        (1, 1, "", "HISTORICAL_NONZERO_FIELDS:ORIG_AMOUNT"),
        (1, 2, "", ""),
        (
            2,
            1,
            "MISSING_CHECK_HDR | ARAP_NOT_UNIQUE | LINE_AMOUNT_MISMATCH:DISCOUNT_EQ_AMOUNT_MINUS_NETAMOUNT",
            "",
        ),
    ]


def test_converted_tolerance_scales_with_exchange_rate(spark):
    paid_totals = [
        ("95.05", "759.95"),
        ("95.02", "760.16"),
        (95, "760.41"),
        ("95.06", 760),
        (None, 760),
        (0, 0),
    ]
    balances = [
        invoice(doc_no, paid_total=base, c_paid_total=converted)
        for doc_no, (base, converted) in enumerate(paid_totals)
    ]
    lines_df = table(spark, "check_line", *(line(9, doc_no) for doc_no in range(5)))
    results = rows(
        diagnose_balances(table(spark, "account_ar_ap", *balances), lines_df),
        "doc_no",
        "status",
    )
    assert [status for _, status in results] == [
        "MATCH",
        "MATCH_WITHIN_ROUNDING",
        *["REVIEW"] * 3,
        "NOT_TESTED",
    ]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return write_ledger(
        spark,
        tmp_path_factory.mktemp("scopes"),
        check_hdr=[
            header(1, check_date=datetime(2026, 6, 30, 23, 59)),
            header(2, account_currency="rmb", curency_conv="CNY "),
            header(3, check_date=None),
            header(4),
        ],
        check_line=[
            line(1),
            line(2, 2),
            line(3, 3),
            line(4, pay_doc_category="AD"),
            line(9, 2, doc_category="R1"),
        ],
        account_ar_ap=[invoice(1), invoice(2, paid_total=190, c_paid_total=1520)],
    )


@pytest.mark.parametrize(
    ("recent", "expected"),
    [
        (RecentReceiptFilter(), [1, 2, 3]),
        (RecentReceiptFilter(count=2), [1, 2]),
        (RecentReceiptFilter(last_day=date(2026, 6, 30)), [1]),
        (RecentReceiptFilter(currency_mode="same"), [2]),
        (RecentReceiptFilter(currency_mode="cross"), [1, 3]),
    ],
)
def test_recent_receipts_are_filtered_by_date_and_currency_mode(
    ledger, recent, expected
):
    assert [
        doc_no for (doc_no,) in rows(scopes.recent_scope(ledger, recent), "doc_no")
    ] == expected


def test_listed_receipt_is_reconciled_against_all_payment_categories(
    spark, ledger, tmp_path
):
    selection = scopes.select_receipts(ledger, scopes.listed_scope(spark, "77, 2,,2"))
    reports = scopes.reconcile_selection(selection, str(tmp_path))
    assert [row.doc_no for row in reports["scope"].collect()] == [2, 77]
    assert rows(reports["balances"], "doc_no", "payment_line_count", "status") == [
        (2, 2, "MATCH")
    ]
    assert rows(reports["overview"], "gating", "total", "match") == [
        ("NO", 1, 1),
        ("YES", 1, 1),
        ("YES", 1, 1),
    ]


def test_rejects_invalid_scopes(spark, ledger):
    with pytest.raises(InvalidScopeError, match="at least 1"):
        RecentReceiptFilter(count=0)
    with pytest.raises(InvalidScopeError, match="currency mode"):
        RecentReceiptFilter(currency_mode="other")
    with pytest.raises(InvalidScopeError, match="1.5, x"):
        scopes.listed_scope(spark, "1,1.5,x")
    with pytest.raises(InvalidScopeError, match="no receipt"):
        scopes.select_receipts(
            ledger,
            scopes.recent_scope(
                ledger, RecentReceiptFilter(first_day=date(2030, 1, 1))
            ),
        )


def test_revalidation_upserts_only_changed_receipts_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    def run():
        return rows(
            queries.revalidate_changed_receipts(
                spark, str(tmp_path), f"{tmp_path}/store"
            ),
            "doc_no",
            "status",
        )

    def fail_commit(*_, **__):
        raise ConnectionError("stopped before the commit")

    old, new, newer = (datetime(2026, 8, day) for day in (1, 2, 3))
    headers = [
        header(1, added_dte=new),
        header(2, updated_dte=new),
        header(3, added_dte=old),
    ]
    write_ledger(
        spark, tmp_path, check_hdr=headers, check_line=[line(1), line(2), line(3)]
    )
    assert run() == [(1, "MATCH"), (2, "MATCH")]

    add_file(
        tmp_path, "check_line", arrow_table("check_line", [line(2, added_dte=newer)])
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableStore, "commit", fail_commit)
        run()
    assert run() == run() == [(1, "MATCH"), (2, "MISMATCH")]
    assert TableStore(spark, f"{tmp_path}/store").notes == {
        "last_run": "2026-08-03 00:00:00"
    }


def test_future_dated_and_late_arriving_rows_do_not_cause_missed_changes(
    spark, tmp_path
):
    def append_and_revalidate(*headers: dict) -> list[tuple]:
        add_file(tmp_path, "check_hdr", arrow_table("check_hdr", list(headers)))
        ledger = Ledger.from_folder(spark, str(tmp_path))
        store = TableStore(spark, f"{tmp_path}/store")
        return rows(
            revalidate(
                ledger, store, datetime(2026, 8, 1), run_time=datetime(2026, 8, 10)
            ),
            "doc_no",
        )

    write_ledger(
        spark, tmp_path, check_hdr=[header(9, added_dte=datetime(2026, 7, 30))]
    )
    future = datetime(2099, 1, 1)
    on_time = datetime(2026, 8, 3)
    late = datetime(2026, 7, 24)
    assert append_and_revalidate(
        header(1, added_dte=future), header(2, added_dte=on_time)
    ) == [(1,), (2,)]
    assert append_and_revalidate(
        header(3, added_dte=on_time), header(4, added_dte=late)
    ) == [(3,), (4,)]
    assert TableStore(spark, f"{tmp_path}/store").notes == {
        "last_run": "2026-08-03 00:00:00"
    }
