import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from cashloom.discovery.changes import TimeWindow, changed_tables, export_changes
from cashloom.discovery.queries import export_changed_rows
from cashloom.errors import InvalidScopeError
from cashloom.history import clean
from cashloom.history import queries as history
from cashloom.reconcile.headers import LINE_SUMS
from cashloom.sources.ledger import Ledger
from cashloom.sources.local import local_table
from cashloom.sources.store import TableStore
from cashloom.specs import load_specifications
from tests.builders import (
    header,
    invoice,
    invoice_header,
    line,
    master_data,
    write_ledger,
)
from tests.comparing import assert_same_rows, rows, run_sql

WINDOW = TimeWindow(datetime(2026, 7, 22, 13, 15), datetime(2026, 7, 22, 13, 30))


@pytest.fixture(scope="module")
def history_dir(spark, tmp_path_factory):
    """Write a ledger where receipts 1-3 are clean and 4 uses an adjustment. Receipt 2's company has no counter."""
    data_dir = tmp_path_factory.mktemp("history")
    write_ledger(
        spark,
        data_dir,
        **master_data(),
        account_ar_ap=[invoice(1), invoice(2, companyno=5)],
        inv_hdr=[invoice_header(1), invoice_header(2)],
        check_hdr=[
            header(doc_no, check_date=datetime(2026, 1, doc_no))
            for doc_no in (1, 2, 3, 4)
        ],
        check_line=[
            line(1),
            line(2, 2),
            line(3, orig_currency_discrepancy=1),
            line(4, orig_amount="0.01"),
        ],
    )
    return str(data_dir)


def test_clean_history_is_written_newest_first_within_date_range(
    spark, history_dir, tmp_path
):
    history.extract_clean_history(
        spark, history_dir, str(tmp_path), count=5, first_day=date(2026, 1, 2)
    )
    payments = pq.read_table(
        tmp_path / "payments.parquet", columns=["input_row", "input_hdr_group_id"]
    )
    assert payments.to_pydict() == {
        "input_row": [1, 2],
        "input_hdr_group_id": ["HIST_HDR_3", "HIST_HDR_2"],
    }


@pytest.mark.parametrize(("count", "expected"), [(1, [3]), (2, [2, 3]), (3, [1, 2, 3])])
def test_selects_most_recent_clean_receipts(spark, history_dir, count, expected):
    receipts_df = clean.get_clean_receipts(
        Ledger.from_folder(spark, history_dir), count
    )
    assert [doc_no for (doc_no,) in rows(receipts_df, "doc_no")] == expected


def test_excluded_receipt_has_exclusion_reason(spark, history_dir):
    excluded_df = history.clean_history_exclusions(spark, history_dir)
    assert rows(excluded_df, "doc_no", "exclusions") == [(4, "ADJUSTMENTS_USED")]


def test_replay_reproduces_clean_receipts_and_reports_failures(spark, history_dir):
    replayed_df = history.replay_clean_history(spark, history_dir)
    assert rows(
        replayed_df,
        "doc_no",
        "outcome",
        "amount_diff",
        "substring_index(message, ':', 1)",
    ) == [
        (1, "REPRODUCED", 0, None),
        (2, "NOT_READY", 0, "MISSING_HDR_FIELDS"),
        (2, "NOT_READY", 0, "NO_UNIQUE_COUNTER"),
        (3, "REPRODUCED", 0, None),
    ]


def test_replay_reports_message_for_each_line(spark, tmp_path):
    header_totals = {column: 3 * header(1)[column] for column in LINE_SUMS}
    write_ledger(
        spark,
        tmp_path,
        **master_data(),
        account_ar_ap=[invoice(doc_no) for doc_no in (1, 2, 3)],
        inv_hdr=[invoice_header(doc_no, doc_total=None) for doc_no in (1, 2, 3)],
        check_hdr=[header(1, **header_totals)],
        check_line=[line(1, doc_no, line=doc_no) for doc_no in (1, 2, 3)],
    )
    line_results_df = history.replay_clean_history(spark, str(tmp_path)).filter(
        "line IS NOT NULL"
    )
    assert rows(line_results_df, "line", "message") == [
        (doc_no, f"MISSING_INV_DOC_TOTAL_{doc_no}") for doc_no in (1, 2, 3)
    ]


def test_discovery_accepts_any_schema_and_skips_system_tables(spark):
    timestamps = [WINDOW.start, WINDOW.end, datetime(2026, 7, 22, 13, 30, 0, 1), None]
    audited_df = local_table(
        spark, list(enumerate(timestamps)), "ID int, Added_Dte timestamp_ntz"
    )
    tables = {"Orders": audited_df, "SysLog": audited_df, "plain": spark.range(1)}
    assert rows(changed_tables(tables, WINDOW)) == [
        ("orders", "added_dte", 2, WINDOW.start, WINDOW.end)
    ]
    with pytest.raises(InvalidScopeError):
        TimeWindow(WINDOW.end, WINDOW.start)


def test_export_preserves_raw_values_and_overwrites_on_rerun(spark, tmp_path):
    audit_schema = (
        "added_dte timestamp_ntz, updated_dte timestamp_ntz, updated_usr string"
    )
    schema = f"id string, blank string, absent string, {audit_schema}"
    for record_id in ("first", " 007 "):
        changed_df = local_table(
            spark, [(record_id, "", None, WINDOW.start, WINDOW.end, "U1 ")], schema
        )
        exported_df = export_changes(
            {"t": changed_df}, WINDOW, TableStore(spark, str(tmp_path))
        )
    expected = [("added_dte", "007", ""), ("updated_dte", "007", "U1")]
    assert rows(exported_df, "audit_column", "record_id", "changed_by") == expected
    assert (
        json.loads(exported_df.first().row_json).items()
        >= {"id": " 007 ", "blank": "", "absent": None}.items()
    )
    partition_dirs = {path.name for path in tmp_path.glob("*/*/table_name=t/*")}
    assert partition_dirs == {"audit_column=added_dte", "audit_column=updated_dte"}


def test_export_row_counts_match_discovery(spark, messy_dir):
    counts_df = (
        export_changed_rows(spark, messy_dir)
        .groupBy("table_name", "audit_column")
        .count()
    )
    expected = run_sql(
        load_specifications()["discover_changed_tables"], messy_dir
    ).select([0, 1, 2])
    assert_same_rows(counts_df.toDF(*expected.column_names), expected)
