"""Ingestion tests using synthetic upload files, some of which are deliberately malformed."""

from datetime import datetime
from decimal import Decimal

from cashloom.intake.queries import ingest_upload_files
from cashloom.sources.store import TableStore
from cashloom.streaming.queries import watch_drop_folder
from tests.builders import DAY, add_file, arrow_table, invoice, write_ledger
from tests.comparing import rows

HEADER_LINE = " acctno |Receipt_Key|BANK_ID|ACCOUNT_CURRENCY|C_PAID_TOTAL|CHECK_DATE|PAY_USER_DOC|GL_CODE_DISC|ACCTNO"
VALID_LINE = "ACME|g1|B1|rmb| 1.5 |2026-08-03|1.0||ignored"


def make_upload(file_id: int, *lines: str) -> dict:
    content = "".join(f"{line}\r\n" for line in lines).replace("|", "\t")
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.txt",
        "arrived_at": DAY,
        "content": content,
    }


UPLOADS = [
    make_upload(1, HEADER_LINE, VALID_LINE, "", "ACME|short", "ACME| ||| | |1"),
    make_upload(2, HEADER_LINE, VALID_LINE, "|g1|B1|USD|1,5|tomorrow|1"),
    make_upload(
        3,
        "BANK_ID|ACCTNO|PAY_USER_DOC|GL_CODE_DISC|RECEIPT_KEY|ACCOUNT_CURRENCY",
        "a|b|c|d|e|f",
    ),
    make_upload(4, HEADER_LINE, VALID_LINE, VALID_LINE.replace("1.0", "2")),
]


def test_ingest_parses_valid_files_quarantines_invalid_files_and_is_idempotent(
    spark, tmp_path
):
    write_ledger(spark, tmp_path, upload_files=UPLOADS[:3])
    assert rows(ingest_upload_files(spark, str(tmp_path), f"{tmp_path}/store")) == [
        (
            1,
            2,
            "g1",
            "B1",
            "CNY",
            Decimal("1.5"),
            datetime(2026, 8, 3),
            "00000001",
            "ACME",
            None,
            None,
        ),
        (1, 5, "", None, None, None, None, "00000001", "ACME", None, None),
    ]

    add_file(tmp_path, "upload_files", arrow_table("upload_files", UPLOADS[3:]))
    lines_df = ingest_upload_files(spark, str(tmp_path), f"{tmp_path}/store")
    assert rows(lines_df, "file_id", "line_no") == [(1, 2), (1, 5), (4, 2), (4, 3)]
    store = TableStore(spark, f"{tmp_path}/store")
    assert rows(store.read("files"), "file_id", "dropped_count") == [
        (1, 2),
        (2, 1),
        (3, 0),
        (4, 0),
    ]
    rejected = rows(
        store.read("rejected_files"), "file_id", "reason", "missing_columns"
    )
    assert rejected == [
        (2, "TYPE_MISMATCH", ""),
        (3, "MISSING_COLUMNS", "CHECK_DATE,C_PAID_AMOUNT"),
    ]
    assert rows(store.read("bad_cells")) == [
        (2, 3, "CHECK_DATE", "tomorrow"),
        (2, 3, "C_PAID_AMOUNT", "1,5"),
    ]


def test_watcher_routes_files_and_discards_payments_from_failed_files(spark, tmp_path):
    write_ledger(spark, tmp_path, upload_files=UPLOADS, account_ar_ap=[invoice(1)])
    watch_drop_folder(spark, str(tmp_path), f"{tmp_path}/store")
    store = TableStore(spark, f"{tmp_path}/store")
    assert rows(store.read("processed"), "content") == [(UPLOADS[0]["content"],)]
    assert rows(store.read("error"), "file_id") == [(2,), (3,), (4,)]
    assert rows(store.read("payments"), "file_id") == [(1,), (1,)]
    assert [notice for (notice,) in rows(store.read("notices"), "notice")] == [
        "1.txt processed: 2 payments, 2 lines dropped",
        "2.txt failed: TYPE_MISMATCH at line 3",
        "3.txt failed: MISSING_COLUMNS CHECK_DATE,C_PAID_AMOUNT",
        "4.txt failed: REFERENCE_NOT_FOUND at line 3",
    ]
