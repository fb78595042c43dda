"""Verify that streaming jobs given incremental input and restarted produce the same result as a single full read."""

import os
import shutil
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cashloom.errors import MissingColumnsError
from cashloom.sources.store import TableStore
from cashloom.streaming import queries, runner, uploads
from tests.builders import (
    add_file,
    arrow_table,
    header,
    with_upload_metadata,
    invoice,
    line,
    payment,
    write_ledger,
)
from tests.comparing import rows
from tests.concurrency import prefetch_results

STREAMED_TABLES = {
    "stream_line_checks": ["check_line"],
    "stream_paid_totals": ["check_line"],
    "stream_current_rates": ["tblconv"],
    "stream_receipt_balancing": ["check_hdr", "check_line"],
    "stream_change_activity": ["check_hdr", "check_line", "account_ar_ap"],
    "stream_receipt_assembly": ["payments"],
    "stream_redelivered_uploads": ["upload_files"],
    "watch_drop_folder": ["upload_files"],
}


@pytest.fixture(scope="module")
def after_restart(request, spark, messy_dir, tmp_path_factory):
    """Provide each job's result after running on half its input, then restarting with the rest backdated by a year."""
    root = tmp_path_factory.mktemp("restarts")

    def run_with_restart(job_name: str):
        late_files = [
            Path(f"{table}.parquet", "part-1.parquet")
            for table in STREAMED_TABLES[job_name]
        ]

        def ignore_late_files(directory: str, files: list[str]) -> list[str]:
            return [
                file
                for file in files
                if Path(directory, file).relative_to(messy_dir) in late_files
            ]

        data_dir = root / job_name / "data"
        output_dir = f"{root}/{job_name}/output"
        job = getattr(queries, job_name)
        shutil.copytree(messy_dir, data_dir, ignore=ignore_late_files)
        job(spark, str(data_dir), output_dir)
        for file in late_files:
            shutil.copy(messy_dir / file, data_dir / file)
            os.utime(data_dir / file, (time.time() - 365 * 24 * 3600,) * 2)
        return job(spark, str(data_dir), output_dir).toArrow()

    yield from prefetch_results(request, run_with_restart)


def test_running_job_reads_header_written_after_startup(spark, tmp_path, monkeypatch):
    original_commit = TableStore.commit

    def commit_and_write_header(store: TableStore, **metadata):
        original_commit(store, **metadata)
        add_file(tmp_path, "check_hdr", arrow_table("check_hdr", [header(1)]))

    write_ledger(spark, tmp_path, check_line=[line(1)], account_ar_ap=[invoice(1)])
    add_file(tmp_path, "check_line", arrow_table("check_line", [line(1)]))
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    monkeypatch.setattr(TableStore, "commit", commit_and_write_header)
    assert rows(queries.stream_line_checks(spark, str(tmp_path)), "errors") == [
        ("MISSING_CHECK_HDR",)
    ]


def test_stream_rejects_files_missing_required_column(spark, tmp_path):
    add_file(
        tmp_path,
        "check_line",
        arrow_table("check_line", [line(1)]).drop_columns("pay_doc_no"),
    )
    with pytest.raises(MissingColumnsError, match="PAY_DOC_NO"):
        queries.stream_paid_totals(spark, str(tmp_path))


def test_micro_batch_enables_aqe_for_skew_joins(spark, tmp_path):
    def record_aqe_setting(batch_df, store: TableStore):
        store.notes["adaptive"] = batch_df.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )

    write_ledger(spark, tmp_path, check_line=[line(1)])
    destination = runner.Destination(f"{tmp_path}/output")
    runner.await_queries(
        destination.maintain(
            runner.read_stream(spark, str(tmp_path), "check_line"), record_aqe_setting
        )
    )
    assert destination.store(spark).notes["adaptive"] == "true"


def test_query_failure_stops_other_queries_in_job(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise ConnectionError("stopped")

    write_ledger(spark, tmp_path, payments=with_upload_metadata(payment("g", 1)))
    monkeypatch.setattr(uploads, "assemble_receipts", fail)
    with pytest.raises(StreamingQueryException):
        queries.stream_receipt_assembly(spark, str(tmp_path), interval="1 second")
    assert not spark.streams.active


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "just after its commit"]
)
def test_interrupted_batch_is_counted_exactly_once(
    spark, tmp_path, monkeypatch, committed
):
    original_commit = TableStore.commit

    def simulate_commit_failure(store: TableStore, **metadata):
        if committed:
            original_commit(store, **metadata)
        raise ConnectionError("stopped")

    def add_file_and_run_job():
        add_file(tmp_path, "check_line", arrow_table("check_line", [line(1)]))
        return queries.stream_paid_totals(spark, str(tmp_path), f"{tmp_path}/output")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", simulate_commit_failure)
        add_file_and_run_job()
    assert rows(add_file_and_run_job(), "line_count", "paid_total") == [(2, 190)]


def test_rows_with_missing_keys_are_quarantined(spark, messy_dir, tmp_path):
    receipts_df = queries.stream_receipt_assembly(spark, messy_dir, str(tmp_path))
    quarantined_count = spark.read.parquet(f"{tmp_path}/keyless").count()
    assert quarantined_count > 0
    total_count = spark.read.parquet(f"{messy_dir}/payments.parquet").count()
    assert rows(receipts_df, "sum(payment_count)") == [
        (total_count - quarantined_count,)
    ]
