import shutil
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from cashloom.errors import ConcurrentCommitError, JobRejectedError, MissingColumnsError
from cashloom.sources import store as store_module
from cashloom.sources.exports import (
    conform_table,
    read_export,
    read_file,
    read_payments,
    with_row_order,
)
from cashloom.sources.ledger import Ledger
from cashloom.sources.local import local_table
from cashloom.sources.outputs import write_table
from cashloom.sources.schemas import SCHEMAS
from cashloom.sources.scratch import IterationCheckpointer, checkpoint_folder
from cashloom.sources.store import TableStore
from tests.builders import payment, table
from tests.comparing import rows


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schema_matches_parquet_schema(spark, small_dir, name):
    assert spark.read.parquet(f"{small_dir}/{name}.parquet").schema == SCHEMAS[name]


def test_csv_export_preserves_leading_zeros_and_drops_unrelated_result_sets(
    spark, tmp_path
):
    path = tmp_path / "invoices.csv"
    path.write_text(
        "TableName, Doc_No ,USER_DOC,doc_total,C_DOC_TOTAL,DOC_NO,extra\n"
        "dbo.INV_HDR,7.0,00000007,1.5, ,999,x\n"
        "TableName,DOC_NO,USER_DOC,DOC_TOTAL,C_DOC_TOTAL,,\n"
    )
    invoices_df = read_export(spark, str(path), "inv_hdr")
    assert invoices_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SCHEMAS["inv_hdr"]
    ]
    assert rows(invoices_df, "doc_no", "user_doc", "doc_total", "c_doc_total") == [
        (7, "00000007", Decimal("1.5"), None)
    ]


def test_export_keeps_all_rows_when_none_match_table_name(spark, tmp_path):
    path = tmp_path / "headers.json"
    path.write_text(
        '{"TableName": "other", "DOC_NO": 1, "DOC_CATEGORY": "R2"}\n{"DOC_NO": 2}\n'
    )
    assert rows(read_export(spark, str(path), "check_hdr"), "doc_no") == [(1,), (2,)]


def test_read_payments_accepts_legacy_column_names_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    path = tmp_path / "payments.tsv"
    header_line = "Receipt_Key BANK_ID ACCOUNT_CURRENCY C_PAID_TOTAL CHECK_DATE PAY_USER_DOC ACCTNO GL_CODE_DISC"
    path.write_text(
        f"{header_line}\nZ B1 USD 5 2026-08-03 007 ACME \nA B1 USD 6 2026-08-03 8 ACME \n".replace(
            " ", "\t"
        )
    )
    payments_df = read_payments(spark, str(path))
    actual = rows(
        payments_df,
        "input_row",
        "input_hdr_group_id",
        "c_paid_amount",
        "pay_user_doc",
        "note",
    )
    assert actual == [(1, "Z", 5, "007", None), (2, "A", 6, "8", None)]


def test_large_csv_is_split_into_multiple_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    path = tmp_path / "headers.csv"
    path.write_text(
        "DOC_NO,DOC_CATEGORY\n"
        + "".join(f"{doc_no},R2\n" for doc_no in range(1, 10_001))
    )
    assert rows(
        read_file(spark, str(path)).selectExpr("spark_partition_id() AS task"),
        "max(task) > 2",
    ) == [(True,)]
    assert rows(
        read_export(spark, str(path), "check_hdr"), "count(DISTINCT doc_no)"
    ) == [(10_000,)]
    assert rows(
        with_row_order(read_file(spark, str(path)), "place", "file"),
        "every(place = doc_no)",
    ) == [(True,)]


def test_multiline_fields_are_parsed_when_enabled_and_raise_otherwise(spark, tmp_path):
    path = tmp_path / "headers.csv"
    path.write_text('DOC_NO,NOTE,DOC_CATEGORY\n1,"two\nlines",R2\n')
    assert rows(
        read_export(spark, str(path), "check_hdr", multi_line=True), "note"
    ) == [("two\nlines",)]
    with pytest.raises(Exception, match="MALFORMED"):
        read_export(spark, str(path), "check_hdr")


def test_opening_ledger_preserves_case_mapping_and_constraint_propagation_config(
    spark, small_dir
):
    session = spark.newSession()
    keys = (
        "spark.sql.icu.caseMappings.enabled",
        "spark.sql.constraintPropagation.enabled",
    )
    for key in keys:
        session.conf.unset(key)
    Ledger.from_folder(session, small_dir)
    assert [session.conf.get(key) for key in keys] == ["true", "true"]


def test_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df, _ = checkpointer.advance(spark.range(3), rows="count(*)")
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    second_df, metrics = checkpointer.advance(
        first_df.filter("id > 0"), rows="count(*)"
    )
    assert (rows(second_df), metrics) == ([(1,), (2,)], {"rows": 2})
    assert files and not any(file.exists() for file in files)


def test_missing_columns_are_reported_in_sorted_order(spark):
    with pytest.raises(
        MissingColumnsError,
        match="inv_hdr lacks required columns: C_DOC_TOTAL, DOC_TOTAL",
    ):
        conform_table(local_table(spark, [[1]], "doc_no int"), "inv_hdr")


def test_ledger_reads_catalog_views(spark):
    schema = "DOC_CATEGORY string, DOC_TYPE string, COMPANYNO smallint, DIVISION string, COUNTER decimal(10,0)"
    local_table(spark, [("R2", "L", 1, None, 5)], schema).createOrReplaceGlobalTempView(
        "counterstbl"
    )
    assert rows(Ledger.from_catalog(spark, "global_temp")["counterstbl"]) == [
        ("LIVE", "R2", "L", 1, None, 5)
    ]


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    original_df = write_table(spark.range(3), f"{tmp_path}/result")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), f"{tmp_path}/result")
    assert original_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(JobRejectedError, match="spark.checkpoint.dir"):
        checkpoint_folder(cluster_session)


def test_store_writes_are_visible_to_readers_only_after_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append_all({"a": spark.range(2), "b": spark.range(3)})
    assert "a" not in TableStore(spark, str(tmp_path))
    store.commit(step=1)
    store.append("a", spark.range(5))

    reopened = TableStore(spark, str(tmp_path))
    assert (reopened.read("a").count(), reopened.read("b").count(), reopened.notes) == (
        2,
        3,
        {"step": 1},
    )


def test_copied_store_reads_own_files_and_resolves_linked_files(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/first")
    store.link(
        "t",
        f"{tmp_path}/as given",
        write_table(spark.range(1), f"{tmp_path}/as given").schema,
    )
    store.append("t", spark.range(1, 2))
    store.commit()
    shutil.copytree(tmp_path / "first", tmp_path / "second copy")

    copied_df = TableStore(spark, f"{tmp_path}/second copy").read("t")
    assert rows(copied_df) == [(0,), (1,)]
    assert not [file for file in copied_df.inputFiles() if "/first/" in file]


def test_store_loads_latest_version_and_rejects_stale_commit(spark, tmp_path):
    stale_store = TableStore(spark, str(tmp_path))
    for step in range(1, 12):
        store = TableStore(spark, str(tmp_path))
        assert store.notes.get("step", 0) == store.version == step - 1
        store.commit(step=step)
    with pytest.raises(ConcurrentCommitError):
        stale_store.commit(step=-1)


def test_compaction_preserves_upserts_and_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_EVERY", 2)
    store = TableStore(spark, str(tmp_path))
    store.link(
        "log",
        f"{tmp_path}/given",
        write_table(spark.range(9, 10), f"{tmp_path}/given").schema,
    )
    for step in range(5):
        store.upsert(
            "t",
            local_table(spark, [(step, step), (step + 1, step)], "key int, step int"),
            ["key"],
        )
        store.append("log", spark.range(step, step + 1))
        store.commit()

    reopened = TableStore(spark, str(tmp_path))
    assert rows(reopened.read("t")) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    assert rows(reopened.read("log")) == [(0,), (1,), (2,), (3,), (4,), (9,)]
    data_dirs = {file.split("/")[-2] for file in reopened.read("log").inputFiles()}
    assert len(data_dirs) == 3
    assert "given" in data_dirs


def test_rejects_payments_table_missing_required_column(spark, tmp_path):
    write_table(
        table(spark, "payments", payment("g", 1)).drop("bank_id"),
        f"{tmp_path}/payments.parquet",
    )
    with pytest.raises(
        MissingColumnsError, match="payments lacks required columns: BANK_ID"
    ):
        Ledger.from_folder(spark, str(tmp_path))["payments"]
