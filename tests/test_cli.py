from pathlib import Path

import pytest

from cashloom.catalogue import all_queries
from cashloom.cli import main
from tests.builders import (
    header,
    invoice,
    invoice_header,
    line,
    master_data,
    write_ledger,
)
from tests.comparing import rows

EXPORT_ARGS = "--headers @/check_hdr.parquet --lines @/check_line.parquet --balances @/account_ar_ap.parquet"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` with the directory of a small test ledger."""
    tables = {
        "check_hdr": [header(50)],
        "check_line": [line(50)],
        "inv_hdr": [invoice_header(1)],
    }
    paid_invoice = invoice(1, paid_total=95, c_paid_total=760)
    write_ledger(
        spark, tmp_path, **master_data(), **tables, account_ar_ap=[paid_invoice]
    )
    return lambda command: main(command.replace("@", str(tmp_path)).split())


def test_plans_posts_and_reconciles_payment_file_end_to_end(spark, run, tmp_path):
    (tmp_path / "input.csv").write_text(
        "INPUT_HDR_GROUP_ID,BANK_ID,ACCOUNT_CURRENCY,C_PAID_AMOUNT,CHECK_DATE,PAY_USER_DOC,ACCTNO,GL_CODE_DISC\n"
        "g,B1,EUR,40,2026-08-03,1,ACME,\n"
    )
    (tmp_path / "overrides.csv").write_text(
        "ROLE,COMPANYNO,DIVISION,COUNTER_BEFORE\nCHECK_DOC_NO,1,,500\n"
    )
    input_args = "--payments @/input.csv --overrides @/overrides.csv"
    assert run(f"plan --data @ {input_args} --user U1 --strict --output @/plan") == 0
    assert run("export --plan @/plan --output @/sheets") == 0
    exported_df = spark.read.csv(f"{tmp_path}/sheets/check_line/rows.csv", header=True)
    assert rows(exported_df, "CHECK_NO", "PAY_USER_DOC") == [("000101", "00000001")]
    assert run("post --data @ --plan @/plan --output @/copy") == 0
    assert (
        run(
            "compare --data @ --copy @/copy --plan @/plan --seconds-tolerance 0 --output @/compared"
        )
        == 0
    )
    assert run("validate --data @ --copy @/copy --doc-nos 501 --output @/checked") == 0
    assert set(rows(spark.read.parquet(f"{tmp_path}/compared/rows"), "row_status")) == {
        ("MATCH",)
    }
    assert (
        rows(spark.read.parquet(f"{tmp_path}/checked/summary"), "status", "row_count")
        == [("MATCH", 1)] * 3
    )


@pytest.mark.parametrize(
    ("command", "result"),
    [
        (f"validate-exports {EXPORT_ARGS}", "lines"),
        ("clean-history --data @ --count 5", "payments.parquet"),
        ("changes --data @ --start 2026-08-03 --end 2026-08-04", "2026*/*"),
        ("query current_exchange_rates --data @", "current_exchange_rates"),
    ],
)
def test_command_writes_output(spark, run, tmp_path, command, result):
    assert run(f"{command} --output @/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out/{result}").count() == 1


def test_changes_command_scans_database_tables_and_skips_views(spark, run, tmp_path):
    spark.sql("CREATE DATABASE trial")
    spark.sql(
        "CREATE TABLE trial.notes USING parquet AS SELECT 1 AS id, TIMESTAMP_NTZ '2026-08-03' AS added_dte"
    )
    spark.sql("CREATE VIEW trial.all_notes AS SELECT * FROM trial.notes")
    assert (
        run(
            "changes --database trial --start 2026-08-03 --end 2026-08-04 --output @/out"
        )
        == 0
    )
    assert [path.name for path in tmp_path.glob("out/*/*/table_name=*")] == [
        "table_name=notes"
    ]


def test_rejected_job_prints_one_line_error_and_exits_with_code_2(run, capsys):
    assert run("validate --data @ --count 0 --output @/out") == 2
    assert (
        capsys.readouterr().err
        == "cashloom: the number of receipts must be at least 1, not 0\n"
    )


def test_query_accepts_only_supported_options(spark, run, tmp_path, capsys):
    assert (
        run("query open_invoice_ageing --data @ --as-of 2027-01-01 --output @/out") == 0
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/open_invoice_ageing"), "age_bucket"
    ) == [("OVER_90",)]
    assert run("query live_counters --data @ --as-of 2027-01-01 --output @/out") == 2
    assert "live_counters takes no --as-of" in capsys.readouterr().err


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"`{name}`" not in guide] == []


def test_list_command_prints_queries(capsys):
    assert main(["list"]) == 0
    assert (
        "open_invoice_ageing: What each customer still owes" in capsys.readouterr().out
    )
