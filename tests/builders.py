"""Builders for small test ledgers. All names and numbers are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cashloom.ledger.counters import ROLES
from cashloom.sources.ledger import Ledger
from cashloom.sources.schemas import SCHEMAS

DAY = datetime(2026, 8, 3)


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with a ledger schema. Missing columns are null, and amounts are cast to Decimal."""
    schema = to_arrow_schema(SCHEMAS[name])
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    assert all(key in schema.names for record in records for key in record)
    typed_records = [
        {
            key: Decimal(str(val)) if key in decimal_cols and val is not None else val
            for key, val in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, schema)


def table(spark: SparkSession, name: str, *records: dict) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, list(records)), SCHEMAS[name])


def add_file(folder: Path, name: str, rows: pa.Table) -> None:
    """Append one Parquet part file to a table under ``folder``."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_ledger(spark: SparkSession, folder: Path, **tables: list[dict]) -> Ledger:
    """Write and return a ledger with the given tables. All other tables are written empty."""
    for name in SCHEMAS:
        add_file(folder, name, arrow_table(name, tables.get(name, [])))
    return Ledger.from_folder(spark, str(folder))


def invoice_header(doc_no: int, **changes) -> dict:
    """Build an invoice header for 800 HKD, at 8 HKD per USD."""
    totals = {
        "doc_total": 100,
        "c_doc_total": 800,
        "curency_base": "USD",
        "curency_conv": "HKD",
        "curency_factor": 8.0,
    }
    return {"doc_no": doc_no, "user_doc": f"{doc_no:08d}"} | totals | changes


def invoice(doc_no: int, **changes) -> dict:
    defaults = {
        "line": 0,
        "doc_category": "IV",
        "acctno": "ACME",
        "subc": "S1",
        "companyno": 1,
        "doc_date": DAY,
    }
    return invoice_header(doc_no) | defaults | changes


def payment(group: str | None, doc_no: int, amount=760, **changes) -> dict:
    defaults = {
        "bank_id": "B1",
        "account_currency": "EUR",
        "check_date": DAY,
        "acctno": "ACME",
    }
    return (
        {
            "input_hdr_group_id": group,
            "pay_user_doc": str(doc_no),
            "c_paid_amount": amount,
        }
        | defaults
        | changes
    )


def with_upload_metadata(*payments: dict) -> list[dict]:
    return [
        {"input_row": row, "upload_file": "a.txt", "uploaded_at": DAY} | p
        for row, p in enumerate(payments, 1)
    ]


def counters(
    companyno: int, division: str | None, value: int, roles=tuple(ROLES)
) -> list[dict]:
    scope = {
        "snapshot_label": "LIVE",
        "companyno": companyno,
        "division": division,
        "counter": value,
    }
    return [
        {"doc_category": ROLES[role][0], "doc_type": ROLES[role][1]} | scope
        for role in roles
    ]


def master_data() -> dict[str, list[dict]]:
    """Build a bank account, a customer, a rate of 2 EUR per USD, and counters set to 100."""
    return {
        "banks_accounts": [
            {
                "bank_id": "B1",
                "curency_base": "EUR",
                "account_no": "000-1",
                "gl_code": "100200-00",
            }
        ],
        "custvend": [
            {"acctno": "ACME", "cust_vend": "C", "subc": "S1", "name": "Acme Ltd"}
        ],
        "tblconv": [
            {
                "tblconv_doc_no": 1,
                "fr_code": "USD",
                "to_code": "EUR",
                "factor": 2.0,
                "added_dte": DAY,
            }
        ],
        "counterstbl": counters(1, None, 100),
    }


def line(doc_no: int, pay_doc_no: int = 1, **changes) -> dict:
    """Build a ``check_line`` record that pays 760 HKD of an 800 HKD invoice."""
    keys = {
        "doc_no": doc_no,
        "line": 1,
        "doc_category": "R2",
        "pay_doc_category": "IV",
        "acctno": "ACME",
    }
    amounts = {
        "amount": 100,
        "netamount": 95,
        "discount": 5,
        "c_amount": 800,
        "c_netamount": 760,
        "c_discount": 40,
    }
    return (
        keys
        | {"pay_doc_no": pay_doc_no, "pay_user_doc": f"{pay_doc_no:08d}"}
        | amounts
        | changes
    )


def header(doc_no: int, **changes) -> dict:
    """Build the ``check_hdr`` record matching a single ``line``."""
    keys = {
        "doc_no": doc_no,
        "doc_type": "AR",
        "doc_category": "R2",
        "check_date": DAY,
        "bank_id": "B1",
    }
    base = {"applied": 100, "amount": 95, "netamount": 95, "discount": 5}
    converted = {
        "c_applied": 800,
        "c_amount": 760,
        "c_netamount": 760,
        "c_discount": 40,
        "curency_factor": 8.0,
    }
    account_fields = {
        "account_currency": "EUR",
        "curency_conv": "HKD",
        "account_amount": 190,
        "account_factor": 2.0,
    }
    return keys | base | converted | account_fields | changes
