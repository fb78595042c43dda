"""Explicit schemas for the input tables, so no job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "bool": BooleanType(),
    "money": DecimalType(28, 12),
    "factor": DoubleType(),
    "time": TimestampNTZType(),
}


def columns(declaration: str) -> StructType:
    """Parse whitespace-separated ``name:type`` tokens into a schema. The type defaults to string."""
    fields = (token.partition(":") for token in declaration.split())
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, _, type_name in fields]
    )


# Receipt line amount columns that are normally zero, in ledger column order.
ADJUSTMENTS = (
    "discount_discrepancy",
    "netamount_discrepancy",
    "currency_discrepancy",
    "orig_discount",
    "orig_discount_discrepancy",
    "orig_netamount",
    "orig_netamount_discrepancy",
    "orig_amount",
    "orig_currency_discrepancy",
    "c_discount_discrepancy",
    "c_netamount_discrepancy",
    "c_currency_discrepancy",
    "c_orig_discount",
    "c_orig_discount_discrepancy",
    "c_orig_netamount",
    "c_orig_netamount_discrepancy",
    "c_orig_amount",
    "c_orig_currency_discrepancy",
)

_ADJUSTMENTS = " ".join(f"{name}:money" for name in ADJUSTMENTS)
_CURRENCY = "curency_state:int curency_base curency_conv curency_factor:factor curency_date:time"
_AUDIT = "added_usr added_dte:time updated_usr updated_dte:time"
_PAYMENT = """
    input_hdr_group_id bank_id account_currency c_paid_amount:money check_date:time pay_user_doc
    acctno gl_code_disc note"""

PAYMENT_FIELDS = columns(_PAYMENT)
REQUIRED_PAYMENT_FIELDS = tuple(name for name in PAYMENT_FIELDS.names if name != "note")
# Legacy column names to fall back on when a payment column is missing.
LEGACY_PAYMENT_NAMES = {
    "input_hdr_group_id": "receipt_key",
    "c_paid_amount": "c_paid_total",
}

COUNTER_OVERRIDE = columns("role companyno:int division counter_before:long")
PLAN_CELL = columns("name value state")

SCHEMAS = {
    "upload_files": columns("file_id:long file_name arrived_at:time content").add(
        "mock_counters", ArrayType(COUNTER_OVERRIDE)
    ),
    "payments": columns(f"input_row:long upload_file uploaded_at:time {_PAYMENT}"),
    "account_ar_ap": columns(f"""
        doc_no:long line:int doc_category user_doc doc_type ar_ap doc_status:int parent_doc_no:long
        acctno subc companyno:int division depart {_CURRENCY} doc_date:time due_date:time term_code
        doc_total:money c_doc_total:money paid_total:money c_paid_total:money void_total:money
        c_void_total:money discount_amt:money c_discount_amt:money {_AUDIT}"""),
    "balance_extras": columns("""
        doc_no:long parent_line:int parent_doccategory cust_vend gl_account posted_ar_ap payto payto_subc
        balance_total:money c_balance_total:money reclock"""),
    "inv_hdr": columns(
        f"doc_no:long user_doc doc_total:money c_doc_total:money {_CURRENCY} {_AUDIT}"
    ),
    "check_hdr": columns(f"""
        doc_no:long doc_type doc_category check_no doc_status:int check_counter:long batch_no:long
        crdt_doc_no:long bank_id account_no gl_code acctno subc cust_vend payee note company division
        depart check_date:time payment_date:time post_gl cleared cleared_on:time {_CURRENCY}
        applied:money amount:money netamount:money discount:money c_applied:money c_amount:money
        c_netamount:money c_discount:money account_currency account_amount:money account_factor:factor
        account_factor_date:time {_AUDIT}"""),
    "check_line": columns(f"""
        doc_no:long line:long doc_type doc_category doc_status:int check_no pay_doc_no:long pay_user_doc
        pay_doc_category pay_type pay_apply:time pay_doc_date:time acctno subc companyno:int division
        depart gl_code_amt gl_code_disc amount:money netamount:money discount:money c_amount:money
        c_netamount:money c_discount:money {_ADJUSTMENTS} {_AUDIT}"""),
    "custvend": columns(f"acctno cust_vend subc name companyno:int {_AUDIT}"),
    "plan_rows": columns(
        "plan_row_id:long plan_file sheet output_row_number:int doc_no:long line:long doc_category acctno"
    ).add("cells", ArrayType(PLAN_CELL)),
    "banks_accounts": columns(
        "bank_id curency_base account_no gl_code company division depart"
    ),
    "tblconv": columns(
        "tblconv_doc_no:long fr_code to_code factor:factor convdate:time added_dte:time"
    ),
    "counterstbl": columns(
        "snapshot_label doc_category doc_type companyno:int division counter:long"
    ),
    "catalog_entries": columns(
        """
        entry_id:long entry_kind object_id:long column_id:int name schema_name object_type type_desc
        type_id:int max_length:int definition is_primary_key:bool ref_object_id:long ref_column_id:int"""
    ),
}

# Lookup tables used when planning payments.
REFERENCE_TABLES = (
    "account_ar_ap",
    "inv_hdr",
    "tblconv",
    "banks_accounts",
    "custvend",
    "counterstbl",
)

# An export or database table missing any of these columns is rejected. Other missing columns default to null.
REQUIRED_COLUMNS = {
    "upload_files": ("file_id", "content"),
    "payments": ("input_row", *REQUIRED_PAYMENT_FIELDS),
    "account_ar_ap": ("doc_no", "doc_category", "user_doc", "acctno"),
    "balance_extras": ("doc_no",),
    "inv_hdr": ("doc_no", "doc_total", "c_doc_total"),
    "check_hdr": ("doc_no", "doc_category"),
    "check_line": (
        "doc_no",
        "doc_category",
        "pay_doc_no",
        "pay_user_doc",
        "pay_doc_category",
        "acctno",
    ),
    "custvend": ("acctno", "cust_vend", "subc"),
    "plan_rows": ("plan_row_id", "sheet", "cells"),
    "banks_accounts": ("bank_id", "curency_base"),
    "tblconv": ("fr_code", "to_code", "factor"),
    "counterstbl": ("doc_category", "doc_type", "companyno", "division", "counter"),
    "catalog_entries": ("entry_kind",),
}
