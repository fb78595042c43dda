"""Full ledger table schemas and the default values used for new rows unless the plan overrides them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cashloom.functions.expressions import literal
from cashloom.sources.schemas import columns


@dataclass(frozen=True)
class Layout:
    """A ledger table's schema and its non-null column defaults for new rows."""

    schema: StructType
    defaults: Mapping[str, str | int] = field(default_factory=dict)

    def cell(self, column: str, column_exprs: Mapping[str, str]) -> str:
        """Return the typed SQL expression for ``column`` in a new row, falling back to its default, then null."""
        expr = column_exprs.get(column, literal(self.defaults.get(column)))
        return f"try_cast({expr} AS {self.schema[column].dataType.simpleString()})"

    def fill(
        self, df: DataFrame, column_exprs: Mapping[str, str], passthrough: Sequence[str]
    ) -> DataFrame:
        """Select the ``passthrough`` columns, then every layout column populated from ``column_exprs`` or defaults."""
        return df.selectExpr(
            *passthrough,
            *(
                f"{self.cell(column, column_exprs)} AS {column}"
                for column in self.schema.names
            ),
        )


# Receipt header table: columns in storage order and their defaults.
HEADER = Layout(
    columns(
        """
        tablename doc_no:long doc_type doc_category check_no doc_status:int check_counter:long
        crdt_doc_no:long crdt_line:int crdt_doc_type crdt_doc_category crdt_check_no manual_auto auto_batch
        status bank_id account_no checkbook_no acctno subc payto payto_subc payto_ccode cust_vend
        check_date:time payment_date:time note payee gl_code company division depart
        last_statement_balance:money info_bank_id info_bank_name info_swift info_account_no info_branch_no
        wire_process_date:time wire_file_name cc_creditcard cc_name cc_number cc_exp print_date:time
        post_gl_date:time post_gl batch_no:long batch_date:time statement_doc_no:long deposit_doc_no:long
        cleared cleared_by cleared_on:time cleared_currency_state:int printed_on:time
        curency_state:int curency_base curency_conv curency_factor:factor curency_date:time
        discount:money discount_discrepancy:money netamount:money netamount_discrepancy:money amount:money
        applied:money currency_discrepancy:money open_balance:money
        c_amount:money c_discount:money c_discount_discrepancy:money c_netamount:money
        c_netamount_discrepancy:money c_applied:money c_currency_discrepancy:money c_open_balance:money
        orig_discount:money orig_discount_discrepancy:money orig_netamount:money
        orig_netamount_discrepancy:money orig_amount:money orig_applied:money orig_open_balance:money
        c_orig_amount:money c_orig_discount:money c_orig_discount_discrepancy:money c_orig_netamount:money
        c_orig_netamount_discrepancy:money c_orig_applied:money c_orig_open_balance:money
        paid_by_ach ach_account_no ach_account_name ach_transaction_code ach_bank_name ach_routing_no
        branch_no bank_no bank_name account_currency account_amount:money account_factor:factor
        account_factor_date:time transfer_gl_code account_orig_amount:money document_reference memo
        sign_1 sign_2 sign_3 sign_4 sign_5 sign_1_apr sign_2_apr sign_3_apr sign_4_apr sign_5_apr
        sign_1_date:time sign_2_date:time sign_3_date:time sign_4_date:time sign_5_date:time
        applied_by ach_payment_type reclock added_usr added_dte:time updated_usr updated_dte:time"""
    ),
    {
        "tablename": "dbo.CHECK_HDR",
        "doc_type": "AR",
        "doc_category": "R2",
        "doc_status": 1,
        "crdt_line": 0,
        "manual_auto": "M",
        "cust_vend": "C",
        "post_gl": "N",
        "cleared": "N",
        "cleared_currency_state": 1,
        "discount_discrepancy": 0,
        "netamount_discrepancy": 0,
        "currency_discrepancy": 0,
        "open_balance": 0,
        "c_discount_discrepancy": 0,
        "c_netamount_discrepancy": 0,
        "c_currency_discrepancy": 0,
        "c_open_balance": 0,
        "orig_discount": 0,
        "orig_discount_discrepancy": 0,
        "orig_netamount": 0,
        "orig_netamount_discrepancy": 0,
        "orig_amount": 0,
        "orig_applied": 0,
        "orig_open_balance": 0,
        "c_orig_amount": 0,
        "c_orig_discount": 0,
        "c_orig_discount_discrepancy": 0,
        "c_orig_netamount": 0,
        "c_orig_netamount_discrepancy": 0,
        "c_orig_applied": 0,
        "c_orig_open_balance": 0,
        "paid_by_ach": "N",
        "account_orig_amount": 0,
        "sign_1": "N",
        "sign_2": "N",
        "sign_3": "N",
        "sign_4": "N",
        "sign_5": "N",
        "sign_1_apr": "N",
        "sign_2_apr": "N",
        "sign_3_apr": "N",
        "sign_4_apr": "N",
        "sign_5_apr": "N",
    },
)

# Receipt line table: columns in storage order and their defaults.
LINE = Layout(
    columns(
        """
        tablename doc_no:long doc_type doc_category doc_status:int check_no pay_user_doc pay_doc_category
        line:long pay_doc_no:long pay_apply:time pay_doc_date:time pay_type
        discount:money discount_discrepancy:money netamount:money netamount_discrepancy:money amount:money
        currency_discrepancy:money
        orig_discount:money orig_discount_discrepancy:money orig_netamount:money
        orig_netamount_discrepancy:money orig_amount:money orig_currency_discrepancy:money
        acctno subc gl_code_amt gl_code_disc gl_code_amt_discrepancy gl_code_disc_discrepancy_db
        gl_code_disc_discrepancy_cr companyno:int division depart
        c_discount:money c_discount_discrepancy:money c_netamount:money c_netamount_discrepancy:money
        c_amount:money c_currency_discrepancy:money
        c_orig_discount:money c_orig_discount_discrepancy:money c_orig_netamount:money
        c_orig_netamount_discrepancy:money c_orig_amount:money c_orig_currency_discrepancy:money
        form_1099type transaction_id transaction_id_source statement_doc_no:long cleared cleared_by
        cleared_on:time reclock added_usr added_dte:time updated_usr updated_dte:time"""
    ),
    {
        "tablename": "dbo.CHECK_LINE",
        "doc_type": "AR",
        "doc_category": "R2",
        "pay_doc_category": "IV",
        "discount_discrepancy": 0,
        "netamount_discrepancy": 0,
        "currency_discrepancy": 0,
        "orig_discount": 0,
        "orig_discount_discrepancy": 0,
        "orig_netamount": 0,
        "orig_netamount_discrepancy": 0,
        "orig_amount": 0,
        "orig_currency_discrepancy": 0,
        "gl_code_amt_discrepancy": "790550-00",
        "gl_code_disc_discrepancy_db": "790550-00",
        "gl_code_disc_discrepancy_cr": "790550-00",
        "c_discount_discrepancy": 0,
        "c_netamount_discrepancy": 0,
        "c_currency_discrepancy": 0,
        "c_orig_discount": 0,
        "c_orig_discount_discrepancy": 0,
        "c_orig_netamount": 0,
        "c_orig_netamount_discrepancy": 0,
        "c_orig_amount": 0,
        "c_orig_currency_discrepancy": 0,
        "cleared": "N",
    },
)

# Balance table: columns in storage order. Rows are only updated, never inserted, so there are no defaults.
BALANCE = Layout(columns("""
        tablename doc_no:long line:int doc_category user_doc doc_type ar_ap doc_status:int parent_doc_no:long
        parent_line:int parent_doccategory acctno subc cust_vend
        curency_state:int curency_base curency_conv curency_factor:factor curency_date:time
        gl_account companyno:int division depart doc_date:time due_date:time posted_ar_ap payto payto_subc
        term_code doc_total:money c_doc_total:money paid_total:money c_paid_total:money void_total:money
        c_void_total:money balance_total:money c_balance_total:money discount_amt:money c_discount_amt:money
        reclock added_usr added_dte:time updated_usr updated_dte:time"""))

# Layout of the row that reports a counter increment in a plan.
COUNTER = Layout(
    columns("""
        role doc_category doc_type companyno:int division counter_source counter_before:long
        counter_after:long increment_used:long source_row_count:long status"""),
    {"status": "SIMULATED_UPDATE"},
)

# Layouts of a plan's output sheets, keyed by table name in the plan directory.
SHEET_LAYOUTS = {
    "check_hdr": HEADER,
    "check_line": LINE,
    "arap_update": BALANCE,
    "counter_update": COUNTER,
}

# Full layout of each table written during posting.
TABLE_LAYOUTS = {"check_hdr": HEADER, "check_line": LINE, "account_ar_ap": BALANCE}
