"""Apply payments to the cumulative paid totals of their invoices."""

from functools import partial

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import total
from cashloom.functions.expressions import derive_columns, named_columns, quoted
from cashloom.functions.numbers import MONEY, zero_if_null, exact_add
from cashloom.functions.text import invoice_number, standard
from cashloom.ledger.keys import IS_INVOICE_ROW
from cashloom.operators.joins import lookup_join
from cashloom.operators.merging import row_hash
from cashloom.plans.lines import balance_fields, priced_payments, rejected_rows
from cashloom.plans.stamp import Stamp
from cashloom.posting.working_copy import as_ledger
from cashloom.sources.ledger import Ledger
from cashloom.sources.outputs import run_concurrently
from cashloom.sources.scratch import save_with_metrics
from cashloom.sources.store import TableStore

UPDATED = "_updated"
_OVERWRITTEN_COLUMNS = ("doc_total", "c_doc_total", "updated_usr", "updated_dte")
_INCREMENT_COLUMNS = {"paid_total": "netamount", "c_paid_total": "c_netamount"}
_PAYMENT_ID = ["input_row", "content_hash"]


def merge_payments(balances_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return all balance rows, with each paid invoice updated once by its summed payments and flagged ``UPDATED``.

    ``updates_df`` has one row per payment: the invoice's ``doc_no``, ``user_doc`` and ``acctno``, the
    amounts paid, and the new values of the invoice totals and audit columns.
    """
    invoice_updates_df = updates_df.groupBy(
        "doc_no", *named_columns(_number="user_doc", _acctno=standard("acctno"))
    ).agg(
        *named_columns(
            **{
                f"_{column}": total(amount)
                for column, amount in _INCREMENT_COLUMNS.items()
            },
            **{f"_{column}": f"max({column})" for column in _OVERWRITTEN_COLUMNS},
        )
    )
    invoice_number_expr = f"if({IS_INVOICE_ROW}, {invoice_number('user_doc')}, NULL)"
    keyed_df = derive_columns(
        balances_df, _number=invoice_number_expr, _acctno=standard("acctno")
    )
    joined_df = lookup_join(
        keyed_df,
        derive_columns(invoice_updates_df, _paid="true"),
        ["doc_no", "_number", "_acctno"],
    )

    update_exprs = {
        column: f"CAST({exact_add(zero_if_null(column), f'_{column}')} AS {MONEY})"
        for column in _INCREMENT_COLUMNS
    }
    update_exprs |= {column: f"_{column}" for column in _OVERWRITTEN_COLUMNS}
    merged_df = derive_columns(
        joined_df,
        **{
            column: f"if(_paid, {expr}, {column})"
            for column, expr in update_exprs.items()
        },
    )
    return merged_df.selectExpr(
        *map(quoted, balances_df.columns), f"_paid IS NOT NULL AS {UPDATED}"
    )


def apply_payments(ledger: Ledger, working_copy: TableStore, stamp: Stamp) -> None:
    """Merge the ledger's accepted payments into the working copy's balances, regardless of receipt readiness.

    Payments are identified by ``input_row`` and content hash, and tracked in ``applied_payments`` so that reruns
    are idempotent even if the input table has grown. Rejected payments are stored in ``rejected_payments`` and
    retried whenever they appear in the input.
    """
    ledger.require("payments", "inv_hdr", "tblconv")
    pending_df = derive_columns(
        ledger["payments"], content_hash=row_hash(ledger["payments"])
    )
    if "applied_payments" in working_copy:
        pending_df = pending_df.join(
            working_copy.read("applied_payments"), _PAYMENT_ID, "left_anti"
        )

    # Pricing depends on the whole receipt, so previously applied payments must be included.
    result_columns = (
        "input_row",
        "accepted",
        "reject_reason",
        "pay_doc_no",
        "acctno",
        *_INCREMENT_COLUMNS.values(),
    )
    priced_df = priced_payments(as_ledger(working_copy, ledger))
    priced_df = priced_df.select(
        *result_columns, *named_columns(doc_no="pay_doc_no", **balance_fields(stamp))
    )
    priced_df, metrics = save_with_metrics(
        priced_df.join(pending_df.select(_PAYMENT_ID), "input_row"),
        accepted="count_if(accepted)",
    )
    accepted_df = priced_df.filter("accepted")
    rejected_df = rejected_rows(pending_df, priced_df)
    if "rejected_payments" in working_copy:
        rejected_df = rejected_df.unionByName(
            working_copy.read("rejected_payments").join(
                pending_df, _PAYMENT_ID, "left_anti"
            )
        )

    write_tasks = {
        "rejected": partial(working_copy.replace, "rejected_payments", rejected_df)
    }
    if metrics["accepted"]:
        merged_df = merge_payments(
            working_copy.read("account_ar_ap"), accepted_df
        ).drop(UPDATED)
        write_tasks["balances"] = partial(
            working_copy.replace, "account_ar_ap", merged_df
        )
        write_tasks["applied"] = partial(
            working_copy.append, "applied_payments", accepted_df.select(_PAYMENT_ID)
        )
    run_concurrently(ledger.spark, write_tasks)
    working_copy.commit()
