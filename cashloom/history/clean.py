"""Extract historical receipts that pass every rule and convert them to payment input for test runs."""

from datetime import date

from pyspark.sql import DataFrame

from cashloom.errors import InvalidScopeError
from cashloom.functions.expressions import derive_columns, literal
from cashloom.functions.text import right_trimmed
from cashloom.functions.times import in_date_range
from cashloom.history.soundness import assess_receipts, assess_receipt_lines
from cashloom.ledger.parties import BANK_KEY
from cashloom.operators.joins import lookup_join
from cashloom.operators.ordered import running_totals
from cashloom.plans.lines import DISCOUNT_ACCOUNT
from cashloom.reconcile.scopes import newest_first
from cashloom.sources.exports import conform_table
from cashloom.sources.ledger import Ledger, table_path
from cashloom.sources.outputs import write_table
from cashloom.sources.schemas import PAYMENT_FIELDS
from cashloom.sources.scratch import materialize, save

RECEIPT_GROUP_EXPR = "concat('HIST_HDR_', doc_no)"
DEFAULT_COUNT = 500


def get_clean_receipts(
    ledger: Ledger,
    count: int | None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the latest ``count`` clean receipts in a date range (all if ``None``) as a saved table."""
    if count is not None and count < 1:
        raise InvalidScopeError(
            f"the number of receipts must be at least 1, not {count}"
        )
    assessed = assess_receipts(ledger, in_date_range("check_date", first_day, last_day))
    clean_receipts = assessed.filter("exclusions = ''").select(
        "doc_no", "check_date", "note", *BANK_KEY, "amount", "c_amount"
    )
    return save(
        clean_receipts
        if count is None
        else clean_receipts.orderBy(*newest_first()).limit(count)
    )


def payment_lines(receipts: DataFrame, ledger: Ledger) -> DataFrame:
    """Map the lines of clean receipts to the payment fields, without assigning an ``input_row``."""
    headers = receipts.select("doc_no", "check_date", "note", *BANK_KEY)
    return derive_columns(
        lookup_join(assess_receipt_lines(ledger), headers, ["doc_no"], "inner"),
        upload_file="'history'",
        input_hdr_group_id=RECEIPT_GROUP_EXPR,
        c_paid_amount="c_netamount",
        gl_code_disc=f"coalesce(nullif({right_trimmed('gl_code_disc')}, ''), {literal(DISCOUNT_ACCOUNT)})",
        note=f"nullif({right_trimmed('note')}, '')",
    ).select("doc_no", "line", "upload_file", *PAYMENT_FIELDS.names)


def write_clean_payments(
    ledger: Ledger,
    output: str,
    count: int = DEFAULT_COUNT,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write the latest clean receipts to the payments table in ``output``, sorted newest first, then by line."""
    lines = materialize(
        payment_lines(get_clean_receipts(ledger, count, first_day, last_day), ledger)
    )
    numbered_lines = running_totals(
        lines,
        [],
        [*newest_first(), "line", "pay_user_doc", "c_paid_amount"],
        "input_row",
    )
    return write_table(
        conform_table(numbered_lines, "payments").orderBy("input_row"),
        table_path(output, "payments"),
    )
