"""Post raw uploads to the ledger, atomically per file.

Whether a file can be posted does not depend on earlier files, so all pending files are planned as one batch.
Numbers are allocated only to files whose receipts are all ready, and a single commit publishes them together.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.findings import format_details
from cashloom.intake.uploads import (
    get_accepted_lines,
    bad_cells,
    validate_files,
    parse_uploads,
)
from cashloom.operators.joins import count_by, lookup_join, union_by_name
from cashloom.operators.ordered import running_totals
from cashloom.plans.assessment import Assessment, assess_payments
from cashloom.plans.numbering import SCOPE
from cashloom.plans.payments import GROUP
from cashloom.plans.plan import ReceiptPlan
from cashloom.plans.readiness import all_messages
from cashloom.plans.stamp import Stamp
from cashloom.posting.post import (
    PostingMode,
    Tables,
    filter_ready_receipts,
    stage_posting,
)
from cashloom.posting.working_copy import POSTED_TABLES, as_ledger, open_working_copy
from cashloom.sources.ledger import Ledger
from cashloom.sources.schemas import REFERENCE_TABLES
from cashloom.sources.scratch import save, save_all, save_with_metrics
from cashloom.sources.store import TableStore

NOTICES = "upload_notices"
ERRORS = "upload_errors"

# A payment's input_row is its file's queue position times this multiplier, plus its line number.
_FILE_ID_EXPR = 1 << 32
# Group IDs are prefixed with the file ID so that they never match across files.
_FILE_OF_GROUP = f"bigint(substring_index({GROUP}, ':', 1))"
_COUNT_COLUMNS = ("header_count", "line_count", "invoice_count", "batch_count")
RESULT_COLUMNS = ("file_id", "outcome", *_COUNT_COLUMNS, "first_doc_no", "last_doc_no")


def post_uploads(
    ledger: Ledger,
    copy_folder: str,
    stamp: Stamp,
    mode: PostingMode = PostingMode.COMMIT,
) -> DataFrame:
    """Post unprocessed uploads to the working copy, and return the notices for all files processed so far.

    A notice's ``outcome`` is the first match among ``REDELIVERED``, ``INVALID``, ``EMPTY``, ``ROLLED_BACK``
    and ``POSTED``. The working copy stores notices in ``NOTICES`` and each file's errors in ``ERRORS``. Both
    are committed with the ledger's tables, so an interrupted or repeated run never posts a file twice.
    """
    ledger.require("upload_files", *REFERENCE_TABLES, *POSTED_TABLES)
    store = open_working_copy(ledger, copy_folder)
    previous_notices = [store.read(NOTICES)] if NOTICES in store else []
    queue, queue_metrics = save_with_metrics(
        _queue_new_files(ledger["upload_files"], store), files="count(*)"
    )
    if previous_notices and not queue_metrics["files"]:
        return previous_notices[0]

    parsed = save(
        parse_uploads(
            ledger["upload_files"].join(
                queue.filter("NOT redelivered"), "file_id", "left_semi"
            )
        )
    )
    file_results = save(validate_files(parsed))
    payments = derive_columns(
        lookup_join(
            get_accepted_lines(parsed, file_results),
            queue.select("file_id", "place"),
            ["file_id"],
            "inner",
        ),
        input_row=f"place * {_FILE_ID_EXPR} + line_no",
        input_hdr_group_id=f"concat(file_id, ':', {GROUP})",
    )
    current_ledger = as_ledger(store, ledger).with_tables(payments=save(payments))
    assessment = assess_payments(current_ledger)
    errors = save(_build_error_report(parsed, file_results, assessment))
    postable = _without_failed_files(assessment, errors)
    planned_sheets = ReceiptPlan(current_ledger, stamp, batch=postable).sheets
    sheets = dict(zip(planned_sheets, save_all(*planned_sheets.values()), strict=True))

    stage_posting(filter_ready_receipts(sheets), store, mode)
    notices = _build_notices(
        queue.join(file_results, "file_id", "left"), errors, postable, sheets
    )
    if mode != PostingMode.COMMIT:
        return union_by_name([*previous_notices, notices])
    store.append_all({NOTICES: notices, ERRORS: errors})
    store.commit()
    return store.read(NOTICES)


def _queue_new_files(files: DataFrame, store: TableStore) -> DataFrame:
    """Return new files numbered by arrival in ``place``, flagging those that duplicate an earlier file's content."""
    new_files = files.select(
        "file_id",
        "file_name",
        "arrived_at",
        *named_columns(digest="sha2(content, 256)", is_new="true"),
    )
    processed = (
        [
            store.read(NOTICES).select(
                "file_id", "digest", *named_columns(is_new="false")
            )
        ]
        if NOTICES in store
        else []
    )
    new_files = save(
        new_files.join(processed[0], "file_id", "left_anti") if processed else new_files
    )
    first_by_digest = (
        union_by_name([new_files, *processed])
        .groupBy("digest")
        .agg(*named_columns(first="min(struct(is_new, arrived_at, file_id))"))
    )
    flagged = derive_columns(
        lookup_join(new_files, first_by_digest, ["digest"], nulls_match=True),
        redelivered="file_id <> first.file_id",
    )
    return running_totals(
        flagged.drop("first", "is_new"), [], ["arrived_at", "file_id"], "place"
    )


def _build_error_report(
    parsed: DataFrame, file_results: DataFrame, assessment: Assessment
) -> DataFrame:
    """Return one row per error that blocks a file from posting, with its receipt or line where applicable."""
    file_errors = derive_columns(
        file_results.filter("missing_columns <> ''"),
        message="concat('MISSING_COLUMNS:', missing_columns)",
    )
    cell_errors = derive_columns(
        bad_cells(parsed), message="concat('TYPE_MISMATCH:', column_name, '=', cell)"
    )
    receipt_errors = derive_columns(
        all_messages(assessment.receipts, assessment.payments).filter(
            "message IS NOT NULL"
        ),
        file_id=_FILE_OF_GROUP,
        line_no=f"int(input_row % {_FILE_ID_EXPR})",
        input_hdr_group_id=f"substring({GROUP}, instr({GROUP}, ':') + 1)",
    )
    return union_by_name([file_errors, cell_errors, receipt_errors]).select(
        "file_id", GROUP, "line_no", "message"
    )


def _without_failed_files(assessment: Assessment, errors: DataFrame) -> Assessment:
    failed_file_ids = errors.select("file_id").distinct()
    payments, receipts = (
        lookup_join(
            derive_columns(df, file_id=_FILE_OF_GROUP),
            failed_file_ids,
            ["file_id"],
            "left_anti",
        )
        for df in (assessment.payments, assessment.receipts)
    )
    return replace(
        assessment, payments=payments, receipts=receipts, batch_key=("file_id", *SCOPE)
    )


def _build_notices(
    files: DataFrame, errors: DataFrame, posted: Assessment, sheets: Tables
) -> DataFrame:
    headers, lines = (
        derive_columns(sheets[name], file_id=_FILE_OF_GROUP)
        for name in ("check_hdr", "check_line")
    )
    header_stats = headers.groupBy("file_id").agg(
        *named_columns(header_count="count(*)"),
        *named_columns(
            first_doc_no="min_by(doc_no, output_row_number)",
            last_doc_no="max_by(doc_no, output_row_number)",
        ),
    )
    lines_per_invoice = count_by(lines, ["file_id", "pay_user_doc", "acctno"], "lines")
    line_stats = lines_per_invoice.groupBy("file_id").agg(
        *named_columns(line_count="sum(lines)", invoice_count="count(*)")
    )
    batch_counts = count_by(
        posted.receipts.select(*posted.batch_key).distinct(), ["file_id"], "batch_count"
    )

    for summary in (
        count_by(errors, ["file_id"], "error_count"),
        header_stats,
        line_stats,
        batch_counts,
    ):
        files = files.join(summary, "file_id", "left")
    count_details = format_details(
        CHECK_HDR="header_count", CHECK_LINE="line_count", ACCOUNT_AR_AP="invoice_count"
    )
    return derive_columns(
        files.fillna(0, ["error_count", *_COUNT_COLUMNS]),
        outcome="""CASE WHEN redelivered THEN 'REDELIVERED'
                        WHEN reason IS NOT NULL THEN 'INVALID'
                        WHEN payment_count = 0 THEN 'EMPTY'
                        WHEN error_count > 0 THEN 'ROLLED_BACK'
                        ELSE 'POSTED' END""",
        notice=f"concat_ws(' ', file_name, outcome, if(error_count > 0, {format_details(ERRORS='error_count')}, {count_details}))",
    ).select(
        *RESULT_COLUMNS, "file_name", "arrived_at", "digest", "error_count", "notice"
    )
