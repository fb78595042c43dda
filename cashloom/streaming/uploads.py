"""Streaming upload processing. Each ``(batch, store)`` function handles one micro-batch."""

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import first_non_null, total
from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.text import standard
from cashloom.intake.uploads import get_accepted_lines, validate_files, parse_uploads
from cashloom.ledger.keys import INVOICE_KEY, get_keyed_invoices
from cashloom.operators.joins import count_by, semi_join, lookup_join
from cashloom.plans.payments import GROUP, IS_PAYMENT, standard_payments
from cashloom.plans.receipts import ENTERED_FIELDS
from cashloom.sources.scratch import materialize, save
from cashloom.sources.store import TableStore

_FIRST_VALUES = ("bank_id", "check_date")
_NOTICE = """if(reason IS NULL,
    concat(file_name, ' processed: ', payment_count, ' payments, ', dropped_count, ' lines dropped'),
    concat(file_name, ' failed: ', reason, ' ', coalesce(concat('at line ', failing_line), missing_columns)))"""


def route_uploads(files: DataFrame, store: TableStore, balances: DataFrame) -> None:
    """Route each file to ``processed`` or ``error``, and append the accepted ``payments`` and per-file ``notices``."""
    parsed = save(parse_uploads(files))
    invoice_number = named_columns(invoice_number="nullif(pay_user_doc, '')")
    payments = parsed.filter(IS_PAYMENT).select(
        "file_id", "line_no", "acctno", *invoice_number
    )
    invoice_counts = count_by(
        semi_join(get_keyed_invoices(balances), payments, INVOICE_KEY),
        INVOICE_KEY,
        "copies",
    )
    unmatched = (
        lookup_join(
            payments, invoice_counts.filter("copies = 1"), INVOICE_KEY, "left_anti"
        )
        .groupBy("file_id")
        .agg(*named_columns(first_unknown_line="min(line_no)"))
    )
    validation_results = derive_columns(
        validate_files(parsed).join(unmatched, "file_id", "left"),
        payment_count="if(reason IS NULL, payment_count, NULL)",
        failing_line="coalesce(first_bad_line, first_unknown_line)",
        reason="coalesce(reason, if(first_unknown_line IS NULL, NULL, 'REFERENCE_NOT_FOUND'))",
    )
    results_with_names = files.select("file_id", "file_name").join(
        validation_results, "file_id"
    )
    notices = materialize(
        results_with_names.select(
            *"file_id file_name reason missing_columns payment_count dropped_count failing_line".split(),
            *named_columns(
                folder="if(reason IS NULL, 'PROCESSED', 'ERROR')", notice=_NOTICE
            ),
        )
    )
    store.append_all(
        {
            "processed": files.join(
                notices.filter("reason IS NULL"), "file_id", "left_semi"
            ),
            "error": files.join(
                notices.filter("reason IS NOT NULL"), "file_id", "left_semi"
            ),
            "payments": get_accepted_lines(parsed, notices),
            "notices": notices,
        }
    )


def receipt_parts(rows: DataFrame) -> DataFrame:
    """Compute partial aggregates per new receipt and upload file that can be merged across files.

    State is kept per file because a distinct count of a receipt's files cannot be maintained in
    fixed-size state.
    """
    agg_exprs = {
        "payment_count": "count(*)",
        "c_amount": total("c_paid_amount"),
        "last_upload": "max(uploaded_at)",
    }
    for name in _FIRST_VALUES:
        agg_exprs |= {
            name: first_non_null(name),
            f"{name}_row": f"min(if({name} IS NULL, NULL, input_row))",
        }
    for name, value in ENTERED_FIELDS.items():
        agg_exprs |= {
            f"least_{name.lower()}": f"min({value})",
            f"greatest_{name.lower()}": f"max({value})",
        }
    payments = derive_columns(
        standard_payments(rows), upload_file=standard("upload_file")
    )
    return payments.groupBy(GROUP, "upload_file").agg(*named_columns(**agg_exprs))


def assemble_receipts(parts: DataFrame, store: TableStore) -> None:
    """Upsert the changed ``receipt_parts`` and recompute the affected rows of ``receipts``."""
    changed_parts = store.upsert("receipt_parts", parts, [GROUP, "upload_file"])
    consistency_checks = (
        f"min(least_{name.lower()}) <=> max(greatest_{name.lower()})"
        for name in ENTERED_FIELDS
    )
    receipts = (
        store.read_matching("receipt_parts", changed_parts, [GROUP])
        .groupBy(GROUP)
        .agg(
            *named_columns(
                payment_count="sum(payment_count)",
                file_count="count(*)",
                c_amount=total("c_amount"),
                **{name: f"min_by({name}, {name}_row)" for name in _FIRST_VALUES},
                consistent=" AND ".join(consistency_checks),
                last_upload="max(last_upload)",
            )
        )
    )
    store.upsert("receipts", receipts, [GROUP])


def register_uploads(files: DataFrame, store: TableStore) -> None:
    """Append each file's content hash to ``register`` and upsert the earliest file per hash into ``originals``."""
    digest = named_columns(digest="unhex(sha2(content, 256))")
    candidates = store.append(
        "register", files.select("file_id", "arrived_at", *digest)
    )
    if "originals" in store:
        candidates = candidates.unionByName(
            store.read_matching("originals", candidates, ["digest"])
        )
    earliest = candidates.groupBy("digest").agg(
        *named_columns(earliest="min(struct(arrived_at, file_id))")
    )
    store.upsert("originals", earliest.select("digest", "earliest.*"), ["digest"])


def find_redeliveries(store: TableStore) -> DataFrame:
    """Map each registered file to its original: the earliest with the same content, even if ingested late."""
    originals = store.read("originals").select(
        "digest", *named_columns(original_file_id="file_id")
    )
    files = lookup_join(store.read("register"), originals, ["digest"])
    return files.select(
        "file_id",
        "original_file_id",
        *named_columns(is_redelivery="file_id <> original_file_id"),
    )
