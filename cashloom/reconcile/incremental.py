"""Incrementally update header validation results by revalidating only changed receipts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from cashloom.functions.expressions import literal, named_columns
from cashloom.ledger.keys import RECEIPT_KEY, with_header_keys
from cashloom.operators.joins import count_by, lookup_join, union_by_name
from cashloom.reconcile.headers import check_headers
from cashloom.sources.ledger import Ledger
from cashloom.sources.scratch import save, save_with_metrics
from cashloom.sources.store import TableStore

RESULTS_TABLE = "header_verdicts"
LOOK_BACK = timedelta(days=31)

_SEEN_CHANGES_TABLE = "seen_changes"
# A change is identified by its receipt key, audit timestamp and the number of rows with that timestamp.
_CHANGE_COLUMNS = (*RECEIPT_KEY, "changed_at", "row_count")


def revalidate(
    ledger: Ledger,
    store: TableStore,
    initial_watermark: datetime,
    run_time: datetime,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Revalidate receipts changed since the last run, upsert their results into ``RESULTS_TABLE`` and return them.

    The first run starts from ``initial_watermark``. To handle late-arriving rows, each run also records the
    changes it saw from ``look_back`` before its starting watermark onward, and the next run revalidates any
    change in its own window that has not been recorded.

    The watermark advances to the latest change up to ``run_time``, so future-dated rows cannot cause missed
    changes. It is committed with the results, so an interrupted run neither loses nor duplicates updates.
    """
    watermark = (
        datetime.fromisoformat(store.notes["last_run"])
        if "last_run" in store.notes
        else initial_watermark
    )
    ledger.require("check_hdr", "check_line")
    headers = with_header_keys(ledger["check_hdr"])
    lines = with_header_keys(ledger["check_line"])

    cutoff = literal(watermark - look_back)
    audit_times = union_by_name(
        df.select(*RECEIPT_KEY, "added_dte", "updated_dte") for df in (headers, lines)
    )
    changes = audit_times.filter(
        f"added_dte > {cutoff} OR updated_dte > {cutoff}"
    ).select(
        *RECEIPT_KEY, *named_columns(changed_at="greatest(added_dte, updated_dte)")
    )
    next_watermark = f"greatest(max(if(changed_at <= {literal(run_time)}, changed_at, NULL)), {literal(watermark)})"
    recent_changes, metrics = save_with_metrics(
        count_by(changes, changes.columns, "row_count"),
        latest=f"string({next_watermark})",
    )
    if _SEEN_CHANGES_TABLE in store:
        new_changes = lookup_join(
            recent_changes,
            store.read(_SEEN_CHANGES_TABLE),
            _CHANGE_COLUMNS,
            "left_anti",
        )
    else:
        new_changes = recent_changes.filter(f"changed_at > {literal(watermark)}")

    last_changes = recent_changes.groupBy(*RECEIPT_KEY).agg(
        *named_columns(last_change="max(changed_at)")
    )
    changed_receipts = save(
        last_changes.join(
            new_changes.select(*RECEIPT_KEY).distinct(), list(RECEIPT_KEY)
        )
    )
    checked_headers = check_headers(
        *(
            lookup_join(df, changed_receipts, RECEIPT_KEY, "left_semi")
            for df in (headers, lines)
        )
    )
    results = lookup_join(checked_headers, changed_receipts, RECEIPT_KEY).select(
        *RECEIPT_KEY, "last_change", "status"
    )
    upserted = store.upsert(RESULTS_TABLE, results, RECEIPT_KEY)
    store.replace(_SEEN_CHANGES_TABLE, recent_changes)
    store.commit(last_run=metrics["latest"])
    return upserted
