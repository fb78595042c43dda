"""Post the ready receipts of a saved plan, using the plan's amounts and document numbers as is."""

from enum import StrEnum

from pyspark.sql import DataFrame

from cashloom.errors import JobRejectedError, ReadBackMismatchError, StalePlanError
from cashloom.functions.aggregates import total
from cashloom.functions.expressions import (
    derive_columns,
    literal,
    named_columns,
    quoted,
)
from cashloom.functions.numbers import MONEY, exact_subtract, exact_add, within
from cashloom.functions.text import division_key
from cashloom.ledger.counters import (
    COUNTER_KEY,
    IS_LIVE,
    ROLE_EXPR,
    get_role_rows,
    get_live_counters,
)
from cashloom.operators.joins import lookup_join, union_by_name
from cashloom.operators.merging import find_checksum_mismatches, fingerprint
from cashloom.plans.payments import GROUP
from cashloom.plans.plan import read_plan
from cashloom.posting.balances import UPDATED, merge_payments
from cashloom.posting.working_copy import POSTED_TABLES, open_working_copy
from cashloom.reconcile.headers import LINE_SUMS
from cashloom.sources.exports import align_to_schema
from cashloom.sources.ledger import Ledger
from cashloom.sources.local import local_table
from cashloom.sources.outputs import run_concurrently
from cashloom.sources.store import TableStore

type Tables = dict[str, DataFrame]


class PostingMode(StrEnum):
    """Execution mode for a posting run."""

    DRY_RUN = "dry-run"
    """Validate the plan against the working copy and count the changes without writing them."""
    TEST = "test"
    """Also write the changes and read them back, but do not commit them."""
    COMMIT = "commit"
    """Commit all four tables atomically."""


def post_plan(
    ledger: Ledger,
    plan_dir: str,
    working_copy_dir: str,
    mode: PostingMode = PostingMode.COMMIT,
) -> DataFrame:
    """Post a plan to the working copy at ``working_copy_dir`` and return row and change counts per table.

    Changes are only visible after the final commit, which also records the plan ID. An interrupted run is
    therefore safe to retry, and rerunning an already posted plan just returns its recorded counts.
    """
    plan = filter_ready_receipts(read_plan(ledger.spark, plan_dir))
    working_copy = open_working_copy(ledger, working_copy_dir)
    plan_id = fingerprint(
        plan["check_line"].select(
            "input_row", "doc_no", "line", "pay_doc_no", "c_netamount"
        )
    )
    posted_plan_ids = working_copy.notes.get("posted_plans", [])

    if plan_id not in posted_plan_ids:
        counts_df = stage_posting(plan, working_copy, mode)
        if mode != PostingMode.COMMIT:
            return counts_df
        working_copy.append(
            "postings", derive_columns(counts_df, plan_id=literal(plan_id))
        )
        working_copy.commit(posted_plans=[*posted_plan_ids, plan_id])

    return (
        working_copy.read("postings")
        .filter(f"plan_id = {literal(plan_id)}")
        .drop("plan_id")
    )


def stage_posting(
    plan: Tables, working_copy: TableStore, mode: PostingMode
) -> DataFrame:
    """Stage the output of ``filter_ready_receipts`` according to ``mode`` and count the changes, without committing.

    New rows are aligned to the working copy's schemas, and updated rows keep all their columns.
    """
    current_tables = {table: working_copy.read(table) for table in POSTED_TABLES}
    _validate_plan(plan, current_tables["counterstbl"])
    inserts = {
        table: align_to_schema(plan[table], current_tables[table].schema)
        for table in ("check_hdr", "check_line")
    }
    changes = inserts | {
        "account_ar_ap": merge_payments(
            current_tables["account_ar_ap"], plan["arap_update"]
        ),
        "counterstbl": _advance_counters(
            current_tables["counterstbl"], plan["counter_update"]
        ),
    }
    if mode != PostingMode.DRY_RUN:
        changes = _write(changes, working_copy)
        _verify_posting(changes, plan | inserts)
    return _count_changes(current_tables, changes)


def filter_ready_receipts(plan: Tables) -> Tables:
    """Filter a plan's sheets to the rows for receipts that are ready to post."""
    counters_df = derive_columns(
        plan["counter_update"].filter("ready_receipts > 0"),
        division_key=division_key("division"),
    )
    sheet_names = ("check_hdr", "check_line", "arap_update")
    return {
        name: plan[name].filter("ready_to_insert = 'Y'") for name in sheet_names
    } | {"counter_update": counters_df}


def _unbalanced_headers(plan: Tables) -> DataFrame:
    """Return headers whose totals do not match the sums of their lines, e.g. after a manual edit.

    The join key is the group ID, because two companies' counters can issue the same ``doc_no``.
    """
    sum_exprs = {
        f"expected_{column}": total(amount) for column, amount in LINE_SUMS.items()
    }
    headers_df = plan["check_hdr"].join(
        plan["check_line"].groupBy(GROUP).agg(*named_columns(**sum_exprs)),
        GROUP,
        "left",
    )
    is_balanced = " AND ".join(
        within(exact_subtract(column, f"expected_{column}")) for column in LINE_SUMS
    )
    return headers_df.filter(f"NOT ({is_balanced})").select("doc_no")


def _stale_counters(plan: Tables, counters_df: DataFrame) -> DataFrame:
    live_counters_df = get_live_counters(counters_df).select(
        *COUNTER_KEY, "counter_value"
    )
    planned_df = lookup_join(plan["counter_update"], live_counters_df, COUNTER_KEY)
    return planned_df.filter("counter_value IS NULL OR counter_value > counter_before")


def _validate_plan(plan: Tables, counters_df: DataFrame) -> None:
    checks = {
        "counter": _stale_counters(plan, counters_df).first,
        "header": _unbalanced_headers(plan).first,
    }
    violations = run_concurrently(counters_df.sparkSession, checks)
    if counter := violations["counter"]:
        raise StalePlanError(
            f"counter {counter.role} of company {counter.companyno} has moved past the plan or is gone"
        )
    if header := violations["header"]:
        raise JobRejectedError(
            f"planned header {header.doc_no} does not agree with its lines"
        )


def _advance_counters(counters_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Advance counters past all allocated numbers, including those of receipts that are not ready, to prevent reuse."""
    keyed_df = derive_columns(
        counters_df,
        _role=f"if({IS_LIVE}, {ROLE_EXPR}, NULL)",
        _division=division_key("division"),
    )
    new_values_df = updates_df.select(
        "companyno",
        *named_columns(_role="role", _division="division_key", _after="counter_after"),
    )
    merged_df = lookup_join(
        keyed_df, new_values_df, ["_role", "companyno", "_division"]
    )
    merged_df = derive_columns(
        merged_df,
        counter="coalesce(_after, counter)",
        **{UPDATED: "_after IS NOT NULL"},
    )
    return merged_df.select(*map(quoted, counters_df.columns), UPDATED)


def _write(changes: Tables, working_copy: TableStore) -> Tables:
    """Write the headers first, then the dependent tables, and return the changes read back from storage."""
    headers_df = working_copy.append("check_hdr", changes["check_hdr"])
    return {"check_hdr": headers_df} | run_concurrently(
        working_copy.spark,
        {
            "check_line": lambda: working_copy.append(
                "check_line", changes["check_line"]
            ),
            "account_ar_ap": lambda: working_copy.replace(
                "account_ar_ap", changes["account_ar_ap"], hidden=[UPDATED]
            ),
            "counterstbl": lambda: working_copy.replace(
                "counterstbl", changes["counterstbl"], hidden=[UPDATED]
            ),
        },
    )


def _planned_balances(updates_df: DataFrame) -> DataFrame:
    """Return each invoice's expected paid totals: the totals at planning time plus all its ready payments."""

    def build_total_expr(total_column: str, amount_column: str) -> str:
        opening_total = f"min({exact_subtract(total_column, amount_column)})"
        return f"CAST({exact_add(opening_total, total(amount_column))} AS {MONEY})"

    totals = named_columns(
        paid_total=build_total_expr("paid_total", "netamount"),
        c_paid_total=build_total_expr("c_paid_total", "c_netamount"),
    )
    return (
        updates_df.groupBy("doc_no", "user_doc", "acctno").agg(*totals).drop("user_doc")
    )


def _verify_posting(written_tables: Tables, plan: Tables) -> None:
    """Raise if the written data differs from the plan. This also detects invoices paid or deleted since planning."""
    expected_balances_df = _planned_balances(plan["arap_update"])
    comparisons = {
        "check_hdr": (written_tables["check_hdr"], plan["check_hdr"]),
        "check_line": (written_tables["check_line"], plan["check_line"]),
        "account_ar_ap": (
            written_tables["account_ar_ap"]
            .filter(UPDATED)
            .select(*expected_balances_df.columns),
            expected_balances_df,
        ),
        "counterstbl": (
            get_role_rows(written_tables["counterstbl"].filter(UPDATED))
            .select(*COUNTER_KEY, "counter")
            .distinct(),
            plan["counter_update"].select(*COUNTER_KEY, "counter_after"),
        ),
    }
    if mismatched_tables := find_checksum_mismatches(comparisons):
        raise ReadBackMismatchError(
            f"nothing was posted: {', '.join(mismatched_tables)} would differ from the plan"
        )


def _count_changes(current_tables: Tables, changes: Tables) -> DataFrame:
    """Count the inserted and updated rows per table, and its total rows before and after posting.

    ``changes`` holds all rows for updated tables, but only the new rows for append-only tables.
    """

    def flag_rows(table: str, df: DataFrame, **flags: str) -> DataFrame:
        return df.select(*named_columns(table_name=literal(table), **flags))

    flagged_dfs = []
    for table, df in changes.items():
        if UPDATED in df.columns:
            flagged_dfs.append(
                flag_rows(table, current_tables[table], rows_before="true")
            )
            flagged_dfs.append(
                flag_rows(table, df, rows_updated=UPDATED, rows_after="true")
            )
        else:
            flagged_dfs.append(
                flag_rows(
                    table, current_tables[table], rows_before="true", rows_after="true"
                )
            )
            flagged_dfs.append(
                flag_rows(table, df, rows_inserted="true", rows_after="true")
            )
    table_names_df = local_table(
        flagged_dfs[0].sparkSession, [[table] for table in changes], "table_name string"
    )
    count_exprs = {
        name: f"count_if({name})"
        for name in ("rows_before", "rows_inserted", "rows_updated", "rows_after")
    }
    return (
        union_by_name([table_names_df, *flagged_dfs])
        .groupBy("table_name")
        .agg(*named_columns(**count_exprs))
    )
