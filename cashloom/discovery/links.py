"""Analyze the relationships between the ledger's tables.

The two sides of a relationship are unioned and grouped by key instead of being joined. This takes a
single shuffle of partially aggregated rows, regardless of duplicate keys on either side.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from cashloom.functions.expressions import literal, named_columns
from cashloom.functions.text import standard, standardize_currency
from cashloom.functions.times import seconds_after
from cashloom.ledger.keys import (
    BALANCE_KEY,
    IS_INVOICE_LINE,
    IS_INVOICE_ROW,
    IS_STANDARD_HEADER,
    RECEIPT_KEY,
    get_keyed_balances,
    with_header_keys,
    with_line_keys,
)
from cashloom.ledger.parties import BANK_KEY, CUSTOMER_KEY, IS_CUSTOMER
from cashloom.operators.joins import union_by_name
from cashloom.reconcile.balances import POSTING_SECONDS
from cashloom.sources.ledger import Ledger

# A sketch retains 2 ** 14 hashes, which keeps its standard error below one percent.
_SKETCH_BITS = 14


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the rows per key on each side, as ``left_rows`` and ``right_rows``."""
    unioned = union_by_name(
        [
            left.selectExpr(*keys, "true AS is_left"),
            right.selectExpr(*keys, "false AS is_left"),
        ]
    )
    return unioned.groupBy(*keys).agg(
        *named_columns(
            left_rows="count_if(is_left)", right_rows="count_if(NOT is_left)"
        )
    )


def _link_stats_expr(
    name: str, source_count: str = "left_rows", target_count: str = "right_rows"
) -> str:
    def count_source_rows(condition: str) -> str:
        return f"coalesce(sum(if({target_count} {condition}, {source_count}, 0)), 0)"

    return f"""struct('{name}' AS link, {count_source_rows("= 0")} AS no_match, {count_source_rows("= 1")} AS one_match,
                      {count_source_rows("> 1")} AS many_matches,
                      coalesce(max(if({source_count} > 0, {target_count}, 0)), 0) AS max_matches)"""


def check_referential_integrity(ledger: Ledger) -> DataFrame:
    """Count the source rows that match zero, one or multiple target rows for each relationship."""

    def compute_link_stats(
        left: DataFrame, right: DataFrame, keys: Sequence[str], *stats_exprs: str
    ) -> DataFrame:
        return _count_rows_per_key(left, right, keys).selectExpr(
            f"inline(array({', '.join(stats_exprs)}))"
        )

    def select_bank_keys(df: DataFrame, currency: str) -> DataFrame:
        return df.select(
            *named_columns(
                bank_id=standard("bank_id"),
                account_currency=standardize_currency(currency),
            )
        )

    def select_customer_keys(df: DataFrame) -> DataFrame:
        return df.select(
            *named_columns(acctno=standard("acctno"), subc=standard("subc"))
        )

    headers = ledger["check_hdr"]
    lines = ledger["check_line"]
    balances = ledger["account_ar_ap"]
    receipts = headers.filter(IS_STANDARD_HEADER)
    invoice_lines = with_line_keys(lines.filter(IS_INVOICE_LINE))
    banks = select_bank_keys(ledger["banks_accounts"], "curency_base")
    customers = select_customer_keys(ledger["custvend"].filter(IS_CUSTOMER))
    line_header_exprs = _link_stats_expr("LINE_HEADER"), _link_stats_expr(
        "HEADER_LINE", "right_rows", "left_rows"
    )
    return union_by_name(
        [
            compute_link_stats(
                with_line_keys(lines),
                with_header_keys(headers),
                RECEIPT_KEY,
                *line_header_exprs,
            ),
            compute_link_stats(
                invoice_lines,
                get_keyed_balances(balances),
                BALANCE_KEY,
                _link_stats_expr("LINE_BALANCE"),
            ),
            compute_link_stats(
                balances.filter(IS_INVOICE_ROW),
                ledger["inv_hdr"],
                ["doc_no"],
                _link_stats_expr("INVOICE_INV_HDR"),
            ),
            compute_link_stats(
                select_bank_keys(receipts, "account_currency"),
                banks,
                BANK_KEY,
                _link_stats_expr("HEADER_BANK"),
            ),
            compute_link_stats(
                select_customer_keys(receipts),
                customers,
                CUSTOMER_KEY,
                _link_stats_expr("HEADER_CUSTOMER"),
            ),
        ]
    )


def _count_keys_by_time_order(
    table_pair: str, keys: Sequence[str], agg_func: str, *dfs: DataFrame
) -> DataFrame:
    """Count keys by the order of their ``first`` and ``second`` timestamps, each aggregated with ``agg_func``."""
    gaps = (
        union_by_name(dfs)
        .groupBy(*keys)
        .agg(
            *named_columns(
                gap=seconds_after(f"{agg_func}(second)", f"{agg_func}(first)")
            )
        )
    )
    return gaps.select(
        *named_columns(
            table_pair=literal(table_pair),
            first_earlier="count_if(gap > 0)",
            same_time="count_if(gap = 0)",
            second_earlier="count_if(gap < 0)",
            within_two_minutes=f"count_if(abs(gap) <= {POSTING_SECONDS})",
        )
    )


def summarize_write_order(ledger: Ledger) -> DataFrame:
    """Count how often a header precedes its first line, and an invoice's last line precedes its balance update."""
    lines = with_line_keys(ledger["check_line"])
    header_added = with_header_keys(ledger["check_hdr"]).select(
        *RECEIPT_KEY, *named_columns(first="added_dte")
    )
    line_added = lines.select(*RECEIPT_KEY, *named_columns(second="added_dte"))
    invoice_paid = lines.select(*BALANCE_KEY, *named_columns(first="added_dte"))
    balance_updated = get_keyed_balances(ledger["account_ar_ap"]).select(
        *BALANCE_KEY, *named_columns(second="updated_dte")
    )
    return union_by_name(
        [
            _count_keys_by_time_order(
                "HEADER_LINE", RECEIPT_KEY, "min", header_added, line_added
            ),
            _count_keys_by_time_order(
                "LINE_BALANCE", BALANCE_KEY, "max", invoice_paid, balance_updated
            ),
        ]
    )


def estimate_key_overlaps(
    ledger: Ledger, key_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct counts and Jaccard similarity for each pair of integer key columns.

    Every column is aggregated into a mergeable theta sketch in one scan, so the keys are never shuffled.
    """
    qualified_names = sorted(
        f"{table}.{column}"
        for table, columns in key_columns.items()
        for column in columns
    )
    aliases = {name: f"sketch_{index}" for index, name in enumerate(qualified_names)}

    def build_sketches(table: str) -> DataFrame:
        sketch_exprs = {
            aliases[f"{table}.{name}"]: f"theta_sketch_agg({name}, {_SKETCH_BITS})"
            for name in key_columns[table]
        }
        return ledger[table].select(*named_columns(**sketch_exprs))

    sketch_columns = named_columns(
        **{column: f"any_value({column}, true)" for column in aliases.values()}
    )
    sketches = union_by_name(map(build_sketches, key_columns)).select(*sketch_columns)

    pairs = [
        f"'{left}', '{right}', {aliases[left]}, {aliases[right]}"
        for left, right in combinations(qualified_names, 2)
    ]
    intersection_size = "theta_sketch_estimate(theta_intersection(a, b))"
    union_size = f"theta_sketch_estimate(theta_union(a, b, {_SKETCH_BITS}))"
    return sketches.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (left_column, right_column, a, b)"
    ).select(
        "left_column",
        "right_column",
        *named_columns(
            left_distinct="theta_sketch_estimate(a)",
            right_distinct="theta_sketch_estimate(b)",
            overlap=f"least(1D, coalesce(try_divide({intersection_size}, {union_size}), 0D))",
        ),
    )
