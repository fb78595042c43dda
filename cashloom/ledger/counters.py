"""Counters used to allocate document numbers."""

from pyspark.sql import DataFrame

from cashloom.functions.aggregates import single_distinct_value, has_multiple_values
from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.text import division_key, has_code, fallback_division_key

# Maps each role to its document category and type in the counter table.
ROLES = {
    "CHECK_DOC_NO": ("CHECK", "D"),
    "R2_CHECK_NO": ("R2", "D"),
    "ACRN_CHECK_COUNTER": ("ACRN", "D"),
    "BC_BATCH_NO": ("BC", "D"),
    "R2_LINE_NO": ("R2", "L"),
}
BATCH_ROLE = "BC_BATCH_NO"
LINE_ROLE = "R2_LINE_NO"
HEADER_ROLES = tuple(role for role in ROLES if role != LINE_ROLE)

COUNTER_KEY = ("role", "companyno", "division_key")
STORED, OVERRIDDEN = "DB", "EXCEL_MOCK"

IS_LIVE = has_code("snapshot_label", "LIVE")
_ROLE_CASES = (
    f"WHEN {has_code('doc_category', category)} AND {has_code('doc_type', doc_type)} THEN '{role}'"
    for role, (category, doc_type) in ROLES.items()
)
ROLE_EXPR = f"CASE {' '.join(_ROLE_CASES)} END"


def get_role_rows(counter_rows: DataFrame, snapshot: str = "LIVE") -> DataFrame:
    """Return the rows of a snapshot that map to a role, with the counter key columns added."""
    snapshot_rows = counter_rows.filter(has_code("snapshot_label", snapshot))
    return derive_columns(
        snapshot_rows, role=ROLE_EXPR, division_key=division_key("division")
    ).filter("role IS NOT NULL")


def get_live_counters(counter_rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per live counter. The value is null if the duplicates conflict."""
    value_expr = "coalesce(counter, 0)"
    return (
        get_role_rows(counter_rows)
        .groupBy(*COUNTER_KEY)
        .agg(
            *named_columns(
                counter_value=single_distinct_value(value_expr),
                source_row_count="count(*)",
                conflicting=has_multiple_values(value_expr),
                counter_source=f"'{STORED}'",
            )
        )
    )


def resolve_scope_counters(counters: DataFrame) -> DataFrame:
    """Resolve the document number counter for each role and scope (``companyno``, ``scope_division``).

    The null and blank divisions fall back to each other when only one of them has a counter.
    A conflicting counter is never used and does not trigger the fallback.
    """
    candidates = derive_columns(
        counters,
        scope_division=f"explode(array(division_key, {fallback_division_key('division_key')}))",
    )
    counter_struct = (
        "struct(division_key, counter_value, counter_source, source_row_count)"
    )
    resolved = (
        candidates.filter("companyno IS NOT NULL AND scope_division IS NOT NULL")
        .groupBy("role", "companyno", "scope_division")
        .agg(
            *named_columns(
                counter=f"max_by({counter_struct}, division_key = scope_division)"
            )
        )
    )
    return resolved.select("role", "companyno", "scope_division", "counter.*").filter(
        "counter_value IS NOT NULL"
    )
