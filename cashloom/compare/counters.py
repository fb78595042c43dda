"""Compare the counter values expected by saved plans with the current counters."""

from pyspark.sql import DataFrame

from cashloom.compare.cells import (
    ROW_COLUMNS,
    Tolerances,
    compare_cells,
    pack_stored_values,
)
from cashloom.compare.saved_plans import COUNTER_SHEET, cell_state, first_cell
from cashloom.functions.aggregates import single_distinct_value, has_multiple_values
from cashloom.functions.cells import read_whole_number
from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.findings import format_details
from cashloom.functions.text import BLANK_KEY, NULL_KEY, has_code, standard, trimmed
from cashloom.ledger.counters import COUNTER_KEY, get_role_rows
from cashloom.operators.joins import lookup_join
from cashloom.sources.schemas import columns

# Counter update columns that can be verified against the counter table.
_COMPARABLE_COLUMNS = columns(
    "doc_category doc_type companyno:long division counter_after:long source_row_count:long"
)


def compare_counters(plan_rows_df: DataFrame, counters_df: DataFrame) -> DataFrame:
    """Join each planned counter update to its current counter and assign a ``status``.

    The plan records the exact counter it used, so null and blank are treated as distinct join key values.
    """
    planned_df = derive_columns(
        plan_rows_df.filter(has_code("sheet", COUNTER_SHEET)),
        **{
            f"{name}_cell": first_cell(name.upper())
            for name in ("role", "companyno", "division", "counter_after")
        },
    ).select(
        *"plan_row_id plan_file output_row_number cells".split(),
        *named_columns(
            role=standard("role_cell.value"),
            companyno=read_whole_number("companyno_cell.value"),
            counter_after=read_whole_number("counter_after_cell.value"),
            division_key=f"""CASE {cell_state("division_cell")} WHEN 'NULL' THEN '{NULL_KEY}'
                             WHEN 'VALUE' THEN {trimmed("division_cell.value")} ELSE '{BLANK_KEY}' END""",
        ),
    )
    stored_df = (
        get_role_rows(counters_df)
        .groupBy(*COUNTER_KEY)
        .agg(
            *named_columns(
                stored_count="count(*)",
                stored_counter=single_distinct_value("counter"),
                conflicting=has_multiple_values("counter"),
                **{
                    name: f"min({name})"
                    for name in ("doc_category", "doc_type", "division")
                },
            )
        )
    )
    return derive_columns(
        lookup_join(planned_df, stored_df, COUNTER_KEY, counts=["stored_count"]),
        status="""CASE WHEN stored_count = 0 THEN 'ROW_NOT_FOUND'
                       WHEN conflicting THEN 'ROW_NOT_UNIQUE'
                       WHEN counter_after = stored_counter THEN 'MATCH'
                       ELSE 'MISMATCH' END""",
    )


def compare_counter_cells(compared_df: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Compare the output of ``compare_counters`` cell by cell, in the same format as the ledger sheets."""
    stored_df = derive_columns(
        compared_df, counter_after="stored_counter", source_row_count="stored_count"
    )
    joined_df = derive_columns(
        stored_df,
        sheet=literal(COUNTER_SHEET),
        record_key=format_details(
            ROLE="role", COMPANYNO="companyno", DIVISION="division_key"
        ),
        stored=f"if(NOT conflicting, {pack_stored_values(_COMPARABLE_COLUMNS)}, NULL)",
    )
    return compare_cells(
        joined_df.select(*ROW_COLUMNS, "cells", "stored"),
        {COUNTER_SHEET: _COMPARABLE_COLUMNS},
        tolerances,
    )
