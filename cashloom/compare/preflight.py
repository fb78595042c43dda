"""Validate saved plans before posting, for internal consistency and against the database catalog."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, TimestampNTZType

from cashloom.compare.saved_plans import LEDGER_SHEETS, cell_state
from cashloom.functions.aggregates import total
from cashloom.functions.cells import read_number, read_time, read_whole_number
from cashloom.functions.expressions import (
    derive_columns,
    literal,
    literals,
    map_codes,
    named_columns,
)
from cashloom.functions.findings import concat_matching_names
from cashloom.functions.numbers import (
    FACTOR_TOLERANCE,
    beyond,
    exact_subtract,
    zero_if_null,
    safe_divide,
)
from cashloom.functions.text import filled, has_code, right_trimmed, standard
from cashloom.operators.joins import lookup_join
from cashloom.plans.readiness import REQUIRED_HEADER_FIELDS
from cashloom.reconcile.headers import FACTORS, IDENTITIES, LINE_SUMS
from cashloom.sources.layouts import SHEET_LAYOUTS
from cashloom.sources.scratch import save

_PLANNED_RECEIPT_KEY = ("plan_file", "doc_no")


def _extract_sheet_fields(
    plan_rows_df: DataFrame, sheet: str, fields: Iterable[str]
) -> DataFrame:
    """Return a sheet's rows with each field parsed from its first matching cell, or null if empty or unparseable."""
    sheet_df = derive_columns(
        plan_rows_df.filter(has_code("sheet", sheet)),
        names=f"transform(cells, c -> {standard('c.name')})",
    )
    cell_exprs = {
        name: f"get(cells, int(array_position(names, '{name.upper()}')) - 1)"
        for name in fields
    }
    extracted_df = sheet_df.select(
        "plan_row_id",
        "doc_no",
        *named_columns(plan_file=standard("plan_file"), **cell_exprs),
    )

    def parse_value(name: str) -> str:
        match SHEET_LAYOUTS[sheet.lower()].schema[name].dataType:
            case NumericType():
                return read_number(f"{name}.value")
            case TimestampNTZType():
                return read_time(f"{name}.value")
        return f"{name}.value"

    return derive_columns(
        extracted_df,
        **{
            name: f"if({cell_state(name)} = 'VALUE', {parse_value(name)}, NULL)"
            for name in cell_exprs
        },
    )


def check_saved_headers(plan_rows_df: DataFrame) -> DataFrame:
    """Return each saved header with its ``missing_fields``, differences from its line totals, and ``failed_checks``.

    Lines are joined on plan file and document number. The ten consistency checks treat empty cells as 0, and
    factor checks pass when the receipt amount is within tolerance of zero.
    """
    fields = dict.fromkeys([*REQUIRED_HEADER_FIELDS, *IDENTITIES])
    headers_df = _extract_sheet_fields(
        plan_rows_df, "CHECK_HDR", (name for name in fields if name != "doc_no")
    )
    sum_exprs = {
        f"expected_{column}": total(amount) for column, amount in LINE_SUMS.items()
    }
    lines_df = _extract_sheet_fields(plan_rows_df, "CHECK_LINE", LINE_SUMS.values())
    totals_df = lines_df.groupBy(*_PLANNED_RECEIPT_KEY).agg(
        *named_columns(line_count="count(*)", **sum_exprs)
    )

    def fails_check(column: str) -> str:
        if column in FACTORS:
            deviation = f"{zero_if_null(column)} - {safe_divide(zero_if_null(FACTORS[column]), 'amount')}"
            return f"{beyond('amount')} AND {beyond(deviation, FACTOR_TOLERANCE)}"
        expected_column = (
            f"expected_{column}" if column in LINE_SUMS else column.replace("net", "")
        )
        return beyond(
            exact_subtract(zero_if_null(column), zero_if_null(expected_column))
        )

    return lookup_join(
        headers_df, totals_df, _PLANNED_RECEIPT_KEY, counts=["line_count"]
    ).select(
        "plan_row_id",
        "doc_no",
        "line_count",
        *named_columns(
            missing_fields=concat_matching_names(
                {name.upper(): f"{name} IS NULL" for name in REQUIRED_HEADER_FIELDS}
            ),
            **{
                f"{column}_diff": exact_subtract(
                    column, zero_if_null(f"expected_{column}")
                )
                for column in LINE_SUMS
            },
            failed_checks=concat_matching_names(
                {column.upper(): fails_check(column) for column in IDENTITIES}
            ),
            status="if(missing_fields = '' AND failed_checks = '', 'PASS', 'FAIL')",
        ),
    )


def _get_declared_columns(catalog_df: DataFrame) -> DataFrame:
    """Return the ``data_type`` and ``max_length`` of each column in the ledger sheets' target tables."""

    def get_first_entries(
        entries_df: DataFrame, kind: str, keys: dict[str, str], **values: str
    ) -> DataFrame:
        agg_exprs = {
            name: f"min_by({value}, entry_id)" for name, value in values.items()
        }
        return (
            entries_df.filter(has_code("entry_kind", kind))
            .groupBy(*named_columns(**keys))
            .agg(*named_columns(**agg_exprs))
        )

    sheet_expr = map_codes(
        standard("name"),
        {sheet.table.upper(): literal(name) for name, sheet in LEDGER_SHEETS.items()},
    )
    dbo_tables_df = catalog_df.filter(
        f"{has_code('object_type', 'U')} AND {has_code('schema_name', 'dbo')}"
    )
    targets_df = get_first_entries(
        dbo_tables_df, "OBJECT", {"sheet": sheet_expr}, table_id="object_id"
    ).filter("sheet IS NOT NULL")
    column_key = {"table_id": "object_id", "column_name": standard("name")}
    columns_df = get_first_entries(
        catalog_df, "COLUMN", column_key, type="type_id", max_length="max_length"
    )
    types_df = get_first_entries(
        catalog_df, "TYPE", {"type": "type_id"}, data_type=standard("name")
    )
    return (
        columns_df.join(targets_df, "table_id")
        .join(types_df, "type")
        .drop("table_id", "type")
    )


def validate_cell_types(plan_rows_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return each named ledger sheet cell with its declared ``data_type`` and, if invalid, the ``reason``.

    Empty cells have null ``value`` and ``length`` and are always valid.
    """
    rows_df = derive_columns(plan_rows_df, sheet=standard("sheet")).filter(
        f"sheet IN ({literals(LEDGER_SHEETS)})"
    )
    cells_df = derive_columns(
        rows_df.selectExpr(
            "plan_row_id",
            "plan_file",
            "sheet",
            "output_row_number",
            "explode(cells) AS cell",
        ),
        column_name=filled("cell.name"),
        value=f"if({cell_state('cell')} = 'VALUE', cell.value, NULL)",
        length=f"length({right_trimmed('value')})",
    ).filter("column_name IS NOT NULL")

    integer_expr = read_whole_number("value")
    type_checks = {
        ("char", "varchar"): ("TOO_LONG", "max_length >= 0 AND length > max_length"),
        ("nchar", "nvarchar"): (
            "TOO_LONG",
            "max_length >= 0 AND length > max_length / 2",
        ),
        ("datetime",): ("NOT_A_TIME", f"{read_time('value')} IS NULL"),
        ("decimal", "float"): ("NOT_A_NUMBER", f"{read_number('value')} IS NULL"),
        ("int",): ("NOT_A_32_BIT_INTEGER", f"try_cast({integer_expr} AS int) IS NULL"),
        ("bigint",): ("NOT_A_64_BIT_INTEGER", f"{integer_expr} IS NULL"),
    }
    when_clauses = " ".join(
        f"WHEN data_type IN ({literals(types)}) THEN if({condition}, '{reason}', NULL)"
        for types, (reason, condition) in type_checks.items()
    )
    typed_df = lookup_join(
        cells_df.drop("cell"),
        save(_get_declared_columns(catalog_df)),
        ["sheet", "column_name"],
    )
    return derive_columns(
        typed_df, reason=f"CASE WHEN value IS NULL THEN NULL {when_clauses} END"
    )


def summarize_type_checks(cells_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``validate_cell_types`` by sheet and column."""
    summary_df = cells_df.groupBy("sheet", "column_name", "data_type").agg(
        *named_columns(
            value_cells="count(value)",
            longest_value="coalesce(max(length), 0)",
            misfit_cells="count(reason)",
        )
    )
    status_expr = "CASE WHEN data_type IS NULL THEN 'UNKNOWN_COLUMN' WHEN misfit_cells > 0 THEN 'MISFIT' ELSE 'FITS' END"
    return derive_columns(summary_df, status=status_expr)
