"""Parse tab-separated uploads using each file's own header row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cashloom.functions.cells import read_number, read_time
from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.findings import concat_matching_names
from cashloom.functions.text import currency_code, invoice_number, is_filled, trimmed
from cashloom.operators.joins import lookup_join
from cashloom.plans.payments import IS_PAYMENT
from cashloom.sources.schemas import (
    LEGACY_PAYMENT_NAMES,
    PAYMENT_FIELDS,
    REQUIRED_PAYMENT_FIELDS,
)
from cashloom.sources.scratch import materialize
from cashloom.sources.store import TableStore

_TAB, _LINE_FEED, _LINE_END = map(literal, ("\t", "\n", "\r?\n"))
_REQUIRED_TITLES = sorted(name.upper() for name in REQUIRED_PAYMENT_FIELDS)
# Repartition in chunks of this many lines, so large files are parsed in parallel and small ones stay in one partition.
_LINES_PER_CHUNK = 1000

# Parsers for fields that need more than trimming.
_FIELD_PARSERS = {
    "account_currency": currency_code,
    "c_paid_amount": read_number,
    "check_date": read_time,
    "pay_user_doc": lambda cell: f"if({cell} IS NULL, NULL, {invoice_number(cell)})",
}


def _field_position(field: str) -> str:
    """Return SQL for the field's 1-based header position, falling back to its legacy name; null if absent."""
    column_names = (
        [field, LEGACY_PAYMENT_NAMES[field]]
        if field in LEGACY_PAYMENT_NAMES
        else [field]
    )
    positions = ", ".join(
        f"nullif(array_position(titles, '{name.upper()}'), 0)" for name in column_names
    )
    return f"int(coalesce({positions}))"


def _explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per line, with field positions. Files missing required columns keep only line 1."""
    header = f"substring_index(content, {_LINE_FEED}, 1)"
    column_names = (
        f"transform(split({header}, {_TAB}), title -> upper({trimmed('title')}))"
    )
    positions = {
        f"{field}_at": _field_position(field) for field in PAYMENT_FIELDS.names
    }
    split_files = derive_columns(
        derive_columns(files.select("file_id", "content"), titles=column_names),
        **positions,
        missing_columns=concat_matching_names(
            {name: f"{name}_at IS NULL" for name in _REQUIRED_TITLES}
        ),
        lines=f"if(missing_columns = '', split(content, {_LINE_END}), array(''))",
        last_index="size(lines) - 1",
    )
    return (
        split_files.selectExpr("*", "posexplode_outer(lines) AS (line_index, line)")
        .filter("line_index = 0 OR line_index < last_index OR line <> ''")
        .select("file_id", "missing_columns", *positions, "line_index", "line")
    )


def parse_uploads(files: DataFrame) -> DataFrame:
    """Parse each file into one row per line, with typed payment fields.

    The header is line 1 and has null fields, so every file has at least one row. ``missing_columns`` is
    repeated on every row of a file; ``bad_amount`` and ``bad_date`` hold the raw text of cells that fail to parse.
    """
    lines = _explode_file_lines(files).repartition(
        "file_id", expr(f"line_index DIV {_LINES_PER_CHUNK}")
    )
    cells = derive_columns(
        derive_columns(lines, cells=f"if(line_index = 0, NULL, split(line, {_TAB}))"),
        **{
            f"{field}_cell": f"nullif(try_element_at(cells, {field}_at), '')"
            for field in PAYMENT_FIELDS.names
        },
    )
    parsed = derive_columns(
        cells,
        line_no="line_index + 1",
        **{
            field: _FIELD_PARSERS.get(field, trimmed)(f"{field}_cell")
            for field in PAYMENT_FIELDS.names
        },
        bad_amount=f"if(c_paid_amount IS NULL AND {is_filled('c_paid_amount_cell')}, c_paid_amount_cell, NULL)",
        bad_date=f"if(check_date IS NULL AND {is_filled('check_date_cell')}, check_date_cell, NULL)",
    )
    return parsed.select(
        "file_id",
        "line_no",
        *PAYMENT_FIELDS.names,
        "missing_columns",
        "bad_amount",
        "bad_date",
    )


def validate_files(parsed: DataFrame) -> DataFrame:
    """Return each file's line counts and rejection ``reason``, which is null for valid files."""
    file_stats = parsed.groupBy("file_id", "missing_columns").agg(
        *named_columns(
            payment_count=f"count_if({IS_PAYMENT})",
            dropped_count=f"count_if(line_no > 1 AND NOT {IS_PAYMENT})",
            first_bad_line="min(if(bad_amount IS NULL AND bad_date IS NULL, NULL, line_no))",
        )
    )
    reason = "CASE WHEN missing_columns <> '' THEN 'MISSING_COLUMNS' WHEN first_bad_line > 0 THEN 'TYPE_MISMATCH' END"
    return derive_columns(file_stats, reason=reason)


def get_accepted_lines(parsed: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the payment lines of files that have no rejection ``reason``."""
    rejected_files = validation_results.filter("reason IS NOT NULL").select("file_id")
    lines = lookup_join(
        parsed.filter(IS_PAYMENT), rejected_files, ["file_id"], "left_anti"
    )
    return lines.select("file_id", "line_no", *PAYMENT_FIELDS.names)


def bad_cells(parsed: DataFrame) -> DataFrame:
    """Return one row per amount or date that failed to parse."""
    unpivot_expr = "stack(2, 'C_PAID_AMOUNT', bad_amount, 'CHECK_DATE', bad_date) AS (column_name, cell)"
    return parsed.selectExpr("file_id", "line_no", unpivot_expr).filter(
        "cell IS NOT NULL"
    )


def ingest(files: DataFrame, store: TableStore) -> None:
    """Load only the files not yet in the store, so that reruns are idempotent.

    Appends to ``payment_lines``, ``rejected_files``, ``bad_cells`` and ``files``. The ``files`` table
    records each file's validation result and its counts of payment lines and dropped lines.
    """
    if "files" in store:
        files = files.join(store.read("files"), "file_id", "left_anti")
    parsed = materialize(parse_uploads(files))
    validation_results = materialize(validate_files(parsed))
    store.append_all(
        {
            "payment_lines": get_accepted_lines(parsed, validation_results),
            "rejected_files": files.join(
                validation_results.filter("reason IS NOT NULL"), "file_id"
            ),
            "bad_cells": bad_cells(parsed),
            "files": validation_results,
        }
    )
    store.commit()
