"""Compare each planned cell with its stored value and assign a status.

Rows are joined before being exploded into cells, so the shuffle moves only one record per
row. Each stored row is packed into four typed arrays, and a small metadata table holds each
column's array index and comparison tolerance.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cashloom.compare.saved_plans import LEDGER_SHEETS, cell_state
from cashloom.functions.cells import read_number, read_time
from cashloom.functions.expressions import (
    derive_columns,
    literal,
    literals,
    map_codes,
    named_columns,
    quoted,
)
from cashloom.functions.findings import format_details
from cashloom.functions.numbers import AMOUNT_TOLERANCE, MONEY, OPERAND, finite
from cashloom.functions.text import is_blank, same_currency, standard, stripped
from cashloom.functions.times import seconds_after
from cashloom.operators.joins import (
    semi_join,
    lookup_join,
    get_unique_row_by_key,
    union_by_name,
)
from cashloom.sources.ledger import Ledger
from cashloom.sources.local import local_table
from cashloom.sources.schemas import ADJUSTMENTS
from cashloom.sources.scratch import save

STATUSES = (
    "MATCH",
    "MISMATCH",
    "EMPTY_STATE_UNKNOWN",
    "OUTPUT_ONLY_COLUMN",
    "ROW_NOT_FOUND",
    "ROW_NOT_UNIQUE",
)
ROW_COLUMNS = (
    "plan_row_id",
    "plan_file",
    "sheet",
    "output_row_number",
    "record_key",
    "stored_count",
)

_CURRENCY_COLUMNS = ("ACCOUNT_CURRENCY", "CURENCY_BASE", "CURENCY_CONV")
_LIST_TYPES = {
    "text": "string",
    "number": OPERAND,
    "factor": "double",
    "time": "timestamp_ntz",
}
# All record key columns, with the default used by sheets whose key omits that column.
_KEY_DEFAULTS = {"doc_no": "0L", "line": "0L", "doc_category": "''", "acctno": "''"}


@dataclass(frozen=True)
class Tolerances:
    """Maximum allowed differences (inclusive) between planned and stored values."""

    amount: Decimal = AMOUNT_TOLERANCE
    number: Decimal = Decimal("1e-8")
    factor: Decimal = Decimal("1e-8")
    seconds: Decimal = Decimal(120)

    def of(self, field: StructField) -> Decimal:
        """Return a column's tolerance. Adjustments should be exactly zero, so they use the ``number`` tolerance."""
        match field.dataType:
            case DateType() | TimestampType() | TimestampNTZType():
                return self.seconds
            case DoubleType():
                return self.factor
            case DecimalType() if field.name not in ADJUSTMENTS:
                return self.amount
        return self.number


def _get_value_kind(field: StructField) -> str:
    match field.dataType:
        case DateType() | TimestampType() | TimestampNTZType():
            return "time"
        case DoubleType():
            return "factor"
        case NumericType():
            return "number"
    return "text"


def _columns_by_kind(schema: StructType) -> dict[str, list[str]]:
    return {
        kind: [field.name for field in schema if _get_value_kind(field) == kind]
        for kind in _LIST_TYPES
    }


def pack_stored_values(schema: StructType) -> str:
    """Build SQL that packs a row into a struct of four arrays, with the same struct type for every table."""
    array_exprs = []
    for kind, names in _columns_by_kind(schema).items():
        cast_exprs = (
            f"try_cast({quoted(name)} AS {_LIST_TYPES[kind]})" for name in names
        )
        values = map(finite, cast_exprs) if kind == "factor" else cast_exprs
        array_exprs.append(
            f"CAST(array({', '.join(values)}) AS array<{_LIST_TYPES[kind]}>) AS {kind}s"
        )
    return f"struct({', '.join(array_exprs)})"


def _build_column_metadata(
    spark: SparkSession, schemas: Mapping[str, StructType], tolerances: Tolerances
) -> DataFrame:
    """Return one row per stored column, with its tolerance and its index in the array for its type."""
    rows = []
    for sheet, schema in schemas.items():
        column_groups = _columns_by_kind(schema).values()
        for field in schema:
            indices = (
                names.index(field.name) if field.name in names else None
                for names in column_groups
            )
            rows.append((sheet, field.name.upper(), tolerances.of(field), *indices))
    slot_columns = ", ".join(f"{kind}_slot int" for kind in _LIST_TYPES)
    return local_table(
        spark,
        rows,
        f"sheet string, column_name string, tolerance {MONEY}, {slot_columns}",
    )


def join_with_ledger(plan_rows_df: DataFrame, ledger: Ledger) -> DataFrame:
    """Join ledger sheet rows to the ledger, adding ``stored_count`` and, for unique matches, the ``stored`` values."""
    keys = {name: _KEY_DEFAULTS | sheet.key for name, sheet in LEDGER_SHEETS.items()}
    key_exprs = {
        f"key_{part}": map_codes(
            "sheet", {name: key[part] for name, key in keys.items()}
        )
        for part in _KEY_DEFAULTS
    }
    display_keys = {
        name: format_details(**{part.upper(): f"key_{part}" for part in sheet.key})
        for name, sheet in LEDGER_SHEETS.items()
    }
    planned_df = derive_columns(plan_rows_df, sheet=standard("sheet")).filter(
        f"sheet IN ({literals(LEDGER_SHEETS)})"
    )
    planned_df = derive_columns(
        planned_df, **key_exprs, record_key=map_codes("sheet", display_keys)
    )
    join_keys = [*key_exprs, "sheet"]
    # These two numeric columns are nearly as selective as the full key and give a much smaller key set.
    filter_keys = ["key_doc_no", "key_line"]
    planned_keys_df = save(planned_df.select("sheet", *filter_keys))

    def select_stored_rows(name: str, table_df: DataFrame) -> DataFrame:
        keyed_df = derive_columns(
            table_df,
            sheet=literal(name),
            **{f"key_{part}": sql for part, sql in keys[name].items()},
        )
        candidates_df = semi_join(
            keyed_df, planned_keys_df.filter(f"sheet = {literal(name)}"), filter_keys
        )
        return candidates_df.select(
            *join_keys, *named_columns(stored=pack_stored_values(table_df.schema))
        )

    stored_df = union_by_name(
        select_stored_rows(name, ledger.stored(sheet.table))
        for name, sheet in LEDGER_SHEETS.items()
    )
    joined_df = lookup_join(
        planned_df,
        get_unique_row_by_key(stored_df, join_keys, "stored_count"),
        join_keys,
        counts=["stored_count"],
    )
    return joined_df.select(*ROW_COLUMNS, "cells", "stored")


def _explode_cells(joined_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Return one row per planned cell, with the stored value in ``text``, ``number``, ``factor`` or ``time``."""
    cells_df = derive_columns(
        joined_df.selectExpr("*", "posexplode_outer(cells) AS (position, cell)"),
        # Spark codegen returns position -1 instead of null for an empty array.
        position="nullif(position, -1)",
        column_name=standard("cell.name"),
        output_state=cell_state("cell"),
        output_value="cell.value",
    )
    value_exprs = {kind: f"get(stored.{kind}s, {kind}_slot)" for kind in _LIST_TYPES}
    return derive_columns(
        cells_df.join(broadcast(metadata_df), ["sheet", "column_name"], "left"),
        **value_exprs,
    )


def compare_cells(
    joined_df: DataFrame, schemas: Mapping[str, StructType], tolerances: Tolerances
) -> DataFrame:
    """Return one row per cell, with the planned and stored states and values, their ``difference`` and a ``status``.

    ``schemas`` maps each sheet to its stored schema. A plan row with no cells yields one row with null
    ``position`` and ``status``, so it is still included in row counts.
    """
    stored_number = (
        f"coalesce(number, try_cast(factor AS {OPERAND}), {read_number('text')})"
    )
    compared_df = derive_columns(
        _explode_cells(
            joined_df,
            _build_column_metadata(joined_df.sparkSession, schemas, tolerances),
        ),
        stored_state=f"""CASE WHEN tolerance IS NULL THEN 'NOT_APPLICABLE'
                              WHEN stored_count = 0 THEN 'NOT_FOUND'
                              WHEN stored IS NULL THEN 'MULTIPLE'
                              WHEN text IS NULL AND number IS NULL AND factor IS NULL AND time IS NULL THEN 'NULL'
                              WHEN {is_blank("text")} THEN 'BLANK'
                              ELSE 'VALUE' END""",
        is_same_text="rtrim(text) = rtrim(output_value)",
        stored_value="coalesce(text, string(number), string(factor), string(time))",
        difference=f"""CASE WHEN time IS NOT NULL THEN {seconds_after(read_time("output_value"), "time")}
                            WHEN is_same_text THEN NULL
                            ELSE {read_number("output_value")} - {stored_number} END""",
    )
    same_text = f"""if(column_name IN ({literals(_CURRENCY_COLUMNS)}),
                       {same_currency("output_value", "text")},
                       {stripped("output_value", "TRAILING")} = {stripped("text", "TRAILING")})"""
    status_expr = f"""CASE WHEN position IS NULL THEN NULL
                      WHEN tolerance IS NULL THEN 'OUTPUT_ONLY_COLUMN'
                      WHEN stored_count = 0 THEN 'ROW_NOT_FOUND'
                      WHEN stored IS NULL THEN 'ROW_NOT_UNIQUE'
                      WHEN output_state = 'EMPTY_UNKNOWN' AND stored_state <> 'VALUE' THEN 'EMPTY_STATE_UNKNOWN'
                      WHEN output_state <> stored_state THEN 'MISMATCH'
                      WHEN output_state <> 'VALUE' OR is_same_text THEN 'MATCH'
                      WHEN coalesce(abs(difference) <= tolerance, {same_text}) THEN 'MATCH'
                      ELSE 'MISMATCH' END"""
    return compared_df.select(
        *ROW_COLUMNS,
        *"position column_name output_state output_value stored_state stored_value difference".split(),
        *named_columns(status=status_expr),
    )


def compare_ledger_cells(
    plan_rows_df: DataFrame, ledger: Ledger, tolerances: Tolerances
) -> DataFrame:
    """Run ``compare_cells`` on the three ledger sheets."""
    ledger.require(*(sheet.table for sheet in LEDGER_SHEETS.values()))
    schemas = {
        name: ledger.stored(sheet.table).schema for name, sheet in LEDGER_SHEETS.items()
    }
    return compare_cells(join_with_ledger(plan_rows_df, ledger), schemas, tolerances)
