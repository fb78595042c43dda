"""Conform exports and database tables to a declared schema, regardless of column case and order."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

from cashloom.errors import MissingColumnsError
from cashloom.functions.expressions import (
    derive_columns,
    literal,
    named_columns,
    quoted,
)
from cashloom.functions.text import filled, standard
from cashloom.sources.layouts import TABLE_LAYOUTS
from cashloom.sources.schemas import LEGACY_PAYMENT_NAMES, REQUIRED_COLUMNS, SCHEMAS
from cashloom.sources.scratch import materialize, save

# CSV options that preserve whitespace, quotes and line breaks within fields.
TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_DELIMITERS = {"csv": ",", "tsv": "\t", "txt": "\t"}
_JSON_SUFFIXES = ("json", "jsonl")
_TABLE_TAG = "tablename"


def _suffix(path: str) -> str:
    return path.rstrip("/").rpartition(".")[2].lower()


def read_file(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a file or directory, inferring the format from its extension and defaulting to Parquet.

    Values in text formats are read as strings to preserve leading zeros until ``conform``. Delimited files are
    split across tasks, and a row with too few or too many fields fails the job. ``multi_line`` allows line
    breaks within fields, but limits parallelism to one task per file.
    """
    suffix = _suffix(path)
    if suffix in _DELIMITERS:
        reader = spark.read.options(**TEXT_OPTIONS)
        return reader.csv(
            path, sep=_DELIMITERS[suffix], multiLine=multi_line, mode="FAILFAST"
        )
    if suffix in _JSON_SUFFIXES:
        return spark.read.json(path, primitivesAsString=True)
    return spark.read.orc(path) if suffix == "orc" else spark.read.parquet(path)


def read_export(
    spark: SparkSession, path: str, table: str, multi_line: bool = False
) -> DataFrame:
    """Read a ledger table export and conform it to the declared schema. Text formats are parsed only once."""
    df = read_file(spark, path, multi_line)
    if _suffix(path) in (*_DELIMITERS, *_JSON_SUFFIXES):
        df = save(normalise_column_names(df))
    return conform_table(df, table)


def read_payments(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read payments. Input without an ``input_row`` column must be a single file, whose row order is used."""
    df = with_row_order(read_file(spark, path, multi_line), "input_row", "payments")
    return conform_table(
        (
            df
            if "upload_file" in df.columns
            else derive_columns(df, upload_file=literal(path))
        ),
        "payments",
    )


def with_row_order(df: DataFrame, order_column: str, source: str) -> DataFrame:
    """Ensure ``df`` has ``order_column``. Multi-file input has no inherent order, so it must already include it.

    A single file without the column, such as a manually entered spreadsheet, is read in one task and numbered from 1.
    """
    df = normalise_column_names(df)
    if order_column in df.columns:
        return df
    if len(df.inputFiles()) > 1:
        raise MissingColumnsError(source, [order_column])
    return materialize(
        derive_columns(
            df.coalesce(1), **{order_column: "monotonically_increasing_id() + 1"}
        )
    )


def conform_table(df: DataFrame, table: str, full_width: bool = False) -> DataFrame:
    """Conform a DataFrame from any source to the declared schema of ``table``.

    With ``full_width``, extra source columns follow the declared ones and are cast to the types in the table's
    full layout, where defined. An export's ``tablename`` tag is not treated as a stored column.
    """
    schema = SCHEMAS[table]
    if df.schema == schema:
        return df
    df = keep_tagged_rows(normalise_column_names(df))
    if table == "payments":
        df = df.withColumnsRenamed(
            {
                legacy_name: name
                for name, legacy_name in LEGACY_PAYMENT_NAMES.items()
                if name not in df.columns
            }
        )
    if table == "counterstbl" and "snapshot_label" not in df.columns:
        df = derive_columns(df, snapshot_label="'LIVE'")
    if full_width:
        layout_fields = (
            {field.name: field for field in TABLE_LAYOUTS[table].schema}
            if table in TABLE_LAYOUTS
            else {}
        )
        extra_fields = (
            field
            for field in df.schema
            if field.name not in (*schema.names, _TABLE_TAG)
        )
        schema = StructType(
            [*schema, *(layout_fields.get(field.name, field) for field in extra_fields)]
        )
    return conform(df, schema, REQUIRED_COLUMNS[table], table)


def require_columns(
    columns: Collection[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing all of them."""
    if missing := [name for name in required if name not in columns]:
        raise MissingColumnsError(source, missing)


def conform(
    df: DataFrame, schema: StructType, required: Iterable[str], source: str
) -> DataFrame:
    """Select and cast the columns of ``schema``. Missing columns raise an error if required and are null otherwise."""
    df = normalise_column_names(df)
    require_columns(df.columns, required, source)
    return align_to_schema(df, schema)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling those missing from ``df`` with nulls."""
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: _cast_expr(
            quoted(field.name), source_types.get(field.name), field.dataType
        )
        for field in schema
    }
    return df.selectExpr(*(f"{cast} AS {quoted(name)}" for name, cast in casts.items()))


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names, keeping the first column when names are duplicated."""
    names = [name.strip().lower() for name in df.columns]
    if names == df.columns and len(set(names)) == len(names):
        return df
    positional_df = df.toDF(*map(str, range(len(names))))
    return positional_df.select(
        *named_columns(**{name: quoted(str(names.index(name))) for name in names})
    )


def keep_tagged_rows(df: DataFrame) -> DataFrame:
    """Drop unrelated result sets from an export by keeping only rows tagged with a ``dbo.`` table name.

    If no rows are tagged, all rows are kept.
    """
    if _TABLE_TAG not in df.columns:
        return df
    is_tagged = F.expr(f"startswith({standard(f'string({_TABLE_TAG})')}, 'dbo.')")
    return df.filter(is_tagged | ~df.filter(is_tagged).exists())


def _cast_expr(expr: str, source_type: DataType | None, target_type: DataType) -> str:
    if source_type == target_type:
        return expr
    if source_type is None:
        expr = "NULL"
    elif isinstance(target_type, ArrayType) and isinstance(source_type, ArrayType):
        field_types = {
            field.name.lower(): field.dataType for field in source_type.elementType
        }
        field_exprs = (
            _cast_expr(f"item.{f.name}", field_types.get(f.name), f.dataType)
            for f in target_type.elementType
        )
        expr = f"transform({expr}, item -> struct({', '.join(field_exprs)}))"
    elif isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        expr = f"regexp_replace({filled(expr)}, '[.]0*$', '')"
    elif isinstance(source_type, StringType) and not isinstance(
        target_type, StringType
    ):
        expr = filled(expr)
    return f"CAST({expr} AS {target_type.simpleString()})"
