"""Exact column profiling, used to infer the default values the source system assigns to new rows."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from cashloom.functions.expressions import named_columns, quoted
from cashloom.functions.numbers import finite
from cashloom.functions.text import trimmed
from cashloom.operators.joins import count_by, lookup_join, union_by_name
from cashloom.sources.local import local_table


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each column's rows, nulls, blanks, zeros, distinct populated values and occurrences of the top value.

    Columns of the same type are aggregated together in their native type. Each column is read once,
    and skewed values are partially aggregated before the shuffle.
    """
    column_info: list[tuple[int, str, str]] = []
    values_by_type: dict[DataType, list[DataFrame]] = defaultdict(list)
    for table_name, df in tables.items():
        columns_by_type = defaultdict(list)
        for field in df.schema:
            widened_type = (
                LongType()
                if isinstance(field.dataType, IntegralType)
                else field.dataType
            )
            columns_by_type[widened_type].append(field.name)
        for data_type, columns in columns_by_type.items():
            cells = df.selectExpr(
                f"posexplode(array({', '.join(map(quoted, columns))})) AS (position, value)"
            )
            values_by_type[data_type].append(
                cells.selectExpr(f"position + {len(column_info)} AS column_id", "value")
            )
            column_info += [
                (len(column_info) + index, table_name.lower(), name.lower())
                for index, name in enumerate(columns)
            ]

    profiles = union_by_name(
        _profile_cells(union_by_name(dfs), data_type)
        for data_type, dfs in values_by_type.items()
    )
    column_lookup = local_table(
        profiles.sparkSession,
        column_info,
        "column_id int, table_name string, column_name string",
    )
    return lookup_join(
        column_lookup, profiles, ["column_id"], counts=profiles.columns[1:]
    ).drop("column_id")


def _profile_cells(cells: DataFrame, data_type: DataType) -> DataFrame:
    value_expr = {StringType: trimmed("value"), DoubleType: finite("value")}.get(
        type(data_type), "value"
    )
    is_blank = "value = ''" if isinstance(data_type, StringType) else "false"
    is_zero = "value = 0" if isinstance(data_type, NumericType) else "false"
    is_populated = f"value IS NOT NULL AND NOT {is_blank}"
    frequencies = count_by(
        cells.select("column_id", *named_columns(value=value_expr)),
        ["column_id", "value"],
        "frequency",
    )
    return frequencies.groupBy("column_id").agg(
        *named_columns(
            row_count="sum(frequency)",
            null_count="sum(if(value IS NULL, frequency, 0))",
            blank_count=f"sum(if({is_blank}, frequency, 0))",
            zero_count=f"sum(if({is_zero}, frequency, 0))",
            distinct_count=f"count_if({is_populated})",
            top_count=f"max(if({is_populated}, frequency, 0))",
        )
    )
