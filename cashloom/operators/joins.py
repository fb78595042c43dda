"""Many-to-one joins that avoid row fan-out and do not send a hot key to a single task.

The lookup side is always aggregated by the join key first. Spark would then reuse that aggregate's
partitioning for the join, but adaptive query execution splits a skewed partition only if both sides come
directly from a shuffle. Comparing the keys with ``<=>`` gives the join its own shuffle, so skew handling
applies, and a later aggregate on the same key still performs partial aggregation before shuffling.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.numbers import zero_if_null


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    counts: Iterable[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    The columns named in ``counts`` are 0 instead of null for unmatched rows. A key that contains a
    null never matches unless ``nulls_match`` is set.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in on))
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    result = df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
    zero_filled = {name: zero_if_null(name) for name in counts}
    return derive_columns(result, **zero_filled) if zero_filled else result


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key occurs in ``keys_df``, without fan-out from duplicate keys.

    Spark would push a native semi-join below the projection that computes the keys, evaluating them twice.
    """
    return lookup_join(df, keys_df.select(*on).distinct(), on, "inner")


def count_by(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the row count for each key."""
    return df.groupBy(*keys).agg(*named_columns(**{count_col: "count(*)"}))


def get_unique_row_by_key(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return one row per key with its row count. The other columns are null unless the key is unique."""
    # Both aggregates return a single row's value. ``first`` accepts any type, but shuffles an extra flag per column.
    orderable_types = (NumericType, StringType, TimestampNTZType)
    agg_funcs = {
        field.name: "max" if isinstance(field.dataType, orderable_types) else "first"
        for field in df.schema
    }
    value_exprs = {
        name: f"if(count(*) = 1, {agg_func}({name}), NULL)"
        for name, agg_func in agg_funcs.items()
        if name not in keys
    }
    return df.groupBy(*keys).agg(
        *named_columns(**{count_col: "count(*)"}, **value_exprs)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty tables."""
    return union_by_name(
        df.select(*named_columns(table_name=literal(name), row_count="count(*)"))
        for name, df in tables.items()
    )
