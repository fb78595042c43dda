"""Order-dependent calculations within groups that may be too large for one task.

A window partitioned by the group key sorts each group in a single task. Here the rows are instead
range-partitioned by (key, order) into slices of similar size. Windows run within a slice, and one summary
row per slice carries over a group's accumulated state from the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lag, row_number, spark_partition_id

from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.functions.numbers import zero_if_null, exact_add
from cashloom.operators.joins import lookup_join
from cashloom.sources.scratch import materialize

Order = Sequence[str | Column]

# Text is first concatenated in runs of at most 2 ** _RUN_BITS consecutive positions.
_RUN_BITS = 12


def _range_partition(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition and tag each row with its slice ID. Materialized so that task retries see the same slices."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice ID. A window's own hash shuffle would leave some tasks idle and give others several slices."""
    return sliced.repartitionById(
        int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
    )


def _join_carryover(
    df: DataFrame, carryover: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join ``carryover`` to ``df``.

    Only a slice's first group can start in an earlier slice, so ``carryover`` has fewer rows than there are slices.
    """
    return lookup_join(df, broadcast(carryover), ["_slice", *keys], nulls_match=True)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    position_col: str,
    **amounts: str,
) -> DataFrame:
    """Add a 1-based row number as ``position_col`` and running totals of the money columns within each group.

    ``amounts`` maps the name of each running total to the column it sums. Rows that tie in
    ``order_by`` get consecutive positions in no particular order.
    """
    sliced = _range_partition(df, keys, order_by)
    increments = {position_col: "1L", **amounts}

    slice_sums = sliced.groupBy("_slice", *keys).agg(
        *named_columns(**{name: f"sum({expr})" for name, expr in increments.items()})
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = slice_sums.select(
        "_slice",
        *keys,
        *(F.sum(name).over(preceding_window).alias(f"_{name}") for name in increments),
    )

    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.expr(f"sum({expr})").over(running_window)
        for name, expr in increments.items()
    }
    local_totals = _repartition_by_slice(sliced).withColumns(running_sums)
    joined = _join_carryover(
        local_totals, carryover.filter(f"_{position_col} IS NOT NULL"), keys
    )

    total_exprs = {
        name: exact_add(zero_if_null(name), zero_if_null(f"_{name}"))
        for name in amounts
    }
    total_exprs[position_col] = f"{position_col} + coalesce(_{position_col}, 0)"
    return derive_columns(joined, **total_exprs).drop(
        "_slice", *(f"_{name}" for name in increments)
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], value_col: str, lag_col: str
) -> DataFrame:
    """Add ``lag_col``, the previous ``value_col`` in ascending order within each group; null for the first row."""
    sliced = _range_partition(df, keys, [value_col])
    last_values = sliced.groupBy("_slice", *keys).agg(F.max(value_col).alias("_last"))
    carryover = last_values.withColumn(
        "_last", lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy(value_col)
    local_lags = _repartition_by_slice(sliced).withColumn(
        lag_col, lag(value_col).over(slice_window)
    )
    joined = _join_carryover(local_lags, carryover.filter("_last IS NOT NULL"), keys)
    return derive_columns(joined, **{lag_col: f"coalesce({lag_col}, _last)"}).drop(
        "_slice", "_last"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Up to the window group limit threshold, Spark prunes each partition to its top rows before the shuffle.
    Above it, a window would shuffle whole groups, so the rows are numbered in slices instead.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = running_totals(df, keys, order_by, rank_col)
    return derive_columns(
        ranked.filter(f"{rank_col} <= {limit}"), **{rank_col: f"int({rank_col})"}
    )


def concat_in_order(
    df: DataFrame, keys: Sequence[str], position_col: str, text_col: str, separator: str
) -> DataFrame:
    """Concatenate each group's ``text_col`` values into one row, ordered by the integer ``position_col``.

    Short runs are sorted and concatenated in parallel, so the final task for a large group only combines
    partial results. The output is still a single value, which Spark limits to 2 GB. Null texts are skipped.
    """

    def build_concat_agg(order_col: str) -> list[Column]:
        collect_expr = f"collect_list(if({text_col} <> '', struct({order_col} AS place, {text_col} AS piece), NULL))"
        return named_columns(
            **{
                text_col: f"array_join(sort_array({collect_expr}).piece, {literal(separator)})"
            }
        )

    runs = df.groupBy(
        *keys, *named_columns(_run=f"shiftright({position_col}, {_RUN_BITS})")
    ).agg(*build_concat_agg(position_col))
    return runs.groupBy(*keys).agg(*build_concat_agg("_run"))
