"""Match amounts within a tolerance without materializing the matching pairs."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.operators.joins import union_by_name


def count_within_tolerance(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    tolerance: Decimal,
    label_col: str,
) -> DataFrame:
    """For each distinct key and ``amount`` in ``probes``, count the candidates with that key within ``tolerance``.

    Both DataFrames must have the keys and a non-null money column ``amount``. The result has ``nearby_count``
    and the minimum ``label_col`` among the matches; probes without a match are omitted.

    Amounts are assigned to buckets as wide as a probe's tolerance band. A band then covers the upper part
    of one bucket and the lower part of the next, so a running aggregate from each end of every bucket
    resolves all probes, in time proportional to the number of distinct amounts.
    """
    amount_counts = candidates.groupBy(*keys, "amount").agg(
        *named_columns(nearby_count="count(*)", **{label_col: f"min({label_col})"})
    )
    distinct_probes = probes.select(*keys, "amount").distinct()
    endpoints = derive_columns(
        union_by_name([amount_counts, distinct_probes]),
        direction="explode(array(-1, 1))",
    )
    endpoints = derive_columns(
        endpoints,
        is_probe="nearby_count IS NULL",
        point=f"amount + if(is_probe, direction * {literal(tolerance)}, 0)",
        # Decimal division keeps enough scale that rounding never crosses a bucket boundary.
        bucket=f"floor(point / {literal(2 * tolerance)})",
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)}, direction, bucket ORDER BY if(direction > 0, point, -point))"
    partial_aggs = derive_columns(
        endpoints,
        nearby_count=f"sum(nearby_count) {over_clause}",
        **{label_col: f"min({label_col}) {over_clause}"},
    )
    return (
        partial_aggs.filter("is_probe AND nearby_count > 0")
        .groupBy(*keys, "amount")
        .agg(
            *named_columns(
                nearby_count="sum(nearby_count)", **{label_col: f"min({label_col})"}
            )
        )
    )
