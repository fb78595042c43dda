"""Merge and compare versions of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cashloom.functions.expressions import (
    derive_columns,
    literal,
    named_columns,
    quoted,
)
from cashloom.operators.joins import lookup_join, union_by_name


def merge_latest_by_key(
    versions: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """For each key, return all its rows from the last DataFrame in ``versions`` that contains it.

    The first version, normally by far the largest, is only probed against the keys of the later ones.
    """
    if len(versions) == 1:
        return versions[0]
    indexed_dfs = [
        derive_columns(df, _part=str(index)) for index, df in enumerate(versions)
    ]
    latest_versions = (
        union_by_name(indexed_dfs[1:])
        .groupBy(*keys)
        .agg(*named_columns(_newest="max(_part)"))
    )
    return (
        lookup_join(union_by_name(indexed_dfs), latest_versions, keys, nulls_match=True)
        .filter("_part = coalesce(_newest, 0)")
        .drop("_part", "_newest")
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``ADDED``, ``REMOVED`` and ``CHANGED`` keys, with ``<column>_before`` and ``<column>_after`` values.

    Key comparison is null-safe. If a key has several rows in a snapshot, the maximum of each value column is used.
    """
    snapshots = union_by_name(
        [derive_columns(before, _after="false"), derive_columns(after, _after="true")]
    )
    value_exprs = {}
    for name in value_cols:
        value_exprs[f"{name}_before"] = f"max({name}) FILTER (WHERE NOT _after)"
        value_exprs[f"{name}_after"] = f"max({name}) FILTER (WHERE _after)"
    aggregated = snapshots.groupBy(*keys).agg(
        *named_columns(
            _added="every(_after)", _removed="every(NOT _after)", **value_exprs
        )
    )
    is_unchanged = " AND ".join(
        f"{name}_before <=> {name}_after" for name in value_cols
    )
    change_expr = f"CASE WHEN _added THEN 'ADDED' WHEN _removed THEN 'REMOVED' WHEN NOT ({is_unchanged}) THEN 'CHANGED' END"
    return aggregated.select(
        *keys, *named_columns(change_type=change_expr), *value_exprs
    ).filter("change_type IS NOT NULL")


def row_hash(df: DataFrame) -> str:
    """Return a SQL expression for a row's checksum. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, df.columns))
    return f"CAST(xxhash64({hash_args}) AS decimal(28,0))"


def fingerprint(df: DataFrame) -> str:
    """Compute a checksum that ignores row order but is sensitive to duplicates, nulls and padding."""
    count, checksum = df.selectExpr("count(*)", f"sum({row_hash(df)})").first()
    return f"{count}:{checksum or 0}"


def find_checksum_mismatches(
    pairs: Mapping[str, tuple[DataFrame, DataFrame]],
) -> list[str]:
    """Return the names of the DataFrame pairs that differ in row count or checksum, without shuffling their rows."""
    signed_checksums = union_by_name(
        df.select(
            *named_columns(
                name=literal(name), weight=sign, checksum=f"{sign} * {row_hash(df)}"
            )
        )
        for name, pair in pairs.items()
        for sign, df in zip(("1", "-1"), pair, strict=True)
    )
    comparison = signed_checksums.groupBy("name").agg(
        *named_columns(differs="sum(weight) <> 0 OR sum(checksum) <> 0")
    )
    return sorted(row.name for row in comparison.filter("differs").collect())
