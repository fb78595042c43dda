"""Test the generic operators against brute-force results on data spread across many partitions."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import desc, max_by

from cashloom.operators.bands import count_within_tolerance
from cashloom.operators.graphs import connected_components, find_roots, longest_paths
from cashloom.operators.joins import (
    count_by,
    semi_join,
    lookup_join,
    get_unique_row_by_key,
)
from cashloom.operators.merging import (
    diff_snapshots,
    find_checksum_mismatches,
    fingerprint,
    merge_latest_by_key,
)
from cashloom.operators.ordered import (
    concat_in_order,
    running_totals,
    top_per_group,
    with_lag,
)
from cashloom.sources.local import local_table
from tests.comparing import physical_plan, rows


@pytest.fixture
def many_slices(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )


@pytest.fixture(scope="module")
def groups():
    """Return (position, amount) lists by key, with one hot key, one null key and sparse positions."""
    rng = random.Random(1)
    entries_by_key = defaultdict(list)
    for position in sorted(rng.sample(range(-(2**40), 2**40), 400) + list(range(200))):
        key = rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(20)}"])
        entries_by_key[key].append((position, Decimal(rng.randrange(-500, 900)) / 100))
    return entries_by_key


@pytest.fixture(scope="module")
def grouped_rows(spark, groups):
    records = [(key, *entry) for key, entries in groups.items() for entry in entries]
    return local_table(
        spark, records, "key string, position bigint, amount decimal(28,12)"
    ).repartition(5)


def test_running_totals_carry_across_partitions(many_slices, groups, grouped_rows):
    expected = [
        (position, row_number, total)
        for entries in groups.values()
        for row_number, ((position, _), total) in enumerate(
            zip(entries, accumulate(a for _, a in entries), strict=True), 1
        )
    ]
    totals_df = running_totals(
        grouped_rows, ["key"], ["position"], "turn", paid="amount"
    )
    assert rows(totals_df, "position", "turn", "paid") == sorted(expected)


def test_row_numbering_balances_single_large_group_across_partitions(
    spark, many_slices
):
    numbered_df = running_totals(
        spark.range(13_000).selectExpr("id", "id % 1 AS key"), ["key"], ["id"], "turn"
    )
    partition_sizes = Counter(
        partition_id
        for _, partition_id in rows(numbered_df, "turn", "spark_partition_id()")
    )
    assert len(partition_sizes) == 13
    assert max(partition_sizes.values()) < 1500


def test_lag_crosses_partition_boundaries(many_slices, groups, grouped_rows):
    expected = [
        (position, entries[index - 1][0] if index else None)
        for entries in groups.values()
        for index, (position, _) in enumerate(entries)
    ]
    assert rows(
        with_lag(grouped_rows, ["key"], "position", "before"), "position", "before"
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_group_with_and_without_window_group_limit(
    many_slices, settings, groups, grouped_rows, threshold
):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    expected = [
        (p, rank)
        for entries in groups.values()
        for rank, (p, _) in enumerate(entries[::-1][:40], 1)
    ]
    top_df = top_per_group(grouped_rows, ["key"], [desc("position")], 40, "place")
    assert rows(top_df, "position", "place") == sorted(expected)


def test_concat_includes_all_non_null_values_in_order(groups, grouped_rows):
    text_df = grouped_rows.selectExpr(
        "*", "if(amount > 0, string(position), NULL) AS text"
    )
    expected = {
        key: "+".join(str(p) for p, amount in entries if amount > 0)
        for key, entries in groups.items()
    }
    assert (
        dict(concat_in_order(text_df, ["key"], "position", "text", "+").collect())
        == expected
    )


def test_count_within_tolerance_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_amount() -> Decimal:
        return Decimal(rng.randrange(-30, 30)) / 100 + rng.choice(
            [0, 0, 1, -1]
        ) * Decimal("1e-12")

    candidates = [
        (rng.choice("ab"), generate_amount(), label) for label in range(80)
    ] + [("c", Decimal(10**16 - 1), 7)]
    probes = [(rng.choice("abz"), generate_amount()) for _ in range(120)] + [
        ("c", Decimal(10**16 - 1) + Decimal("0.05"))
    ]
    expected = set()
    for key, value in probes:
        if matches := [
            label
            for k, other, label in candidates
            if k == key and abs(other - value) <= Decimal("0.05")
        ]:
            expected.add((key, value, len(matches), min(matches)))

    schema = "key string, amount decimal(28,12)"
    tables = local_table(spark, probes, schema), local_table(
        spark, candidates, f"{schema}, label int"
    )
    assert rows(
        count_within_tolerance(*tables, ["key"], Decimal("0.05"), "label")
    ) == sorted(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(1000, 2000), 150)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(50, 99)),
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
    ]
    components = (chain, range(50, 100), (1, 2, 3))
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert rows(
        connected_components(
            local_table(spark, edges + edges[:9], "a bigint, b bigint")
        )
    ) == sorted(expected)


def test_find_roots_traverses_deep_hierarchies_and_excludes_cycles(spark):
    edges = [
        *((node, node - 1) for node in range(1, 70)),
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
        (200, 300),
    ]
    expected = [*((node, 0, node) for node in range(1, 70)), (200, 300, 1)]
    assert (
        rows(find_roots(local_table(spark, edges, "node bigint, parent bigint")))
        == expected
    )


def test_longest_paths_return_max_length_and_infinity_for_cycles(spark):
    edges = [(1, 2), (2, 3), (3, 4), (1, 4), (5, 6), (6, 7), (7, 6), (7, 4)]
    paths = {
        (s, t): steps
        for s, t, steps in rows(
            longest_paths(local_table(spark, edges, "source int, target int"))
        )
    }
    assert (paths[1, 4], paths[2, 4], len(paths)) == (3, 2, 15)
    unbounded_pairs = {pair for pair, steps in paths.items() if steps == float("inf")}
    assert unbounded_pairs == {
        (source, target) for source in (5, 6, 7) for target in (4, 6, 7)
    }


def test_lookups_preserve_cardinality_and_null_safe_matching_is_opt_in(spark):
    left_df = local_table(spark, [[1], [1], [2], [3], [None]], "key int")
    right_df = local_table(
        spark, [(1, "a"), (2, "b"), (2, "b"), (None, "n")], "key int, name string"
    )
    unique_df = get_unique_row_by_key(right_df, ["key"], "copies")
    expected = [(None, 0, None), (1, 1, "a"), (1, 1, "a"), (2, 2, None), (3, 0, None)]
    assert rows(lookup_join(left_df, unique_df, ["key"], counts=["copies"])) == expected
    assert rows(lookup_join(left_df, unique_df, ["key"], nulls_match=True))[0] == (
        None,
        1,
        "n",
    )
    assert rows(semi_join(left_df, right_df, ["key"])) == [(1,), (1,), (2,)]


def test_unique_row_by_key_supports_non_orderable_types(spark):
    tagged_df = spark.range(3).selectExpr(
        "least(id, 1) AS key", "id", "map('id', id) AS tags"
    )
    unique_df = get_unique_row_by_key(tagged_df, ["key"], "copies")
    assert rows(unique_df, "key", "copies", "id", "tags['id'] AS tag") == [
        (0, 1, 0, 0),
        (1, 2, None, None),
    ]


def test_skew_join_applies_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    facts_df = spark.range(0, 150_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = lookup_join(facts_df, count_by(facts_df, ["key"], "copies"), ["key"])
    result_df = (
        joined_df.groupBy("key")
        .agg(max_by("copies", "value").alias("copies"))
        .filter("copies > 1")
    )
    assert result_df.collect() == [(0, 50_000)]
    assert "skew=true" in physical_plan(result_df)


def test_latest_batch_replaces_all_rows_for_key(spark):
    batches = [
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
        [(1, "e"), (3, "f")],
        [(3, "g"), (3, "g"), (None, "h")],
    ]
    merged_df = merge_latest_by_key(
        [local_table(spark, batch, "key int, value string") for batch in batches],
        ["key"],
    )
    assert rows(merged_df) == [(None, "h"), (1, "e"), (2, "c"), (3, "g"), (3, "g")]


def test_snapshot_differences(spark):
    before_df = local_table(
        spark, [(1, 5), (2, 5), (3, None), (None, 1), (5, None)], "key int, value int"
    )
    after_df = local_table(
        spark,
        [(1, 5), (1, 4), (3, 0), (None, 1), (4, None), (5, None)],
        "key int, value int",
    )
    expected = [
        (2, "REMOVED", 5, None),
        (3, "CHANGED", None, 0),
        (4, "ADDED", None, None),
    ]
    assert rows(diff_snapshots(before_df, after_df, ["key"], ["value"])) == expected


def test_checksums_ignore_row_order_but_detect_duplicates_and_null_position(spark):
    def make_df(*records):
        return local_table(spark, records, "a string, b string")

    original_df = make_df(("x", None), ("y", ""))
    assert fingerprint(original_df) == fingerprint(make_df(("y", ""), ("x", None)))
    variants = {
        "same": original_df,
        "moved": make_df((None, "x"), ("y", "")),
        "nulled": make_df(("x", None), ("y", None)),
        "doubled": original_df.union(original_df),
    }
    assert find_checksum_mismatches(
        {name: (original_df, df) for name, df in variants.items()}
    ) == ["doubled", "moved", "nulled"]
