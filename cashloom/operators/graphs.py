"""Graph algorithms built from iterative joins and aggregations. The iteration count is logarithmic in
path length, and no iteration collects a node's neighbours in a single task."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.operators.joins import lookup_join, union_by_name
from cashloom.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the minimum node reachable over the undirected ``edges`` (a, b).

    The minimum node of each component, and therefore any isolated node, is omitted. This is the
    alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), with each neighbourhood minimum computed using partial aggregation.
    """
    checkpointer = IterationCheckpointer()
    links, _ = checkpointer.advance(
        edges.filter("a <> b")
        .select(*named_columns(high="greatest(a, b)", low="least(a, b)"))
        .distinct(),
        links="count(*)",
    )
    while True:
        links, large_star_metrics = checkpointer.advance(
            _large_star(links), moved="count_if(moved)"
        )
        links, small_star_metrics = checkpointer.advance(
            _small_star(links.drop("moved")), moved="count_if(moved)"
        )
        links = links.drop("moved")
        if not large_star_metrics["moved"] and not small_star_metrics["moved"]:
            return links.select(*named_columns(node="high", component="low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(*named_columns(least="min(low)"))
        .withColumnRenamed("high", "low")
    )
    relinked = lookup_join(edges, min_neighbours, ["low"])
    return relinked.select(
        "high", *named_columns(low="coalesce(least, low)", moved="least IS NOT NULL")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(*named_columns(least="min(low)"))
    relinked = lookup_join(edges, min_neighbours, ["high"], "inner").select(
        *named_columns(
            high="if(low = least, high, low)", low="least", moved="low <> least"
        )
    )
    return relinked.groupBy("high", "low").agg(*named_columns(moved="max(moved)"))


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` ancestor and its ``depth`` below that root.

    ``edges`` has one row (node, parent) per node with a parent. Nodes whose ancestry leads into a cycle
    are omitted. Pointer jumping doubles the distance covered by each unresolved node per iteration;
    if an iteration resolves no nodes, only cycles remain.
    """
    non_roots = edges.select(*named_columns(parent="node", continues="true"))
    initial_state = lookup_join(edges, non_roots, ["parent"]).select(
        "node", *named_columns(root="parent", depth="1L", done="continues IS NULL")
    )
    checkpointer = IterationCheckpointer()
    state, metrics = checkpointer.advance(initial_state, open="count_if(NOT done)")
    previous_open_count = None
    while metrics["open"] not in (0, previous_open_count):
        previous_open_count = metrics["open"]
        ancestors = state.select(
            *named_columns(
                root="node", next_root="root", next_depth="depth", next_done="done"
            )
        )
        updated = lookup_join(
            state.filter("NOT done"), ancestors, ["root"], "inner"
        ).select(
            "node",
            *named_columns(
                root="next_root", depth="depth + next_depth", done="next_done"
            )
        )
        state, metrics = checkpointer.advance(
            union_by_name([state.filter("done"), updated]), open="count_if(NOT done)"
        )
    return state.filter("done").drop("done")


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path length (``steps``) from each ``source`` to each reachable ``target``.

    ``edges`` are directed, and ``steps`` is infinite if a path passes through a cycle. The result can
    contain every pair of nodes, so this is meant for metadata graphs, such as a database's foreign keys.
    """
    metric_exprs = {
        "pairs": "count(*)",
        "finite_steps": "sum(if(steps < double('inf'), steps, 0))",
    }
    checkpointer = IterationCheckpointer()
    paths, metrics = checkpointer.advance(
        derive_columns(edges.select("source", "target").distinct(), steps="1D"),
        **metric_exprs
    )
    previous_metrics = None
    while metrics != previous_metrics:
        previous_metrics = metrics
        next_paths = paths.select(
            *named_columns(target="source", farther="target", more="steps")
        )
        extended_paths = paths.join(next_paths, "target").select(
            "source",
            *named_columns(
                target="farther",
                steps="if(source = farther, double('inf'), steps + more)",
            )
        )
        merged = (
            union_by_name([paths, extended_paths])
            .groupBy("source", "target")
            .agg(*named_columns(steps="max(steps)"))
        )
        paths, metrics = checkpointer.advance(merged, **metric_exprs)
    return paths
