"""Build verified similarity links and connected components from hash buckets, without materialising pairs.

1. Exact duplicates are collapsed into one item.
2. Buckets with mostly the same items are assigned to one bucket group (``home``), so that an item is shuffled to its
   candidates about once, however many buckets they share.
3. In a large group, the items within half the distance threshold of its centre form a clique (``core``). By the
   triangle inequality they are all linked to each other, so their links are counted without comparing them.
4. Each group is split into blocks of bounded size, and a task compares two blocks as a matrix, unless both are
   in the core. It returns at most one row per item: a link count, and a root id that preserves connectivity.
"""

from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.llm.arrays import find_in_sorted, segment_ids, unique_counts
from cashloom.llm.batches import Columns, map_slices
from cashloom.operators.graphs import connected_components
from cashloom.operators.joins import lookup_join
from cashloom.sources.scratch import save, save_with_metrics

# Safety margin that prevents rounding errors from placing an item in a core.
CORE_MARGIN = 1e-9
BLOCK_BYTES = 2 << 20
# Per-item overhead added to each payload size, which bounds the dimensions of a block's comparison matrix.
_ITEM_BYTES = 2048
# Medium-sized groups are split into smaller blocks than memory requires, to increase parallelism.
_FINE_BLOCK_ITEMS, _FINE_BLOCKS = 128, 16
# Small groups are packed together and compared in batches of about this many bytes.
_PACK_BYTES = 128 << 10
_MATRIX_CELLS = 1 << 22
_TILE_RESULT_SCHEMA = pa.schema(
    [("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())]
)


class Similarity(Protocol):
    """A similarity test between payloads, based on a distance that satisfies the triangle inequality."""

    def linked(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix marking which pairs of ``left`` and ``right`` indices are linked."""

    def centre(self, payloads: pa.Array) -> bytes:
        """Return a centre point that is close to most of the payloads."""

    def near(self, payloads: pa.Array, centre: bytes) -> np.ndarray:
        """Return a mask of the payloads within half the distance threshold of ``centre``."""


def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    """Return one row per ``fingerprint``, with its minimum ``id``, its number of ``copies`` and the other columns.

    The other columns must be determined by the fingerprint. Rows with a null id or fingerprint are dropped.
    """
    other_aggs = {
        name: f"first({name})"
        for name in df.columns
        if name not in ("id", "fingerprint")
    }
    valid_rows = df.filter("id IS NOT NULL AND fingerprint IS NOT NULL")
    return save(
        valid_rows.groupBy("fingerprint").agg(
            *named_columns(id="min(id)", copies="count(*)", **other_aggs)
        )
    )


def link_items(
    items: DataFrame,
    item_buckets: DataFrame,
    payloads: DataFrame,
    similarity: Similarity,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``fingerprint``, ``n_links`` and ``component_id`` for each item from ``deduplicate_by_fingerprint``.

    ``items`` must also provide each payload's ``size`` in bytes. Two items are a candidate pair if they share a bucket
    in ``item_buckets`` (id, bucket), and each pair is verified once using ``payloads`` (id, payload).
    ``n_links`` counts original rows: the item's other copies, plus all copies of the items it is linked to.
    """
    sized_items = items.select(
        "id",
        "copies",
        *named_columns(size=f"least(size + {_ITEM_BYTES}, {block_bytes})"),
    )
    members, metrics = save_with_metrics(
        _group_by_home(item_buckets, sized_items), size="coalesce(sum(size), 0)"
    )
    cores = _find_cores(members, payloads, similarity, block_bytes)

    block_payloads = _split_into_blocks(
        members.join(cores.drop("copies"), "id", "left"), block_bytes
    ).join(payloads, "id")
    tiles = derive_columns(
        block_payloads.selectExpr("*", "explode(sequence(0, partners - 1)) AS partner"),
        pack=f"if(crowded, xxhash64(home), pmod(xxhash64(home), {metrics['size'] // _PACK_BYTES + 1}))",
        low="least(block, partner)",
        high="greatest(block, partner)",
    ).drop("size", "crowded", "partners", "partner")
    verified_links = tiles.groupBy("pack", "low", "high").applyInArrow(
        lambda tile: _compare_tile(similarity, tile),
        "id bigint, links bigint, root bigint",
    )
    core_totals = cores.groupBy("core").agg(
        *named_columns(all_copies="sum(copies)", root="min(id)")
    )
    core_links = lookup_join(cores, core_totals, ["core"], "inner").select(
        "id", *named_columns(links="all_copies - copies"), "root"
    )
    all_links = save(
        verified_links.union(core_links)
        .groupBy("id", "root")
        .agg(*named_columns(links="sum(links)"))
    )

    link_counts = all_links.groupBy("id").agg(*named_columns(links="sum(links)"))
    components = connected_components(
        all_links.select(*named_columns(a="id", b="root"))
    ).withColumnRenamed("node", "id")
    output_columns = named_columns(
        n_links="copies - 1 + coalesce(links, 0)",
        component_id="coalesce(component, id)",
    )
    return (
        items.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .select("fingerprint", *output_columns)
    )


def assign_components(df: DataFrame, linked_items: DataFrame) -> DataFrame:
    """Return ``id``, ``n_links``, ``component_id`` and ``kept`` for every row. Unmatched rows become singletons."""
    keyed = df.select(
        "id", *named_columns(fingerprint="if(id IS NULL, NULL, fingerprint)")
    )
    with_components = lookup_join(keyed, linked_items, ["fingerprint"]).select(
        "id",
        *named_columns(
            n_links="coalesce(n_links, 0)", component_id="coalesce(component_id, id)"
        ),
    )
    return derive_columns(with_components, kept="id <=> component_id")


def _group_by_home(item_buckets: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per item and group, listing its shared buckets in this group (``here``) and in ``earlier`` ones.

    Each item votes for the minimum id across its buckets, and a bucket's group (``home``) is its items' maximum vote.
    This co-locates the buckets of one cluster, without letting a bucket of unrelated items merge their clusters.
    """
    buckets = item_buckets.groupBy("bucket").agg(
        *named_columns(least="min(id)", greatest="max(id)")
    )
    shared_buckets = lookup_join(
        item_buckets,
        buckets.filter("least < greatest").drop("greatest"),
        ["bucket"],
        "inner",
    )
    votes = save(
        shared_buckets.select(
            "id", "bucket", *named_columns(vote="min(least) OVER (PARTITION BY id)")
        )
    )
    with_groups = lookup_join(
        votes,
        votes.groupBy("bucket").agg(*named_columns(home="max(vote)")),
        ["bucket"],
        "inner",
    )
    per_item = (
        with_groups.groupBy("id")
        .agg(*named_columns(seats="collect_list(struct(home, bucket))"))
        .join(items, "id")
    )
    return derive_columns(
        per_item.selectExpr("*", "explode(array_distinct(seats.home)) AS home"),
        here="filter(seats, seat -> seat.home = home).bucket",
        earlier="filter(seats, seat -> seat.home < home).bucket",
    ).drop("seats")


def _split_into_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Add each member's ``block`` and ``partners``, the number of blocks (starting at 0) to compare it with.

    The blocks of a group's largest ``core`` are numbered last and are compared only with the remaining blocks.
    Members that need no comparison are dropped.
    """

    def block_count_expr(item_count: str, size: str) -> str:
        min_blocks = f"least(({item_count}) / {_FINE_BLOCK_ITEMS}, {_FINE_BLOCKS})"
        return f"int(ceil(greatest(({size}) / {block_bytes}, {min_blocks})))"

    core_stats = members.groupBy("home", "core").agg(
        *named_columns(items="count(*)", size="sum(size)")
    )
    group_stats = core_stats.groupBy("home").agg(
        *named_columns(
            items="sum(items)",
            size="sum(size)",
            main="max(if(core IS NULL, NULL, struct(items, size, core)))",
        )
    )
    main_stats = "coalesce(main.items, 0)", "coalesce(main.size, 0)"
    block_counts = named_columns(
        inside=block_count_expr(*main_stats),
        outside=block_count_expr(f"items - {main_stats[0]}", f"size - {main_stats[1]}"),
    )
    split_groups = group_stats.select(
        "home", *named_columns(main_core="main.core"), *block_counts
    ).filter("inside > 0 OR outside > 1")
    with_blocks = derive_columns(
        lookup_join(members, split_groups, ["home"]).fillna(
            {"inside": 0, "outside": 1}
        ),
        crowded="inside + outside > 1",
        block="int(if(core = main_core, outside + pmod(xxhash64(id), inside), pmod(xxhash64(id), outside)))",
        partners="if(core = main_core, outside, outside + inside)",
    )
    return with_blocks.filter("partners > 0").drop("main_core", "inside", "outside")


def _find_cores(
    members: DataFrame, payloads: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return ``id``, ``copies`` and a single ``core`` per core member. Each group's centre is computed from block 0."""
    with_blocks = _split_into_blocks(
        derive_columns(members, core="bigint(NULL)"), block_bytes
    )
    large_groups, metrics = save_with_metrics(
        with_blocks.filter("crowded").select("id", "copies", "home", "block"),
        members="count(*)",
    )
    if not metrics["members"]:
        return with_blocks.select("id", "copies", "core").limit(0)

    def find_centre(block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "home": block["home"][:1],
                "centre": [similarity.centre(block["payload"].combine_chunks())],
            }
        )

    with_payloads = save(large_groups.join(payloads, "id"))
    centres = (
        with_payloads.filter("block = 0")
        .groupBy("home")
        .applyInArrow(find_centre, "home bigint, centre binary")
    )
    with_centres = lookup_join(with_payloads, save(centres), ["home"], "inner")
    flagged = map_slices(
        with_centres,
        partial(_flag_near_centre, similarity),
        "near boolean",
        ["id", "copies", "home"],
    )
    return save(
        flagged.filter("near")
        .groupBy("id", "copies")
        .agg(*named_columns(core="min(home)"))
    )


def _flag_near_centre(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    group_ids = batch["home"].to_numpy()
    is_near = np.zeros(batch.num_rows, bool)
    for group_id in np.unique(group_ids):
        group_rows = batch.filter(group_ids == group_id)
        is_near[group_ids == group_id] = similarity.near(
            group_rows["payload"], group_rows["centre"][0].as_py()
        )
    return {"near": is_near}


def _compare_tile(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Verify the pairs across two blocks whose first shared bucket is in this group, skipping same-core pairs."""
    # Deduplicate, since a duplicate input row joins its payload more than once.
    _, first_rows = np.unique(
        np.column_stack([tile["id"], tile["home"]]), axis=0, return_index=True
    )
    (members,) = tile.take(first_rows).combine_chunks().to_batches()
    block_ids = members["block"].to_numpy()
    low = members["low"][0].as_py()
    high = members["high"][0].as_py()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)

    def shares_bucket(buckets: pa.ListArray) -> np.ndarray:
        return (
            count_intersections(
                buckets.flatten().to_numpy(),
                buckets.value_lengths().to_numpy(),
                left,
                right,
            )
            > 0
        )

    # A null core becomes NaN, which never compares equal.
    cores = members["core"].dictionary_encode().indices.to_numpy(zero_copy_only=False)
    adjacency = (
        shares_bucket(members["here"])
        & ~shares_bucket(members["earlier"])
        & (cores[left, None] != cores[right])
    )
    if low == high:
        adjacency &= left[:, None] < right
    if not adjacency.any():
        return _TILE_RESULT_SCHEMA.empty_table()
    adjacency &= similarity.linked(members["payload"], left, right)

    ids = members["id"].to_numpy()
    copies = members["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    roots = ids[_label_components(adjacency, left, right, len(ids))]
    return pa.table(
        [column[link_counts > 0] for column in (ids, link_counts, roots)],
        schema=_TILE_RESULT_SCHEMA,
    )


def count_intersections(
    values: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set other than itself.

    ``values`` holds all sets concatenated, and ``lengths`` holds their sizes.
    """
    unique_values, counts = unique_counts(values)
    shared_values = unique_values[counts > 1]
    rows = segment_ids(lengths)
    columns = find_in_sorted(shared_values, values)
    intersection_sizes = np.zeros((len(left), len(right)))
    chunk_size = max(_MATRIX_CELLS // len(lengths), 1)
    for start in range(0, len(shared_values), chunk_size):
        stop = min(start + chunk_size, len(shared_values))
        in_chunk = (columns >= start) & (columns < stop)
        membership = np.zeros((len(lengths), stop - start), np.float32)
        membership[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += membership[left] @ membership[right].T
    return intersection_sizes


def _label_components(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the minimum index in its connected component."""
    roots = np.arange(n_nodes)
    while True:
        new_roots = roots.copy()
        np.minimum.at(
            new_roots,
            roots[left],
            np.where(adjacency, roots[right], n_nodes).min(axis=1),
        )
        np.minimum.at(
            new_roots,
            roots[right],
            np.where(adjacency, roots[left, None], n_nodes).min(axis=0),
        )
        new_roots = new_roots[new_roots]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots
