"""Jaccard similarity join over word shingles using an LSH forest (Bawa et al., 2005).

Each tree is a prefix trie of MinHash signatures. A document's path through a tree is packed into one integer
with the first hashes in the high bits, so paths sort in trie order and a node is a path without its low bits.
Documents under the same node are candidates, and are verified exactly against their full shingle sets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, literals, named_columns
from cashloom.llm.arrays import (
    segment_offsets,
    find_in_sorted,
    segment_ids,
    salt_hashes,
    mix64,
    unique_counts,
)
from cashloom.llm.batches import Columns, select_id_and_text, map_slices
from cashloom.llm.links import (
    BLOCK_BYTES,
    CORE_MARGIN,
    count_intersections,
    assign_components,
    deduplicate_by_fingerprint,
    link_items,
)
from cashloom.llm.words import TokenizedTexts, hash_windows
from cashloom.operators.joins import lookup_join
from cashloom.sources.scratch import save

# A path packs a hash of the shortest prefix, followed by _LEVELS levels of _LEVEL_BITS bits each.
_LEVELS, _LEVEL_BITS = 3, 4
_MAX_SHORTEST_PREFIX = 8
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LSHForest:
    """A MinHash LSH forest configured with a similarity threshold and a target recall.

    A pair at exactly ``threshold`` becomes a candidate with probability at least ``recall``, and more similar
    pairs are far less likely to be missed. A node with more than ``crowd`` documents is considered crowded
    (a hot bucket), often because of boilerplate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 40
    crowd: int = 64
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or (1 - self.threshold) ** self.trees > 1 - self.recall
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], with enough trees to reach the recall"
            )

    @cached_property
    def shortest_prefix(self) -> int:
        """One less than the longest uniform prefix length that meets the recall, so sparse nodes offset misses in crowded ones."""
        lengths = range(2, _MAX_SHORTEST_PREFIX + 2)
        valid_lengths = [
            length
            for length in lengths
            if (1 - self.threshold**length) ** self.trees <= 1 - self.recall
        ]
        return max(valid_lengths, default=2) - 1

    def miss_chance(self, extra_depths: list[int]) -> float:
        """Return an upper bound on the false negative probability for a pair at the threshold.

        A document with n crowded nodes descends ``extra_depths[n]`` extra levels. A pair whose shortest prefixes
        match in n trees is missed only if all these nodes are crowded and the paths diverge below each of them.
        Both documents then have at least n crowded nodes, so neither descends more than ``extra_depths[n]`` levels.
        """
        match_prob = self.threshold**self.shortest_prefix
        return sum(
            comb(self.trees, n)
            * (match_prob * (1 - self.threshold**levels)) ** n
            * (1 - match_prob) ** (self.trees - n)
            for n, levels in enumerate(extra_depths)
        )

    def extra_levels(self) -> list[int]:
        """Return the extra depth per crowded node count, reduced from leaf depth (most crowded first) to meet the recall."""
        extra_depths = [_LEVELS] * (self.trees + 1)
        while extra_depths[0] and self.miss_chance(extra_depths) > 1 - self.recall:
            extra_depths[extra_depths.count(extra_depths[0]) - 1] -= 1
        return extra_depths

    def paths(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the packed path of each shingle set through each tree."""
        depth = self.shortest_prefix + _LEVELS
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.trees * depth, dtype=np.uint32
            )
            | 1
        )
        signatures = np.full(
            (len(shingle_sets), len(multipliers)), 0xFFFFFFFF, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)

        labels = mix64(salt_hashes(signatures, np.arange(len(multipliers)))).reshape(
            len(shingle_sets), self.trees, depth
        )
        paths = labels[:, :, : self.shortest_prefix].sum(axis=2)
        for level in range(self.shortest_prefix, depth):
            paths = (paths << _LEVEL_BITS) | (labels[:, :, level] >> (64 - _LEVEL_BITS))
        return paths.view(np.int64)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles. A text shorter than ``shingle_words`` is one shingle."""
    words = TokenizedTexts.of(texts)
    word_hashes = words.hashes()
    shingles = hash_windows(word_hashes, shingle_words)
    return [
        (
            unique_counts(shingles[start : stop - shingle_words + 1])[0]
            if stop - start >= shingle_words
            else hash_windows(word_hashes[start:stop], stop - start)
        )
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]


def compute_signatures(
    texts: DataFrame, forest: LSHForest, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each document's ``id``, shingle set ``fingerprint`` (null if empty), set ``size`` in bytes and ``paths``."""
    schema_ddl = "id bigint, fingerprint binary, size bigint, paths array<bigint>"
    return map_slices(
        texts, partial(_compute_batch_signatures, forest), schema_ddl, keep
    )


def _compute_batch_signatures(forest: LSHForest, batch: pa.RecordBatch) -> Columns:
    shingle_sets = build_shingle_sets(batch["text"], forest.shingle_words)
    return {
        "id": batch["doc_id"],
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        "size": [shingles.nbytes for shingles in shingle_sets],
        "paths": pa.ListArray.from_arrays(
            segment_offsets(np.full(len(shingle_sets), forest.trees)),
            forest.paths(shingle_sets).ravel(),
        ),
    }


def path_node(level: str = "0") -> str:
    """Return a SQL expression for the node on ``path`` that is ``level`` levels below the shortest prefix."""
    return f"shiftrightunsigned(path, ({_LEVELS} - {level}) * {_LEVEL_BITS})"


def _find_candidate_buckets(items: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the trie nodes, as ``bucket``, to search for candidate matches of each ``id``."""
    item_paths = derive_columns(
        items.selectExpr("id", "explode(paths) AS path"), top=path_node()
    )
    shared_nodes = (
        item_paths.groupBy("top")
        .count()
        .filter("count > 1")
        .select("top", *named_columns(crowded=f"count > {forest.crowd}"))
    )
    candidates = derive_columns(
        lookup_join(item_paths, shared_nodes, ["top"], "inner"),
        crowds="int(count_if(crowded) OVER (PARTITION BY id))",
    )

    # Also index each document at deeper levels, where a match with fewer crowded nodes may have stopped.
    extra_depths = forest.extra_levels()
    levels_expr = f"if(crowded, sequence(array({literals(extra_depths)})[crowds], {extra_depths[1]}), array(0))"
    candidate_levels = candidates.selectExpr(
        "id", "path", f"explode({levels_expr}) AS level"
    )
    return save(
        candidate_levels.select(
            "id", *named_columns(bucket=f"xxhash64(level, {path_node('level')})")
        )
    )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard ``Similarity`` for the shingle sets of texts. One minus the similarity is a distance metric."""

    threshold: float
    shingle_words: int

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        return np.concatenate(shingle_sets), np.array(
            [len(shingles) for shingles in shingle_sets]
        )

    def linked(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        shingles, sizes = self._sets(payloads)
        intersections = count_intersections(shingles, sizes, left, right)
        return (
            intersections
            / np.maximum(sizes[left, None] + sizes[right] - intersections, 1)
            >= self.threshold
        )

    def centre(self, payloads: pa.Array) -> bytes:
        shingles, doc_freqs = unique_counts(self._sets(payloads)[0])
        return shingles[2 * doc_freqs > len(payloads)].tobytes()

    def near(self, payloads: pa.Array, centre: bytes) -> np.ndarray:
        (shingles, sizes), centre_shingles = self._sets(payloads), np.frombuffer(
            centre, np.uint64
        )
        intersections = np.bincount(
            segment_ids(sizes),
            find_in_sorted(centre_shingles, shingles) < len(centre_shingles),
            len(sizes),
        )
        return (
            intersections / np.maximum(sizes + len(centre_shingles) - intersections, 1)
            >= (1 + self.threshold) / 2 + CORE_MARGIN
        )


def jaccard_join(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each input row.

    Rows are linked if the Jaccard similarity of their shingle sets, built from the unnormalized words of the full
    ``text``, meets the threshold. ``n_links`` counts the other directly linked rows, including identical texts
    and duplicate rows. ``class_id`` is the minimum ID in the connected component, and ``kept`` flags that document.
    Rows with no words or a null ID have no links. Rows with a null ID are kept with a null ``class_id``.
    """
    signatures = save(compute_signatures(select_id_and_text(docs), forest))
    items = deduplicate_by_fingerprint(signatures)
    payloads = select_id_and_text(docs).toDF("id", "payload")
    similarity = JaccardSimilarity(forest.threshold, forest.shingle_words)
    linked = link_items(
        items, _find_candidate_buckets(items, forest), payloads, similarity, block_bytes
    )
    return assign_components(signatures, linked).select(
        *named_columns(doc_id="id", class_id="component_id"), "n_links", "kept"
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep one row, with all columns, for the lowest ID in each near-duplicate cluster. Rows with a null ID are retained."""
    canonical_docs = docs.join(
        jaccard_join(docs, forest).filter("kept").select("doc_id"),
        "doc_id",
        "left_semi",
    )
    return docs.filter("doc_id IS NULL").unionByName(
        canonical_docs.dropDuplicates(["doc_id"])
    )
