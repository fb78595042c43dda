"""Near-duplicate vector detection using cross-polytope LSH (Andoni et al., 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms) and returns
the nearest signed axis. A table's bucket key combines several hashes. Each vector also probes its closest
neighbouring buckets (multi-probe LSH), and all vectors that share a bucket are verified by cosine similarity.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.llm.arrays import salt_hashes, mix64
from cashloom.llm.batches import Columns, map_slices
from cashloom.llm.links import (
    BLOCK_BYTES,
    CORE_MARGIN,
    assign_components,
    deduplicate_by_fingerprint,
    link_items,
)
from cashloom.sources.scratch import save

# Each hash uses a fixed number of rotated coordinates, so collision probability is independent of vector dimension.
_AXES = 64
_ROTATION_ROUNDS = 3
_RUNNERS_UP = 2
_SIMULATED_PAIRS = 4000
# Minimum buckets in each table per vector of the largest label, to keep random collisions rare.
_BUCKETS_PER_VECTOR = 256
_ROTATED_BYTES = 4 << 20


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape, half = columns.shape, len(columns) // 2
    while half:
        first, second = columns.reshape(len(columns) // (2 * half), 2, -1).swapaxes(
            0, 1
        )
        columns = np.stack([first + second, first - second], axis=1).reshape(shape)
        half //= 2
    return columns


@dataclass(frozen=True)
class HashTables:
    """Multi-probe LSH with ``tables`` tables, each using ``hashes`` hash functions and ``probes`` probes per vector."""

    tables: int
    hashes: int
    probes: int
    seed: int

    @classmethod
    def plan(
        cls, num_vectors: int, threshold: float, recall: float, probes: int, seed: int
    ) -> Self:
        """Choose enough hashes for ``num_vectors`` and enough tables to reach ``recall`` on simulated pairs at the threshold."""
        num_hashes = ceil(log(max(num_vectors, 1) * _BUCKETS_PER_VECTOR, 2 * _AXES))
        trial_table = cls(1, num_hashes, probes, seed)
        base, noise = np.random.default_rng(seed).standard_normal(
            (2, _AXES, _SIMULATED_PAIRS, 1, num_hashes)
        )
        perturbed = threshold * base + sqrt(1 - threshold**2) * noise
        collisions = (
            (trial_table.probe(base).swapaxes(1, 2) == trial_table.probe(perturbed))
            .any(axis=(1, 2))
            .sum()
        )
        # Use a conservative estimate: two standard errors below the simulated collision rate.
        collision_prob = max(collisions - 2 * sqrt(collisions), 1) / _SIMULATED_PAIRS
        return cls(ceil(log(1 - recall, 1 - collision_prob)), num_hashes, probes, seed)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading coordinates of each vector under each rotation, indexed by (axis, vector, table, hash)."""
        padded_dim = max(_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        sign_flips = np.random.default_rng(self.seed).choice(
            [-1, 1], (_ROTATION_ROUNDS, padded_dim, 1, self.tables, self.hashes)
        )
        rotated = np.pad(
            vectors.T, ((0, padded_dim - vectors.shape[1]), (0, 0))
        ).astype(np.float32)[:, :, None, None]
        for signs in sign_flips.astype(np.float32):
            rotated = hadamard_transform(rotated * signs)
        return rotated[:_AXES]

    def probe(self, rotated: np.ndarray) -> np.ndarray:
        """Return the primary bucket per vector and table, followed by the closest buckets that differ in one hash."""
        rotated = np.ascontiguousarray(np.moveaxis(rotated, 0, -1))
        top_axes = np.argsort(-np.abs(rotated), axis=-1)[..., : 1 + _RUNNERS_UP]
        top_coords = np.take_along_axis(rotated, top_axes, axis=-1)
        hash_ids = np.arange(self.tables * self.hashes).reshape(
            self.tables, self.hashes, 1
        )
        vertices = mix64((hash_ids * _AXES + top_axes) * 2 + (top_coords < 0))

        primary_buckets = vertices[..., 0].sum(axis=-1, keepdims=True)
        per_table_shape = (len(rotated), self.tables, -1)
        margins = (np.abs(top_coords[..., :1]) - np.abs(top_coords[..., 1:])).reshape(
            per_table_shape
        )
        bucket_deltas = (vertices[..., 1:] - vertices[..., :1]).reshape(per_table_shape)
        probe_deltas = np.take_along_axis(
            bucket_deltas, np.argsort(margins, axis=-1)[..., : self.probes - 1], axis=-1
        )
        return np.concatenate(
            [primary_buckets, primary_buckets + probe_deltas], axis=-1
        )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to zero-padded rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_buckets(tables: HashTables, batch: pa.RecordBatch) -> Columns:
    dims = batch["vector"].value_lengths().to_numpy()
    ids, buckets = [], []
    for dim in np.unique(dims):
        dim_batch = batch.filter(dims == dim)
        probed_buckets = tables.probe(
            tables.rotate(_to_scaled_matrix(dim_batch["vector"]))
        ).reshape(dim_batch.num_rows, -1)
        ids.append(np.repeat(dim_batch["id"].to_numpy(), probed_buckets.shape[1]))
        buckets.append(
            salt_hashes(probed_buckets, dim_batch["space"].to_numpy()[:, None])
            .view(np.int64)
            .ravel()
        )
    return {"id": np.concatenate(ids), "bucket": np.concatenate(buckets)}


@dataclass(frozen=True)
class CosineSimilarity:
    """Cosine ``Similarity`` for vectors. The corresponding distance metric is the angle between them."""

    threshold: float

    def linked(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        matrix = _to_scaled_matrix(payloads)
        norms = np.linalg.norm(matrix, axis=1)
        return (
            matrix[left] @ matrix[right].T / (norms[left, None] * norms[right])
            >= self.threshold
        )

    def centre(self, payloads: pa.Array) -> bytes:
        matrix = _to_scaled_matrix(payloads)
        return np.median(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True), axis=0
        ).tobytes()

    def near(self, payloads: pa.Array, centre: bytes) -> np.ndarray:
        matrix = _to_scaled_matrix(payloads)
        centre_vector = np.frombuffer(centre)
        dot_products = (
            matrix[:, : len(centre_vector)] @ centre_vector[: matrix.shape[1]]
        )
        half_angle_cosine = sqrt((1 + self.threshold) / 2)
        return (
            dot_products
            > half_angle_cosine
            * np.linalg.norm(matrix, axis=1)
            * np.linalg.norm(centre_vector)
            + CORE_MARGIN
        )


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.9999,
    probes: int = 4,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (vec_id, embedding, label) row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. A pair at the threshold is found with probability ``recall``, and closer pairs with higher
    probability. Identical vectors and duplicate rows are always found. ``component_id`` is the minimum ID in the
    connected component, and ``kept`` flags the vector with that ID.

    A row has no links if its ID or label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Rows with a null ID are kept with a null component.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and probes > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and probes must be positive"
        )
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"""
    fingerprinted = vectors.select(
        *named_columns(
            id="bigint(vec_id)",
            fingerprint=f"if({is_valid}, array(xxhash64(label, embedding), xxhash64(0, embedding, label)), NULL)",
            space="xxhash64(label, size(embedding))",
            vector="embedding",
        )
    )
    items = derive_columns(
        deduplicate_by_fingerprint(fingerprinted), size="4L * size(vector)"
    )
    (max_group_size,) = (
        items.groupBy("space").count().selectExpr("coalesce(max(count), 0)").first()
    )
    tables = HashTables.plan(max_group_size, threshold, recall, probes, seed)
    bucket_assignments = map_slices(
        items.select("id", "space", "vector"),
        partial(_assign_buckets, tables),
        "id bigint, bucket bigint",
        slice_bytes=_ROTATED_BYTES // (tables.tables * tables.hashes),
    )
    payloads = items.select("id", *named_columns(payload="vector"))
    linked = link_items(
        items,
        save(bucket_assignments),
        payloads,
        CosineSimilarity(threshold),
        block_bytes,
    )
    return assign_components(fingerprinted, linked).withColumnRenamed("id", "vec_id")
