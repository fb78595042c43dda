from math import inf, nan

import numpy as np

from cashloom.llm.embeddings import HashTables, hadamard_transform, link_embeddings
from tests.comparing import rows
from tests.llm.corpus import make_df, reference_connected_components


def embeddings(spark, records=()):
    return make_df(spark, "vec_id bigint, embedding array<double>, label int", records)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(normalized.shape)
    orthogonal -= normalized * (orthogonal * normalized).sum(axis=1, keepdims=True)
    return cosine * normalized + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centers = rng.standard_normal((100, 48))
    cluster = make_vectors_at_cosine(
        np.tile(centers[0], (200, 1)), rng.uniform(0.94, 1, (200, 1)), rng
    )
    vectors = np.vstack(
        [
            centers,
            make_vectors_at_cosine(centers, 0.9301, rng),
            make_vectors_at_cosine(centers, 0.9299, rng),
            cluster,
            cluster[:40],
        ]
    )
    vectors, labels = rng.permutation(vectors), rng.choice(
        2, len(vectors), p=[0.8, 0.2]
    )

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = reference_connected_components(
        {i: np.flatnonzero(row).tolist() for i, row in enumerate(adjacency)}
    )
    embeddings_df = embeddings(
        spark, zip(range(len(normalized)), vectors.tolist(), labels.tolist())
    )
    assert rows(link_embeddings(embeddings_df, block_bytes=100_000)) == [
        (i, row.sum(), component_ids[i], i == component_ids[i])
        for i, row in enumerate(adjacency)
    ]


def test_invalid_vectors_are_not_linked(spark):
    invalid = [
        (vector, 1)
        for vector in (None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0])
    ]
    singletons = [*invalid, ([1.0, 1.0], None)] * 2 + [
        ([1.0, 1.0, 0.0], 1),
        ([1.0, 1.0], 2),
        ([-1.0, -1.0], 1),
    ]
    duplicates = [
        (20, [1.0, 1.0], 1),
        (20, [1.0, 1.0], 1),
        (21, [1e300, 1e300], 1),
        (22, [1e-300, 1e-300], 1),
    ]
    records = [
        *((vec_id, *record) for vec_id, record in enumerate(singletons)),
        *duplicates,
        (None, [1.0, 1.0], 1),
    ]
    assert rows(link_embeddings(embeddings(spark, records))) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, *_ in duplicates),
    ]


def test_empty_table(spark):
    assert link_embeddings(embeddings(spark)).collect() == []


def test_hadamard_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.array_equal(hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)))


def test_hash_tables_planned_for_a_billion_vectors_meet_target_recall():
    rng = np.random.default_rng(7)
    tables = HashTables.plan(10**9, threshold=0.93, recall=0.95, probes=4, seed=0)
    vectors = rng.standard_normal((400, 200))
    query_buckets, near_buckets, far_buckets = (
        tables.probe(tables.rotate(batch))
        for batch in (
            vectors,
            make_vectors_at_cosine(vectors, 0.93, rng),
            vectors[::-1],
        )
    )
    assert (query_buckets[..., None] == near_buckets[:, :, None]).any(
        axis=(1, 2, 3)
    ).mean() >= 0.95
    assert not (query_buckets[..., None] == far_buckets[:, :, None]).any()
