import random

import pyarrow as pa
import pytest

from cashloom.llm.jaccard import (
    LSHForest,
    JaccardSimilarity,
    drop_near_duplicates,
    jaccard_join,
    build_shingle_sets,
)
from tests.comparing import rows
from tests.llm.corpus import (
    documents,
    reference_connected_components,
    random_text,
    random_words,
)


def shingles(text: str | None) -> frozenset:
    words = (text or "").split()
    return frozenset(
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_jaccard_join(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    doc_ids = range(len(texts))

    def is_similar(i: int, j: int) -> bool:
        return (
            i != j
            and 5 * len(shingle_sets[i] & shingle_sets[j])
            >= 4 * len(shingle_sets[i] | shingle_sets[j])
            > 0
        )

    adjacency = {i: [j for j in doc_ids if is_similar(i, j)] for i in doc_ids}
    return [
        (i, component_id, len(adjacency[i]), i == component_id)
        for i, component_id in sorted(reference_connected_components(adjacency).items())
    ]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    edit_positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if i in edit_positions else word for i, word in enumerate(words)
    )


def test_links_and_components_match_brute_force(spark):
    base_words, chain_words, boundary_words, long_words = (
        random_words(*args)
        for args in [("a", 120), ("b", 400), ("c", 104), ("d", 20_000)]
    )
    texts = [replace_random_words(base_words, seed % 4, seed) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [" ".join(boundary_words[:count]) for count in (104, 84, 83)]
    texts += [
        f"{random_text('boilerplate')} {random_text(seed, seed % 30)}"
        for seed in range(60)
    ]
    texts += [
        " ".join(long_words),
        replace_random_words(long_words, 100, 1),
        " ".join(long_words[:10_000] + random_words("e", 10_000)),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "two words",
        "two\t words",
        "Two words",
        "two words more",
    ]
    random.Random(0).shuffle(texts)

    # Low `crowd` and `block_bytes` limits force oversized LSH nodes and candidate groups that span many blocks.
    joined_df = jaccard_join(
        documents(spark, enumerate(texts)), LSHForest(crowd=8), block_bytes=60_000
    )
    assert rows(joined_df) == brute_force_jaccard_join(texts)


def test_dense_cluster_is_linked_without_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_linked = JaccardSimilarity.linked

    def linked_spy(self, payloads, left, right):
        comparison_count.add(len(left) * len(right))
        return original_linked(self, payloads, left, right)

    monkeypatch.setattr(JaccardSimilarity, "linked", linked_spy)
    # The last text is too far from the cluster center to be in its core, but is still similar to every other text.
    texts = [
        f"{random_text('base', 104)} {suffix}"
        for suffix in [*range(2000), random_text("ending", 20)]
    ]
    joined_df = jaccard_join(documents(spark, enumerate(texts)))
    assert rows(joined_df.groupBy("class_id", "n_links").count()) == [(0, 2000, 2001)]
    assert 2000 <= comparison_count.value < 10_000


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    words = random_words("a", 200)
    records = [
        (3, " ".join(words), "s"),
        (3, " ".join(words), "s"),
        (7, replace_random_words(words, 1, 1)),
        (9, " ".join(words)),
    ]
    docs_df = documents(
        spark,
        [*records, (4, random_text(4)), (5, None), (6, None), (None, " ".join(words))],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id", "source", "kept") == [
        (doc_id, "s" if doc_id == 3 else None, "decoy") for doc_id in (None, 3, 4, 5, 6)
    ]


def test_empty_table(spark):
    assert jaccard_join(documents(spark)).collect() == []


@pytest.mark.parametrize(
    "forest",
    [LSHForest(), LSHForest(threshold=0.5, recall=0.99), LSHForest(threshold=1)],
)
def test_uses_longest_prefixes_that_meet_target_recall(forest):
    extra_levels = forest.extra_levels()
    assert extra_levels == sorted(extra_levels, reverse=True)
    assert forest.miss_chance(extra_levels) <= 1 - forest.recall
    assert (
        forest.threshold == 1
        or forest.miss_chance([levels + 1 for levels in extra_levels])
        > 1 - forest.recall
    )


def test_prefix_collision_rate_matches_recall_model():
    forest = LSHForest()
    texts = [
        " ".join(random_words(seed, 104)[:count])
        for seed in range(500)
        for count in (104, 84)
    ]
    prefixes = forest.paths(build_shingle_sets(pa.array(texts), 5)) >> 12
    collisions = (prefixes[::2] == prefixes[1::2]).sum(axis=1)
    collision_prob = 0.8**forest.shortest_prefix
    assert collisions.mean() == pytest.approx(forest.trees * collision_prob, rel=0.04)
    assert collisions.var() == pytest.approx(
        forest.trees * collision_prob * (1 - collision_prob), rel=0.25
    )


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError):
        LSHForest(threshold=0.1, trees=4)
