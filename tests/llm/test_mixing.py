import random
from collections import Counter
from dataclasses import replace

import pytest

from cashloom.llm.mixing import Level, Recipe, keep_mixture, mix_sources, plan_budgets
from tests.comparing import rows
from tests.llm.corpus import documents, make_df

LEVELS = [
    Level("domain", "domain", {"web": 3, "junk": 0}),
    Level("lang", "lang", {("web", "en"): 2}),
    Level("source", "source"),
]
AVAILABLE_TOKENS = {
    ("books", "de", "e"): 10_000,
    ("books", "en", "d"): 10_000,
    ("junk", "en", "f"): 10_000,
    ("web", None, "c"): 1000,
    ("web", "en", "a"): 100,
    ("web", "en", "b"): 700,
}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (1200, {"a": 100, "b": 500, "c": 300, "d": 150, "e": 150}),
        (2000, {"a": 100, "b": 700, "c": 700, "d": 250, "e": 250}),
        (4001, {"a": 100, "b": 700, "c": 1000, "d": 1100, "e": 1101}),
        (10**9, {"a": 100, "b": 700, "c": 1000, "d": 10_000, "e": 10_000}),
    ],
    ids=[
        "a source is short",
        "a language is short",
        "a domain is short",
        "the corpus is short",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark, total, budgets):
    leaves = [(*path, tokens) for path, tokens in AVAILABLE_TOKENS.items()]
    token_counts_df = make_df(
        spark, "domain string, lang string, source string, n_tokens bigint", leaves
    )
    assert dict(
        rows(plan_budgets(token_counts_df, Recipe(LEVELS, total)), "source", "budget")
    ) == budgets | {"f": 0}


def reference_allocation(budget, capacities, weights):
    """Allocate the budget by weight, capping each child at its capacity and recursively redistributing the rest."""
    unit_share = budget / sum(weights.get(child, 1) for child in capacities)
    capped = {
        child: tokens
        for child, tokens in capacities.items()
        if tokens < unit_share * weights.get(child, 1)
    }
    uncapped = {
        child: tokens for child, tokens in capacities.items() if child not in capped
    }
    if capped and uncapped:
        return capped | reference_allocation(
            budget - sum(capped.values()), uncapped, weights
        )
    return capped or {child: unit_share * weights.get(child, 1) for child in uncapped}


def test_budgets_match_reference_for_many_siblings_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    available_tokens = {
        lang: {f"host{i}": int(50 * rng.paretovariate(1)) for i in range(num_hosts)}
        for lang, num_hosts in {"en": 5000, "de": 2000, None: 3}.items()
    }
    lang_weights = {"en": 0.7, "de": 0.1}
    host_weights = {f"host{i}": rng.uniform(0.001, 30) for i in range(20)}
    leaves = [
        (lang, *host)
        for lang, hosts in available_tokens.items()
        for host in hosts.items()
    ]
    recipe = Recipe(
        [Level("lang", "lang", lang_weights), Level("source", "source", host_weights)],
        total_tokens=1_000_003,
    )
    allocations = plan_budgets(
        make_df(spark, "lang string, source string, n_tokens bigint", leaves), recipe
    ).collect()

    assert sum(leaf.budget for leaf in allocations) == recipe.total_tokens
    assert all(0 <= leaf.budget <= leaf.available for leaf in allocations)
    capacities = {lang: sum(hosts.values()) for lang, hosts in available_tokens.items()}
    for lang, share in reference_allocation(
        recipe.total_tokens, capacities, lang_weights
    ).items():
        budgets = {
            leaf.source: leaf.budget for leaf in allocations if leaf.lang == lang
        }
        assert sum(budgets.values()) == pytest.approx(share, abs=1)
        assert budgets == pytest.approx(
            reference_allocation(
                sum(budgets.values()), available_tokens[lang], host_weights
            ),
            abs=1,
        )


SOURCE_RECIPE = Recipe([Level("source", "source")], total_tokens=1500, max_epochs=3)
RECORDS = [(doc_id, "word " * (1 + doc_id % 20), "hot") for doc_id in range(400)]
RECORDS += [(doc_id, "word " * 30, "small") for doc_id in range(400, 410)]
RECORDS += [
    *[(500, "word " * 10, None)] * 2,
    (501, None, "hot"),
    (502, "", "mute"),
    (None, "word", "hot"),
]


@pytest.fixture(scope="module")
def mixture(spark):
    return rows(mix_sources(documents(spark, RECORDS), SOURCE_RECIPE))


def test_each_leaf_is_sampled_in_full_epochs_then_a_partial_epoch(mixture):
    token_counts = Counter()
    for _, source, epoch, _, tokens_used in mixture:
        token_counts[source, epoch] += tokens_used
    assert token_counts == {
        ("hot", 0): 735,
        ("small", 0): 300,
        ("small", 1): 300,
        ("small", 2): 135,
    } | {(None, epoch): 10 for epoch in range(3)}
    assert len({(doc_id, epoch) for doc_id, _, epoch, *_ in mixture}) == len(mixture)
    assert (
        max(
            Counter(
                source
                for _, source, _, n_tokens, tokens_used in mixture
                if tokens_used < n_tokens
            ).values()
        )
        == 1
    )


def test_sampling_follows_seeded_order_regardless_of_partitioning(
    spark, mixture, settings
):
    hot_source_df = documents(spark, RECORDS[:400])
    ordered_ids = [
        row.doc_id
        for row in hot_source_df.selectExpr("doc_id", "xxhash64(0, 0, doc_id) AS draw")
        .sort("draw")
        .collect()
    ]
    sampled_ids = {doc_id for doc_id, source, *_ in mixture if source == "hot"}
    assert sampled_ids == set(ordered_ids[: len(sampled_ids)])

    settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        rows(mix_sources(documents(spark, RECORDS[::-1], partitions=7), SOURCE_RECIPE))
        == mixture
    )


def test_returns_untruncated_documents_once_per_sampled_epoch(spark):
    docs_df = documents(spark, [*RECORDS[-5:], (600, "word " * 300_000, "long")])
    sampled_df = keep_mixture(docs_df, replace(SOURCE_RECIPE, seed=1))
    assert sampled_df.dtypes == docs_df.dtypes
    assert rows(sampled_df, "doc_id", "length(text)", "epoch") == [
        (500, 50, "decoy")
    ] * 3 + [(600, 1_500_000, "decoy")]


def test_keep_mixture_matches_mix_sources(spark, mixture):
    sampled_df = keep_mixture(documents(spark, RECORDS), SOURCE_RECIPE)
    assert rows(sampled_df, "doc_id") == [(doc_id,) for doc_id, *_ in mixture]


def test_empty_table(spark):
    assert (
        mix_sources(
            documents(spark), replace(SOURCE_RECIPE, total_tokens=None)
        ).collect()
        == []
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        Level("source", "source", {"a": -1})
