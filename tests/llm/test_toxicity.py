"""Tests for the toxicity classifier. All "toxic" terms are synthetic nonsense."""

import random

import numpy as np
import pytest

from cashloom.llm.toxicity import train_toxicity_model, score_toxicity
from tests.comparing import rows
from tests.llm.corpus import documents, make_df, random_words

VOCABULARY = [*random_words("vocabulary", 400), *["sour", "tux"] * 10]


def text(seed: int, is_toxic: bool, num_words: int = 60) -> str:
    """Generate random text. Toxic text contains variants of one stem, or a bigram of individually benign words."""
    rng = random.Random(seed)
    words = (
        " ".join(rng.choices(VOCABULARY, k=num_words))
        .replace("sour tux", "sour and tux")
        .split()
    )
    for _ in range(is_toxic * num_words // 20):
        toxic_term = f"Zyrq{rng.choice(VOCABULARY)}!" if seed % 2 else "sour tux"
        words.insert(rng.randrange(num_words), toxic_term)
    return " ".join(words)


def labels(spark, records=()):
    return make_df(spark, "doc_id bigint, toxic int", records)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on data where a third of the rows are near-duplicates of one toxic text."""
    examples = [
        (seed, text(seed, seed % 5 == 0), int(seed % 5 == 0)) for seed in range(600)
    ]
    examples += [(seed, f"{text(5, True, 400)} {seed}", 1) for seed in range(600, 900)]
    examples += [
        (900, None, 1),
        (901, "", 0),
        (902, "zyrq", None),
        (903, "zyrq", 7),
        (None, "zyrq", 0),
        examples[0],
    ]
    label_rows = [(doc_id, toxic) for doc_id, _, toxic in examples] + [(999, 1)]
    return train_toxicity_model(
        documents(spark, [record[:2] for record in examples]), labels(spark, label_rows)
    )


def test_classifies_held_out_texts_accurately(spark, model):
    docs_df = documents(
        spark, [(seed, text(seed, seed % 3 == 0)) for seed in range(1000, 1300)]
    )
    ((accuracy,),) = rows(
        score_toxicity(docs_df, model), "avg(int((score >= 0.5) = (doc_id % 3 = 0)))"
    )
    assert accuracy >= 0.98


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    pieces = np.append(model.pieces, np.uint64(1))
    for context in [*np.unique(model.bigrams >> 32), *pieces[-3:]]:
        assert model.probabilities(context << 32 | pieces).sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_score_uses_full_text_and_is_length_normalized(spark, model):
    text_with_toxic_suffix = f"{text(1, False, 20_000)} {text(3, True, 80_000)}"
    records = [
        (1, text_with_toxic_suffix),
        (2, text(2, False, 100_000)),
        (3, None),
        (4, ""),
        (5, "42"),
        (5, "42"),
        (None, text(7, True)),
    ]
    assert rows(
        score_toxicity(documents(spark, records), model),
        "doc_id",
        "round(score)",
        "margin IS NULL",
    ) == [
        (None, 1, False),
        (1, 1, False),
        (2, 0, False),
        *((doc_id, 0, True) for doc_id in (3, 4, 5, 5)),
    ]


def test_training_respects_sample_and_model_size_limits(spark):
    docs_df = documents(
        spark, [(seed, text(seed, seed % 2 == 1)) for seed in range(200)]
    )
    small_model = train_toxicity_model(
        docs_df,
        labels(spark, [(seed, seed % 2) for seed in range(200)]),
        30,
        max_ngrams=20,
    )
    assert len(small_model.pieces) == 20 and len(small_model.bigrams) <= 20
    assert rows(
        score_toxicity(docs_df, small_model), "every((score >= 0.5) = (doc_id % 2 = 1))"
    ) == [(True,)]


def test_handles_empty_input(spark):
    untrained_model = train_toxicity_model(documents(spark), labels(spark))
    assert rows(
        score_toxicity(documents(spark, [(1, "words")]), untrained_model),
        "score < 0.5",
        "margin",
    ) == [(True, 0)]
    assert score_toxicity(documents(spark), untrained_model).collect() == []
