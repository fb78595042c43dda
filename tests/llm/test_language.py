import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from cashloom.errors import JobRejectedError
from cashloom.llm import language
from cashloom.llm.language import PhraseParser, identify_languages, learn_languages
from tests.comparing import rows
from tests.llm.corpus import documents

# Synthetic languages. The first two share an alphabet, so only longer matches can distinguish them.
SYLLABLES = {
    "ka": ["ka", "ti", "nu", "so"],
    "ak": ["akt", "ins", "uo", "sk"],
    "el": ["λα", "μι", "ξο", "ρυ"],
}


def generate_text(lang: str, seed: int, num_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@examples(database=None, deadline=None)
@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=60))
def test_phrase_count_uses_greedy_longest_match(sample, text):
    phrase_count, remaining = 0, text
    while remaining:
        match_length = max(
            length
            for length in range(len(remaining) + 1)
            if remaining[:length] in sample
        )
        phrase_count, remaining = phrase_count + 1, remaining[max(match_length, 1) :]
    passage = np.frombuffer(text.encode().ljust(64, b"\xff"), np.uint8)[:, None]
    assert PhraseParser.of("x", sample.encode()).count_phrases(passage).tolist() == [
        phrase_count
    ]


@pytest.fixture(scope="module")
def parsers(spark):
    """Train parsers on imbalanced data: one language has far more text, and another is mostly duplicate rows."""
    training_rows = [
        (seed, generate_text("ka", seed), None, "ka") for seed in range(200)
    ]
    training_rows += [
        (seed, generate_text(lang, seed), None, lang)
        for lang in ("ak", "el")
        for seed in range(3)
    ]
    training_rows += [(0, generate_text("ak", 0), None, "ak")] * 300 + [
        (None, None, None, "mute"),
        (1, generate_text("ak", 9), None, None),
    ]
    return learn_languages(documents(spark, training_rows), sample_passages=50)


def test_identifies_language_of_unseen_texts(spark, parsers):
    expected = [(seed, lang) for seed, lang in enumerate(list(SYLLABLES) * 20, 1000)]
    docs_df = documents(
        spark,
        [
            (seed, generate_text(lang, seed, 6).upper(), None, "misleading")
            for seed, lang in expected
        ],
    )
    assert [parser.language for parser in parsers] == ["ak", "el", "ka"]
    assert (
        rows(
            identify_languages(docs_df, parsers).filter("score > 0 AND score < 1"),
            "doc_id",
            "lang_pred",
        )
        == expected
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, parsers):
    long_text = generate_text("ka", 1, 5000) + " " + generate_text("ak", 2, 100_000)
    records = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "12 + 3 € 😀"),
        *[(5, generate_text("el", 5))] * 2,
        (None, "kati"),
    ]
    assert rows(
        identify_languages(documents(spark, records), parsers),
        "doc_id",
        "lang_pred",
        "score > 0",
    ) == [
        (None, "ka", True),
        (1, "ak", True),
        *((doc_id, "und", False) for doc_id in (2, 3, 4)),
        *[(5, "el", True)] * 2,
    ]


def test_tie_returns_first_language_with_zero_confidence(spark):
    tied_parsers = [PhraseParser.of(name, b"same words ") for name in "ab"]
    assert rows(
        identify_languages(documents(spark, [(1, "words")]), tied_parsers),
        "lang_pred",
        "score",
    ) == [("a", 0.0)]


def test_empty_tables(spark, parsers):
    empty_parsers = learn_languages(documents(spark))
    assert rows(
        identify_languages(documents(spark, [(1, "words")]), empty_parsers)
    ) == [(1, "und", 0.0, None)]
    assert identify_languages(documents(spark), parsers).collect() == []


def test_rejects_model_exceeding_max_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(JobRejectedError):
        learn_languages(
            documents(spark, [(1, "one", None, "a"), (2, "two", None, "b")])
        )
