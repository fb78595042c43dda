import random
import re

import pytest

from cashloom.llm.substrings import Winnowing, find_repeats, remove_repeated_substrings
from tests.comparing import physical_plan, rows
from tests.llm.corpus import documents, random_text, random_words


def assert_matches_reference(spark, texts: list[str], winnowing: Winnowing) -> None:
    ngram_size = winnowing.min_words
    seen_ngrams = set()
    expected = []
    for doc_id, words in enumerate(map(str.split, texts)):
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(ngram_size)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
        seen_ngrams.update(ngrams)

    deduped_rows = sorted(
        remove_repeated_substrings(
            documents(spark, enumerate(texts)), winnowing
        ).collect()
    )
    assert [
        (row.doc_id, row.n_words, row.n_removed, row.text.split())
        for row in deduped_rows
    ] == expected
    assert all(
        repeat.source_id < row.doc_id for row in deduped_rows for repeat in row.repeats
    )


@pytest.mark.parametrize("winnowing", [Winnowing(11, 3), Winnowing(8, 7)])
def test_two_word_vocabulary_with_frequent_anchors_matches_reference(spark, winnowing):
    rng = random.Random(8)
    assert_matches_reference(
        spark,
        [" ".join(rng.choices("aé", k=rng.randrange(40))) for _ in range(120)],
        winnowing,
    )


def test_overlapping_and_edited_passages_match_reference(spark):
    rng = random.Random(9)
    shared_words = random_words("common", 300)
    texts = []
    for seed in range(150):
        start = rng.randrange(250)
        length = rng.choice([30, 49, 50, 51, 80, 120])
        edited_words = [
            f"{word}!" if i % 37 == seed % 5 else word
            for i, word in enumerate(shared_words)
        ]
        excerpt = rng.choice([shared_words, edited_words])[start : start + length]
        words = random_words(seed, seed % 20) + excerpt + ["end"] * (seed % 2)
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    long_words = random_words("long", 30_000)
    texts += [
        " ".join(long_words),
        " ".join(long_words[:20_000] + ["edit"] + long_words[20_000:]),
        "la " * 3000,
        "la " * 4000,
    ]
    assert_matches_reference(spark, texts, Winnowing())


def test_match_is_extended_in_both_directions_to_one_maximal_repeat(spark):
    passage = random_text("passage", 3000)
    docs_df = documents(
        spark,
        [
            (1, f"{random_text(1, 7)} {passage} {random_text(2)}"),
            (2, f"{random_text(3, 100)} {passage} {random_text(4)}"),
        ],
    )
    repeats = rows(find_repeats(docs_df))
    assert repeats == [(2, 100, 3100, 1)]


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    passage = random_text("passage", 50)
    records = [
        (1, passage),
        (1, passage),
        (2, f" a\tb\n{passage}\n c "),
        (2, f" a\tb\n{passage}\n c "),
        (3, passage),
    ]
    records += [
        (4, None),
        (5, ""),
        (6, f"{random_text(6)} {random_text(6)}"),
        (None, passage),
    ]
    assert rows(
        remove_repeated_substrings(documents(spark, records)),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    ) == [
        (None, passage, 50, 0),
        *[(1, passage, 50, 0)] * 2,
        *[(2, " a\tb\nc ", 53, 50)] * 2,
        (3, "", 50, 50),
        (4, None, 0, 0),
        (5, "", 0, 0),
        (6, f"{random_text(6)} {random_text(6)}", 120, 0),
    ]


def test_texts_are_shuffled_once(spark, small_dir, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plan = physical_plan(
        remove_repeated_substrings(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert len(re.findall(r"FileScan parquet \S*text.*isnotnull\(doc_id", plan)) == 1


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark)).collect() == []
