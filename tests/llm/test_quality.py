import random
import re
from collections import Counter

import numpy as np
import pytest

from cashloom.llm.quality import (
    METRICS,
    HostRules,
    drop_low_quality,
    fit_prior,
    evaluate_documents,
    url_host,
)
from cashloom.llm.words import WORD_PATTERN
from tests.comparing import rows
from tests.llm.corpus import documents, make_df, random_text

RULES = HostRules("source", trusted_below=0.05)


def reference_quality_metrics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(["a ", "a ", "é😀 ", "\n", "\r\n", "#|", "\xa0", "\t"], k=60)
        )
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "\n \n \n",
        "a " * 5,
        "a " * 6,
        "x" * 300_000,
        f"{random_text(1, 200_000)} {random_text(1, 10)}",
    ]
    evaluated_df = evaluate_documents(documents(spark, enumerate(texts)), RULES)
    assert rows(evaluated_df, "doc_id", *METRICS) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def make_host_documents() -> list[tuple]:
    """Generate a fixed number of clean, symbol-heavy and too-short documents for each host."""
    counts_by_host = {
        "spam": (2, 60, 0),
        "good": (200, 1, 1),
        "mixed": (30, 10, 0),
        "tiny": (0, 1, 0),
        None: (1, 1, 0),
    }
    records = [
        (
            f"{random_text((host, kind, seed), 3 if kind == 'short' else 20)}{'#' * 9 * (kind == 'symbols')}",
            host,
            kind,
        )
        for host, counts in counts_by_host.items()
        for kind, count in zip(("clean", "symbols", "short"), counts)
        for seed in range(count)
    ]
    return [
        (doc_id, *record)
        for doc_id, record in enumerate(records + [("buy now", "mixed", "short")] * 500)
    ]


def test_host_verdicts_smooth_small_host_rates_and_ignore_duplicates(spark):
    evaluated_df = evaluate_documents(documents(spark, make_host_documents()), RULES)
    verdicts = rows(
        evaluated_df.selectExpr(
            "host", "host_verdict", "round(host_failure_rate, 1)"
        ).distinct()
    )
    assert verdicts == [
        (None, "ordinary", None),
        ("good", "trusted", 0.0),
        ("mixed", "ordinary", 0.3),
        ("spam", "blocked", 1.0),
        ("tiny", "ordinary", 0.6),
    ]


def test_filters_documents_according_to_host_verdict(spark):
    edge_cases = [
        (None, random_text(1), None, "odd"),
        (None, None, None, "odd"),
        *[(-1, random_text(2), None, "odd")] * 2,
    ]
    docs_df = documents(spark, make_host_documents() + edge_cases)
    filtered_df = drop_low_quality(docs_df, RULES)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df.groupBy("source", "lang").count()) == [
        (None, "clean", 1),
        (None, "odd", 3),
        ("good", "clean", 200),
        ("good", "symbols", 1),
        ("mixed", "clean", 30),
    ]


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(3)
    text_counts = rng.integers(1, 60, 5000)
    failure_counts = rng.binomial(text_counts, rng.beta(3, 9, len(text_counts)))
    hosts_df = make_df(
        spark,
        "texts bigint, failures bigint",
        zip(text_counts.tolist(), failure_counts.tolist()),
    )
    assert fit_prior(hosts_df) == pytest.approx((3, 9), rel=0.12)


def test_extracts_normalized_host_from_url(spark):
    urls_df = make_df(
        spark,
        "url string",
        [
            ("https://WWW.Example.org/a",),
            ("http://mail.example.org",),
            ("a b",),
            (None,),
        ],
    )
    assert rows(urls_df, url_host("url")) == [
        (None,),
        (None,),
        ("example.org",),
        ("mail.example.org",),
    ]


def test_empty_table(spark):
    assert drop_low_quality(documents(spark), RULES).collect() == []
