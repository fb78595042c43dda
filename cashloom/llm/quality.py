"""Heuristic quality filters whose strictness depends on the failure rate of each document's host.

Each host's failure rate is shrunk towards the overall rate using a beta prior fitted to all hosts (empirical
Bayes), so a few bad or good pages are not enough to mark a small host as blocked or trusted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.llm.arrays import (
    coverage_mask,
    find_in_sorted,
    find_runs,
    salt_hashes,
    unique_counts,
)
from cashloom.llm.batches import Columns, select_id_and_text, map_slices
from cashloom.llm.words import (
    NEWLINE,
    TokenizedTexts,
    hash_spans,
    hash_windows,
    word_byte_mask,
)
from cashloom.operators.joins import lookup_join
from cashloom.sources.scratch import save

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# SQL predicates over the metrics that mark a document as failed. Base rules apply even to trusted hosts.
BASE_RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
}
SOFT_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class HostRules:
    """``host`` is a SQL expression, such as ``url_host("url")``. Both thresholds apply to its smoothed failure rate."""

    host: str
    trusted_below: float = 0.02
    blocked_above: float = 0.7
    soft_rules: Mapping[str, str] = field(default_factory=SOFT_RULES.copy)


def url_host(url: str) -> str:
    """Return SQL for a URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has no host."""
    return rf"regexp_replace(lower(try_parse_url({url}, 'HOST')), '^(www|m)\\.', '')"


def _compute_metrics(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.of(batch["text"])
    data = words.data

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.byte_bounds[:-1], dtype=np.int64)

    line_starts, line_stops = find_runs(data != NEWLINE)
    first_words = np.searchsorted(words.starts, line_starts)
    has_words = first_words < np.searchsorted(words.starts, line_stops)
    first_words = first_words[has_words]
    line_hashes = salt_hashes(
        hash_spans(data, line_starts[has_words], line_stops[has_words]),
        words.rows[first_words],
    )
    first_occurrences = np.unique(line_hashes, return_index=True)[1]

    ngram_starts = words.window_starts(REPEAT_WORDS)
    ngram_hashes = salt_hashes(
        hash_windows(words.hashes(), REPEAT_WORDS)[ngram_starts],
        words.rows[ngram_starts],
    )
    unique_hashes, counts = unique_counts(ngram_hashes)
    repeated_hashes = unique_hashes[counts > 1]
    repeat_starts = ngram_starts[
        find_in_sorted(repeated_hashes, ngram_hashes) < len(repeated_hashes)
    ]

    return {
        "n_words": words.counts,
        "word_chars": count_bytes(word_byte_mask(data) & (data & 0xC0 != 0x80)),
        "n_symbols": count_bytes(np.isin(np.arange(256), list(SYMBOLS))[data]),
        "n_lines": words.count_per_text(first_words),
        "n_dup_lines": words.count_per_text(np.delete(first_words, first_occurrences)),
        "n_repeat_words": words.count_per_text(
            coverage_mask(repeat_starts, repeat_starts + REPEAT_WORDS, len(words.rows))
        ),
    }


def _match_moments(hosts: DataFrame, strength: float) -> tuple[float, float]:
    """Estimate the prior's mean and strength, weighting each host by its precision under the given ``strength``."""
    host_rates = derive_columns(
        hosts, rate="failures / texts", weight=f"texts / (texts + {literal(strength)})"
    )
    terms = ("1", "rate", "rate * rate", "weight", "1 / texts", "weight / texts")
    total_weight, *sums = host_rates.selectExpr(
        *(f"sum(weight * {term})" for term in terms)
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not total_weight:
        return 0.0, max_strength
    mean, mean_square, mean_weight, noise, weighted_noise = (
        value / total_weight for value in sums
    )
    # Expected variance of the rates if all hosts shared one true rate (min), or if every rate were 0 or 1 (max).
    min_var, max_var = (
        mean * (1 - mean) * factor
        for factor in (
            noise - weighted_noise / total_weight,
            1 - mean_weight / total_weight,
        )
    )
    excess_var = mean_square - mean**2 - min_var
    fitted_strength = (
        (max_var - min_var) / excess_var - 1 if excess_var > 1e-12 else max_strength
    )
    return mean, min(max(fitted_strength, min_strength), max_strength)


def fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on failure rates to each host's ``texts`` and ``failures``, and return ``(alpha, beta)``.

    Uses the method of moments, matching the mean host rate and the variance not explained by sampling noise. An
    initial equal-weight fit provides the weights for a second fit (Kleinman, 1973), so that neither one huge host
    nor many tiny ones dominate the estimate.
    """
    _, strength = _match_moments(hosts, 0.0)
    mean, strength = _match_moments(hosts, strength)
    return mean * strength, (1 - mean) * strength


def classify_hosts(rule_results: DataFrame, rules: HostRules) -> DataFrame:
    """Return ``host_failure_rate`` and ``host_verdict`` per ``host``, counting each of its distinct texts once."""
    texts = rule_results.select(
        "host", "content", *named_columns(failed="size(failed_rules) > 0")
    ).distinct()
    counts = named_columns(texts="count(*)", failures="count_if(failed)")
    hosts = save(texts.filter("host IS NOT NULL").groupBy("host").agg(*counts))
    alpha, beta = fit_prior(hosts)
    host_rates = hosts.select(
        "host",
        *named_columns(
            host_failure_rate=f"(failures + {literal(alpha)}) / (texts + {literal(alpha + beta)})"
        ),
    )
    verdict_expr = f"""CASE WHEN host_failure_rate > {rules.blocked_above} THEN 'blocked'
        WHEN host_failure_rate < {rules.trusted_below} THEN 'trusted' ELSE 'ordinary' END"""
    return derive_columns(host_rates, host_verdict=verdict_expr)


def _content_hash(rules: HostRules) -> str:
    """Return SQL hashing the text and host, which determine a row's result. Works as a join key even for null ids."""
    return f"xxhash64(string(text), 0, string({rules.host}))"


def evaluate_documents(docs: DataFrame, rules: HostRules) -> DataFrame:
    """Return ``doc_id``, the ``METRICS``, ``failed_rules``, ``base_failed``, ``kept`` and host columns for each row.

    All documents from a ``blocked`` host are rejected. Those from a ``trusted`` host are rejected only if they fail
    a base rule, and those from an ``ordinary`` host if they fail any rule. A null host is treated as ordinary and
    has a null ``host_failure_rate``. Null and empty texts have no words, so they fail.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once in the text.
    """
    texts = select_id_and_text(
        docs, host=f"string({rules.host})", content=_content_hash(rules)
    )
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    metrics = map_slices(texts, _compute_metrics, schema, ["doc_id", "host", "content"])
    all_rules = {**BASE_RULES, **rules.soft_rules}
    failure_exprs = ", ".join(
        f"if({rule}, {literal(name)}, NULL)" for name, rule in all_rules.items()
    )
    rule_results = save(
        derive_columns(
            metrics,
            failed_rules=f"array_compact(array({failure_exprs}))",
            base_failed=" OR ".join(BASE_RULES.values()),
        )
    )
    keep_expr = """CASE host_verdict WHEN 'blocked' THEN false WHEN 'trusted' THEN NOT base_failed
        ELSE size(failed_rules) = 0 END"""
    with_verdicts = lookup_join(
        rule_results, classify_hosts(rule_results, rules), ["host"]
    )
    return derive_columns(
        with_verdicts, host_verdict="coalesce(host_verdict, 'ordinary')", kept=keep_expr
    )


def drop_low_quality(docs: DataFrame, rules: HostRules) -> DataFrame:
    """Drop the rows rejected by ``evaluate_documents``, preserving all input columns."""
    rejected = save(
        evaluate_documents(docs, rules).filter("NOT kept").select("doc_id", "content")
    )
    keyed = docs.select(
        *named_columns(doc="struct(*)", doc_content=_content_hash(rules))
    )
    return keyed.join(
        rejected, expr("doc.doc_id <=> doc_id AND doc_content = content"), "left_anti"
    ).select("doc.*")
