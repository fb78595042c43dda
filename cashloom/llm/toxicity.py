"""Score toxicity as the length-normalised log-likelihood ratio of two interpolated Kneser-Ney bigram models.

Words are lowercased and split into four-byte tokens (pieces), so inflections of a stem share counts. The toxic and
non-toxic (``ordinary``) models keep class-specific counts only where they differ significantly. All other counts,
plus the discounted mass, go to a shared backoff distribution. Rare n-grams therefore get nearly the same
probability under both models, instead of adding noise that would outweigh a few abusive words in a long text.
"""

from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.llm.arrays import (
    segment_offsets,
    find_in_sorted,
    find_runs,
    salt_hashes,
    unique_counts,
)
from cashloom.llm.batches import SLICE_BYTES, Columns, select_id_and_text, map_slices
from cashloom.llm.jaccard import LSHForest, path_node, compute_signatures
from cashloom.llm.words import SPACE, chunk_spans, letter_bytes
from cashloom.operators.joins import lookup_join
from cashloom.sources.scratch import save, save_with_metrics

DISCOUNT = 0.75
_CLASSES = ("ordinary", "toxic")
# Start-of-text sentinel. No real token has this value.
_START_TOKEN = 0
_TOKEN_BITS = 32
# Near-duplicate training texts share a prefix in one of these trees, while other texts rarely do.
_NEAR_DUPLICATE_FOREST = LSHForest(threshold=0.9, recall=0.995, trees=8)


@dataclass(frozen=True)
class ToxicityModel:
    """Bigram models for both classes. Each table has a column per class, rows in key order and a last row for unknown keys."""

    pieces: np.ndarray
    unigram: np.ndarray  # unigram probability of each token, used for backoff
    backoff: np.ndarray  # backoff weight of each history token
    bigrams: np.ndarray
    direct: np.ndarray  # discounted P(token | history) of each bigram
    intercept: float = 0.0
    slope: float = 1.0

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(token | history) for each bigram under each class."""
        history_indices, token_indices = (
            find_in_sorted(self.pieces, tokens)
            for tokens in np.divmod(bigrams, 1 << _TOKEN_BITS)
        )
        return (
            self.direct[find_in_sorted(self.bigrams, bigrams)]
            + self.backoff[history_indices] * self.unigram[token_indices]
        )


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token bigrams packed into uint64, and their row indices. Each word's first token has its bits flipped."""
    data, bounds = letter_bytes(texts)
    starts, stops = find_runs(data != SPACE)
    tokens, counts = chunk_spans(data, starts, stops, _TOKEN_BITS // 8)
    tokens[segment_offsets(counts)[:-1]] ^= np.iinfo(tokens.dtype).max
    rows = np.repeat(np.searchsorted(bounds, starts, side="right") - 1, counts)
    previous_tokens = np.where(
        np.diff(rows, prepend=-1) > 0, _START_TOKEN, np.roll(tokens, 1)
    )
    return previous_tokens.astype(np.uint64) << _TOKEN_BITS | tokens, rows


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return a stratified sample (``doc_id``, ``text``, ``is_toxic``) with near-duplicates removed.

    Without deduplication, every n-gram in a heavily duplicated text would look typical of its class. Both
    broadcast tables hold at most ``max_per_class`` ids per class.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels, class_sizes = save_with_metrics(
        valid_labels.groupBy(*named_columns(doc_id="bigint(doc_id)")).agg(
            *named_columns(is_toxic="max(int(toxic) = 1)")
        ),
        toxic="count_if(is_toxic)",
        ordinary="count_if(NOT is_toxic)",
    )
    class_size_expr = f"if(is_toxic, {class_sizes['toxic']}, {class_sizes['ordinary']})"
    candidates = doc_labels.filter(
        f"pmod(xxhash64(doc_id), greatest({class_size_expr}, 1)) < {max_per_class}"
    )
    sample = save(
        candidates.filter("is_toxic")
        .limit(max_per_class)
        .union(candidates.filter("NOT is_toxic").limit(max_per_class))
    )

    texts = select_id_and_text(docs)
    signatures = compute_signatures(
        texts.join(broadcast(sample), "doc_id"),
        _NEAR_DUPLICATE_FOREST,
        keep=["is_toxic"],
    )
    paths = signatures.selectExpr("id", "is_toxic", "explode(paths) AS path")
    buckets = save(
        paths.select(
            *named_columns(doc_id="id", family=f"xxhash64(is_toxic, {path_node()})")
        )
    )
    representatives = buckets.groupBy("family").agg(
        *named_columns(first_id="min(doc_id)")
    )
    duplicates = lookup_join(buckets, representatives, ["family"], "inner").filter(
        "doc_id > first_id"
    )
    return texts.join(
        broadcast(save(sample.join(duplicates, "doc_id", "left_anti"))), "doc_id"
    )


def _count_bigrams(batch: pa.RecordBatch) -> Columns:
    """Count each bigram's document frequency per class, so that repeated lines in a text cannot inflate the counts."""
    bigrams, rows = extract_bigrams(batch["text"])
    first_indices = np.unique(salt_hashes(bigrams, rows), return_index=True)[1]
    bigrams = bigrams[first_indices]
    rows = rows[first_indices]
    unique_bigrams, counts = unique_counts(bigrams)
    toxic_bigrams, toxic_counts = unique_counts(
        bigrams[batch["is_toxic"].to_numpy(zero_copy_only=False)[rows]]
    )
    toxic = np.zeros_like(counts)
    toxic[np.searchsorted(unique_bigrams, toxic_bigrams)] = toxic_counts
    return {
        "bigram": unique_bigrams.view(np.int64),
        "ordinary": counts - toxic,
        "toxic": toxic,
    }


def _is_significant_expr(toxic_share: float, num_tests: int) -> str:
    """Build a SQL predicate for whether ``ordinary`` and ``toxic`` counts deviate significantly from ``toxic_share``.

    This is a likelihood-ratio test, corrected for ``num_tests`` comparisons with the risk inflation criterion of
    Foster and George (1994).
    """
    if not 0 < toxic_share < 1:
        return "false"
    terms = (
        f"if({name} > 0, {name} * ln({name} / ((ordinary + toxic) * {literal(share)})), 0)"
        for name, share in zip(_CLASSES, (1 - toxic_share, toxic_share))
    )
    return f"{' + '.join(terms)} > {literal(log(num_tests))}"


def _count_continuations(bigrams: DataFrame) -> DataFrame:
    """Return the continuation count and history count (``after_<class>``) per ``piece`` and class.

    Each distinct bigram adds one continuation count to its second token, split in proportion to its class counts.
    """
    continuations = bigrams.select(
        *named_columns(
            piece=f"pmod(bigram, {1 << _TOKEN_BITS})",
            **{name: f"{name} / (ordinary + toxic)" for name in _CLASSES},
        )
    )
    histories = bigrams.select(
        *named_columns(
            piece=f"shiftrightunsigned(bigram, {_TOKEN_BITS})",
            **{f"after_{name}": name for name in _CLASSES},
        )
    )
    combined = continuations.unionByName(histories, allowMissingColumns=True)
    return combined.groupBy("piece").agg(
        *named_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in combined.columns[1:]}
        )
    )


def _class_count_matrix(table: pa.Table, prefix: str = "") -> np.ndarray:
    """Return the counts as a matrix with one column per class and a trailing row of zeros."""
    return np.column_stack(
        [np.append(table[prefix + name].to_numpy(), 0.0) for name in _CLASSES]
    )


def _build_smoothed_model(
    tokens: pa.Table, bigrams: pa.Table, continuation_totals: np.ndarray
) -> ToxicityModel:
    """Build both Kneser-Ney models from the token counts, significant bigrams and per-class continuation totals."""
    tokens = tokens.sort_by("piece")
    vocabulary = tokens["piece"].to_numpy().astype(np.uint64)
    counts = _class_count_matrix(tokens)
    class_mass = (
        np.maximum(counts - DISCOUNT, 0)
        * np.append(tokens["distinctive"].to_numpy(), False)[:, None]
    )
    shared_mass = (counts - class_mass).sum(axis=1)
    shared_mass[-1] = continuation_totals.sum() - counts.sum() + 1
    class_mass /= np.maximum(continuation_totals, 1)
    unigram_probs = (
        class_mass
        + (1 - class_mass.sum(axis=0)) * (shared_mass / shared_mass.sum())[:, None]
    )

    keys = bigrams["bigram"].to_numpy().view(np.uint64)
    history_indices, token_indices = (
        find_in_sorted(vocabulary, token_ids)
        for token_ids in np.divmod(keys, 1 << _TOKEN_BITS)
    )
    in_vocab_indices = np.flatnonzero(
        np.maximum(history_indices, token_indices) < len(vocabulary)
    )
    in_vocab_indices = in_vocab_indices[np.argsort(keys[in_vocab_indices])]
    bigram_probs = np.maximum(
        _class_count_matrix(bigrams.take(in_vocab_indices)) - DISCOUNT, 0
    )
    bigram_probs[:-1] /= np.maximum(
        _class_count_matrix(tokens, "after_")[history_indices[in_vocab_indices]], 1
    )
    backoff = np.ones_like(unigram_probs)
    np.subtract.at(backoff, history_indices[in_vocab_indices], bigram_probs[:-1])
    return ToxicityModel(
        vocabulary, unigram_probs, backoff, keys[in_vocab_indices], bigram_probs
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(histogram: pa.Table) -> tuple[float, float]:
    """Fit a logistic regression to the class counts per ``margin`` with Newton's method, returning (intercept, slope).

    A weak prior keeps the weights finite when the classes are separable, and keeps scores below 0.5 without data.
    """
    (ordinary, toxic), margins = (
        _class_count_matrix(histogram)[:-1].T,
        histogram["margin"].to_numpy(),
    )
    design = np.column_stack([np.ones_like(margins), margins])
    weights = prior = np.array([-2.0, 0.0])
    l2_penalty = np.array([0.1, 1e-4])

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return (
            toxic @ np.logaddexp(0, -logits)
            + ordinary @ np.logaddexp(0, logits)
            + l2_penalty @ (params - prior) ** 2 / 2
        )

    while True:
        probs = _logistic(design @ weights)
        gradient = design.T @ ((ordinary + toxic) * probs - toxic) + l2_penalty * (
            weights - prior
        )
        hessian = design.T * (
            (ordinary + toxic) * probs * (1 - probs)
        ) @ design + np.diag(l2_penalty)
        step = np.linalg.solve(hessian, gradient)
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
        if not loss(next_weights) < loss(weights) - 1e-9:
            return float(weights[0]), float(weights[1])
        weights = next_weights


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 500_000,
    max_ngrams: int = 300_000,
) -> ToxicityModel:
    """Train and calibrate both models on the full ``text`` of the documents in ``labels`` (doc_id, toxic).

    At most ``max_per_class`` documents per class are sampled by id hash. The model is sent to every task, so it is
    capped at ``max_ngrams`` tokens and ``max_ngrams`` bigrams; the remaining counts go to the shared backoff.
    Labels other than 0 and 1, or without an id or a matching document, are ignored. A document with conflicting
    labels is treated as toxic. If either class is missing, all texts containing letters get the same score, which
    is below 0.5 if there are no labels at all.
    """
    training_texts = _sample_training_texts(docs, labels, max_per_class)
    partial_counts = map_slices(
        training_texts,
        _count_bigrams,
        "bigram bigint, ordinary bigint, toxic bigint",
        slice_bytes=4 * SLICE_BYTES,
    )
    bigrams, bigram_metrics = save_with_metrics(
        partial_counts.groupBy("bigram").agg(
            *named_columns(ordinary="sum(ordinary)", toxic="sum(toxic)")
        ),
        kinds="count(*)",
        toxic_kinds="coalesce(sum(toxic / (ordinary + toxic)), 0)",
        toxic_share="coalesce(sum(toxic) / sum(ordinary + toxic), 0)",
    )
    tokens, token_metrics = save_with_metrics(
        _count_continuations(bigrams), kinds="count(*)"
    )

    def collect_top_ngrams(counts: DataFrame, key: str) -> pa.Table:
        return (
            counts.orderBy(desc("distinctive"), expr("ordinary + toxic").desc(), key)
            .limit(max_ngrams)
            .toArrow()
        )

    bigrams = derive_columns(
        bigrams,
        distinctive=_is_significant_expr(
            bigram_metrics["toxic_share"], bigram_metrics["kinds"]
        ),
    )
    toxic_continuation_share = bigram_metrics["toxic_kinds"] / max(
        bigram_metrics["kinds"], 1
    )
    tokens = derive_columns(
        tokens,
        distinctive=_is_significant_expr(
            toxic_continuation_share, token_metrics["kinds"]
        ),
    )
    continuation_totals = np.array(
        [
            bigram_metrics["kinds"] - bigram_metrics["toxic_kinds"],
            bigram_metrics["toxic_kinds"],
        ]
    )
    model = _build_smoothed_model(
        collect_top_ngrams(tokens, "piece"),
        collect_top_ngrams(bigrams.filter("distinctive"), "bigram"),
        continuation_totals,
    )

    margins = map_slices(
        training_texts, partial(_score, model), "margin double", ["is_toxic"]
    ).filter("margin IS NOT NULL")
    histogram = margins.groupBy(*named_columns(margin="round(margin, 3)")).agg(
        *named_columns(ordinary="count_if(NOT is_toxic)", toxic="count_if(is_toxic)")
    )
    intercept, slope = _calibrate(histogram.toArrow().sort_by("margin"))
    return replace(model, intercept=intercept, slope=slope)


def _score(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    bigrams, rows = extract_bigrams(batch["text"])
    unique_bigrams, inverse_indices = np.unique(bigrams, return_inverse=True)
    ordinary_probs, toxic_probs = model.probabilities(unique_bigrams).T
    token_counts = np.bincount(rows, minlength=batch.num_rows)
    margins = np.bincount(
        rows, np.log(toxic_probs / ordinary_probs)[inverse_indices], batch.num_rows
    ) / np.maximum(token_counts, 1)
    scores = _logistic(model.intercept + model.slope * margins) * (token_counts > 0)
    return {"margin": pa.array(margins, mask=token_counts == 0), "score": scores}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the underlying ``margin`` (nats per token) for each input row.

    The full text is scored and no other features are used. Texts that are null or contain no letters get a score
    of 0 and a null margin.
    """
    return map_slices(
        select_id_and_text(docs),
        partial(_score, model),
        "score double, margin double",
        ["doc_id"],
    )
