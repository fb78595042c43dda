"""Deduplicate substrings across documents using seed-and-extend matching, keeping the earliest document's copy.

Winnowing (Schleimer et al., 2003) assigns each window of ``min_words`` words an anchor: its n-gram with the
minimum hash. Identical windows have the same anchor, so every duplicate has a seed. Each document is joined only
to the *first* document containing each of its anchors, and the match is extended word by word in both directions.
A window around a shared anchor may be missing from that first document but present in another. These few
windows are resolved by grouping on their hashes, which makes the result exact.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.llm.arrays import (
    segment_offsets,
    coverage_mask,
    find_in_sorted,
    segment_ids,
    segment_positions,
    salt_hashes,
)
from cashloom.llm.batches import Columns, select_id_and_text, map_slices
from cashloom.llm.words import TokenizedTexts, hash_windows
from cashloom.operators.joins import lookup_join
from cashloom.sources.scratch import save

# Aligned seeds within a block of this many words are extended against a single excerpt of the source document.
_CHAIN_WORDS = 1024
_NO_SOURCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters: the minimum duplicate length and the anchor length, both in words.

    Longer anchors produce fewer chance matches, but more anchors are selected.
    """

    min_words: int = 50
    anchor_words: int = 12

    def __post_init__(self):
        if not 0 < self.anchor_words < self.min_words:
            raise ValueError(
                "an anchor must have at least one word, and fewer than min_words"
            )

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond either end of its anchor."""
        return self.min_words - self.anchor_words

    def anchor_positions(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return the position of the minimum n-gram hash in each sliding window, taking the rightmost on ties."""
        positions = np.arange(len(ngram_hashes))
        length = 1
        while length <= self.reach:
            step = min(length, self.reach + 1 - length)
            positions = np.where(
                ngram_hashes[step:] <= ngram_hashes[:-step],
                positions[step:],
                positions[:-step],
            )
            ngram_hashes = np.minimum(ngram_hashes[step:], ngram_hashes[:-step])
            length += step
        return positions


def _find_anchors(winnowing: Winnowing, batch: pa.RecordBatch) -> Columns:
    """Return the first occurrence of each anchor in each text, with the byte range its windows can cover."""
    words = TokenizedTexts.of(batch["text"])
    ngram_hashes = hash_windows(words.hashes(), winnowing.anchor_words)
    anchors = winnowing.anchor_positions(ngram_hashes)[
        words.window_starts(winnowing.min_words)
    ]
    anchors = anchors[np.diff(anchors, prepend=-1) > 0]
    _, first_indices, counts = np.unique(
        salt_hashes(ngram_hashes[anchors], words.rows[anchors]),
        return_index=True,
        return_counts=True,
    )
    positions = anchors[first_indices]
    rows = words.rows[anchors[first_indices]]
    first_word = np.maximum(positions - winnowing.reach, words.bounds[rows])
    last_word = np.minimum(positions + winnowing.min_words, words.bounds[rows + 1]) - 1
    return {
        "anchor": ngram_hashes[positions].view(np.int64),
        "doc_id": batch["doc_id"].take(rows),
        "position": positions - words.bounds[rows],
        "first_byte": words.starts[first_word] - words.byte_bounds[rows],
        "stop_byte": words.stops[last_word] - words.byte_bounds[rows],
        "recurs": counts > 1,
    }


def _build_seed_chains(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Group each document's seeds into ``chains``, each aligned with an excerpt of the first document containing them."""
    schema = "anchor bigint, doc_id bigint, position int, first_byte int, stop_byte int, recurs boolean"
    anchors = save(map_slices(texts, partial(_find_anchors, winnowing), schema))
    first_occurrences = anchors.groupBy("anchor").agg(
        *named_columns(
            source_id="min(doc_id)",
            last_id="max(doc_id)",
            source_position="min_by(position, doc_id)",
        ),
        *named_columns(
            first_byte="min_by(first_byte, doc_id)",
            stop_byte="min_by(stop_byte, doc_id)",
            recurs="max(recurs)",
        ),
    )
    shared_anchors = first_occurrences.filter("source_id < last_id")
    seeds = lookup_join(
        anchors.select("anchor", "doc_id", "position"),
        shared_anchors,
        ["anchor"],
        "inner",
    )
    # Only first occurrences are aligned. If an anchor recurs within any document, its source must emit its windows too.
    chains = (
        seeds.filter("doc_id > source_id OR recurs")
        .groupBy(
            "doc_id",
            "source_id",
            *named_columns(
                shift="position - source_position", part=f"position DIV {_CHAIN_WORDS}"
            ),
        )
        .agg(
            *named_columns(
                seeds="sort_array(collect_set(position))",
                first_byte="min(first_byte)",
                stop_byte="max(stop_byte)",
            ),
            *named_columns(
                source_word=f"greatest(min(source_position) - {winnowing.reach}, 0)"
            ),
        )
    )
    # Rename the join key on the chains side, so that all joins with the texts reuse a single shuffle of the texts.
    with_source_text = chains.withColumnsRenamed(
        {"doc_id": "later_id", "source_id": "doc_id"}
    ).join(texts, "doc_id")
    excerpt_expr = "if(doc_id < later_id, substring(binary(text), first_byte + 1, stop_byte - first_byte), NULL)"
    chain_expr = f"struct(doc_id AS source_id, source_word + shift AS first_word, seeds, {excerpt_expr} AS excerpt)"
    doc_chains = with_source_text.select(
        *named_columns(doc_id="later_id", chain=chain_expr)
    ).repartition("doc_id")
    return doc_chains.groupBy("doc_id").agg(
        *named_columns(chains="collect_list(chain)")
    )


def _extend_seeds(
    words: TokenizedTexts,
    hashes: np.ndarray,
    chains: pa.StructArray,
    chain_rows: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return the smallest matching source id for the window at each word, or ``_NO_SOURCE`` if no chain matches.

    Matches extend in both directions from their seeds for as long as the excerpt and the text have the same words.
    """
    excerpts = TokenizedTexts.of(chains.field("excerpt"))
    rows = chain_rows[excerpts.rows]
    aligned_positions = (
        words.bounds[rows]
        + chains.field("first_word").to_numpy()[excerpts.rows]
        + segment_positions(excerpts.counts)
    )
    is_match = (aligned_positions >= words.bounds[rows]) & (
        aligned_positions < words.bounds[rows + 1]
    )
    is_match[is_match] = (
        hashes[aligned_positions[is_match]] == excerpts.hashes()[is_match]
    )

    cumulative_matches = segment_offsets(is_match)
    windows = excerpts.window_starts(window_size)
    matched = windows[
        cumulative_matches[windows + window_size] - cumulative_matches[windows]
        == window_size
    ]
    source_ids = np.full(len(hashes), _NO_SOURCE)
    np.minimum.at(
        source_ids,
        aligned_positions[matched],
        chains.field("source_id").to_numpy()[excerpts.rows[matched]],
    )
    return source_ids


def _find_batch_repeats(winnowing: Winnowing, batch: pa.RecordBatch) -> Columns:
    """Extend seeds into maximal duplicate ranges, and emit their anchors' unmatched windows with a null source."""
    window_size = winnowing.min_words
    words = TokenizedTexts.of(batch["text"])
    hashes = words.hashes()
    chains = batch["chains"].flatten()
    chain_rows = segment_ids(batch["chains"].value_lengths().to_numpy())

    source_ids = _extend_seeds(words, hashes, chains, chain_rows, window_size)
    run_bounds = np.flatnonzero(
        np.diff(source_ids, prepend=_NO_SOURCE, append=_NO_SOURCE)
    )
    is_duplicate = source_ids[run_bounds[:-1]] != _NO_SOURCE

    ngram_hashes = hash_windows(hashes, winnowing.anchor_words)
    anchors = winnowing.anchor_positions(ngram_hashes)
    salted_hashes = salt_hashes(ngram_hashes, words.rows[: len(ngram_hashes)])
    seeds = chains.field("seeds")
    seed_positions = (
        np.repeat(words.bounds[chain_rows], seeds.value_lengths().to_numpy())
        + seeds.flatten().to_numpy()
    )
    seed_hashes = np.sort(
        salted_hashes[seed_positions[seed_positions < len(ngram_hashes)]]
    )
    unmatched = words.window_starts(window_size)
    unmatched = unmatched[source_ids[unmatched] == _NO_SOURCE]
    unmatched = unmatched[
        find_in_sorted(seed_hashes, salted_hashes[anchors[unmatched]])
        < len(seed_hashes)
    ]

    starts = np.concatenate([run_bounds[:-1][is_duplicate], unmatched])
    stops = np.concatenate([run_bounds[1:][is_duplicate] - 1, unmatched]) + window_size
    rows = words.rows[starts]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "start": starts - words.bounds[rows],
        "stop": stops - words.bounds[rows],
        "source_id": pa.array(
            source_ids[starts], mask=source_ids[starts] == _NO_SOURCE
        ),
        "anchor": ngram_hashes[anchors[starts]].view(np.int64),
        "opening": hash_windows(hashes, window_size)[starts].view(np.int64),
    }


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).filter("doc_id IS NOT NULL")


def find_repeats(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Return the word ranges ``[start, stop)`` in ``doc_id`` whose windows all occur in ``source_id``.

    ``source_id`` is always less than ``doc_id``. Ranges may overlap, and together they cover exactly the windows
    that also occur in a document with a smaller id. Words are compared by their 64-bit hashes.
    """
    texts = _drop_null_ids(docs)
    schema = "doc_id bigint, start int, stop int, source_id bigint, anchor bigint, opening bigint"
    ranges = map_slices(
        _build_seed_chains(texts, winnowing).join(texts, "doc_id"),
        partial(_find_batch_repeats, winnowing),
        schema,
    )
    doc_id_bounds = ranges.groupBy("anchor", "opening").agg(
        *named_columns(first_id="min(doc_id)", last_id="max(doc_id)")
    )
    resolved = derive_columns(
        lookup_join(
            ranges, doc_id_bounds.filter("first_id < last_id"), ["anchor", "opening"]
        ),
        source_id="coalesce(source_id, first_id)",
    )
    return resolved.filter("source_id < doc_id").select(
        "doc_id", "start", "stop", "source_id"
    )


def _remove_repeats(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.of(batch["text"])
    repeats = batch["repeats"].flatten()
    word_offsets = np.repeat(
        words.bounds[:-1], batch["repeats"].value_lengths().to_numpy()
    )
    starts, stops = (
        word_offsets + repeats.field(name).to_numpy() for name in ("start", "stop")
    )
    is_removed = coverage_mask(
        starts.clip(max=len(words.rows)),
        stops.clip(max=len(words.rows)),
        len(words.rows),
    )

    # Remove each word with its trailing whitespace. The final newline of each text is a separator, not part of the input.
    text_ends = words.byte_bounds[1:] - 1
    next_starts = np.minimum(
        np.append(words.starts[1:], len(words.data))[: len(words.rows)],
        text_ends[words.rows],
    )
    keep_mask = ~coverage_mask(
        words.starts[is_removed], next_starts[is_removed], len(words.data)
    )
    keep_mask[text_ends] = False
    offsets = segment_offsets(
        np.add.reduceat(keep_mask, words.byte_bounds[:-1], dtype=np.int64)
    )
    texts = pa.LargeStringArray.from_buffers(
        batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(words.data[keep_mask])
    )
    return {
        "text": pc.if_else(batch["text"].is_valid(), texts, None),
        "n_words": words.counts,
        "n_removed": words.count_per_text(is_removed),
    }


def remove_repeated_substrings(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return ``doc_id``, ``repeats``, the deduplicated ``text``, ``n_words`` and ``n_removed`` for each input row.

    Windows are matched against the original input, and duplicates within a single document are kept. The remaining
    text keeps its whitespace. Null texts stay null and have zero words. Duplicate rows get the same result and are
    not matched against each other. Rows with a null id are left unchanged and never cause removals elsewhere.
    """
    grouped_repeats = (
        find_repeats(docs, winnowing).repartition("doc_id").groupBy("doc_id")
    )
    repeats = grouped_repeats.agg(
        *named_columns(
            repeats="sort_array(collect_set(struct(start, stop, source_id)))"
        )
    )
    with_repeats = _drop_null_ids(docs).join(repeats, "doc_id", "left")
    # Order matters: a union's first input keeps its own projection, which would shuffle the texts a second time.
    all_rows = (
        select_id_and_text(docs)
        .filter("doc_id IS NULL")
        .unionByName(with_repeats, allowMissingColumns=True)
    )
    schema = "text string, n_words bigint, n_removed bigint"
    return map_slices(
        derive_columns(all_rows, repeats="coalesce(repeats, array())"),
        _remove_repeats,
        schema,
        ["doc_id", "repeats"],
    )
