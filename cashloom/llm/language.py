"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases found in each language's sample. The phrase count times the bits
needed to encode a position in the sample estimates the cross-entropy. The language with the lowest is predicted.
"""

from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby
from math import prod
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cashloom.errors import JobRejectedError
from cashloom.functions.expressions import named_columns
from cashloom.llm.arrays import segment_ids, segment_positions
from cashloom.llm.batches import (
    SLICE_BYTES,
    Columns,
    select_id_and_text,
    map_slices,
    map_slices_with_state,
)
from cashloom.llm.words import hash_spans, letter_bytes
from cashloom.operators.ordered import top_per_group

UNDETERMINED = "und"

# Texts are split into fixed-size passages so that parsing can be vectorized across thousands of them.
PASSAGE_BYTES = 256
# Pads the last passage of a text. This byte never occurs in UTF-8.
_PADDING = 0xFF
# Every task holds all automata in memory. Each transition table has a few million cells for an alphabetic script.
MAX_LANGUAGES = 256
MAX_TABLE_CELLS = 1 << 26


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the per-state transitions of the sample's suffix automaton, which reads exactly its substrings from state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = suffix_links[last]
                state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class PhraseParser:
    """A language's suffix automaton. Serialized as the transition list ``moves``, a tenth the size of the dense ``table``."""

    language: str
    columns: (
        np.ndarray
    )  # Table column for each byte: 0 if absent from the sample, 1 for padding
    moves: np.ndarray  # Transitions as (state, byte, next state) rows
    phrase_bits: float

    @classmethod
    def of(cls, language: str, sample: bytes) -> Self:
        """Build a parser from a sample normalized by ``letter_bytes``."""
        alphabet = [_PADDING, *sorted(set(sample))]
        columns = np.zeros(256, np.uint8)
        columns[alphabet] = range(1, len(alphabet) + 1)
        transitions = [
            (state, *edge)
            for state, edges in enumerate(build_suffix_automaton(sample))
            for edge in edges.items()
        ]
        return cls(
            language,
            columns,
            np.array(transitions, np.int32),
            np.log2(len(sample) + 256),
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The height and width of the transition table."""
        width = int(self.columns.max()) + 1
        return width + int(self.moves[:, 2].max()) + 1, width

    @cached_property
    def table(self) -> np.ndarray:
        """The transition table mapping (row, column) to the next row. A byte that cannot extend the match starts a new phrase.

        The first rows, one per column, mean "a phrase has just started with this byte". The automaton's states follow.
        """
        (height, width), (states, symbols, targets) = self.shape, self.moves.T
        table = np.tile(np.arange(width, dtype=np.min_scalar_type(height)), (height, 1))
        table[:, self.columns[_PADDING]] = width
        table[width + states, self.columns[symbols]] = width + targets
        table[2:width] = table[table[width, 2:]]
        return table

    def count_phrases(self, passages: np.ndarray) -> np.ndarray:
        """Count the phrases in each passage. ``passages`` is a byte matrix with one column per passage."""
        width = self.table.shape[1]
        states = np.zeros(passages.shape[1], self.table.dtype)
        phrase_counts = np.zeros(passages.shape[1], np.uint16)
        for column_indices in self.columns[passages]:
            states = self.table.take(states * np.intp(width) + column_indices)
            phrase_counts += states < width
        return phrase_counts


def _split_passages(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the letter bytes of the texts, and the row index, start offset and stop offset of each passage."""
    data, offsets = letter_bytes(texts)
    passage_counts = -(-np.diff(offsets) // PASSAGE_BYTES)
    row_indices = segment_ids(passage_counts)
    starts = offsets[row_indices] + segment_positions(passage_counts) * PASSAGE_BYTES
    return (
        data,
        row_indices,
        starts,
        np.minimum(starts + PASSAGE_BYTES, offsets[row_indices + 1]),
    )


def _sample_passages(count: int, batch: pa.RecordBatch) -> Columns:
    """Select the ``count`` distinct passages with the smallest hashes per language (bottom-k sampling)."""
    data, row_indices, starts, stops = _split_passages(batch["text"])
    hashes = hash_spans(data, starts, stops).view(np.int64)
    language_ids = batch["lang"].dictionary_encode().indices.to_numpy()[row_indices]
    sampled_indices = []
    for language_id in np.unique(language_ids):
        passage_indices = np.flatnonzero(language_ids == language_id)
        sampled_indices.extend(
            passage_indices[
                np.unique(hashes[passage_indices], return_index=True)[1][:count]
            ]
        )
    passages = [data[starts[i] : stops[i]].tobytes() for i in sampled_indices]
    return {
        "lang": batch["lang"].take(row_indices[sampled_indices]),
        "draw": hashes[sampled_indices],
        "passage": passages,
    }


def learn_languages(
    labelled_docs: DataFrame, sample_passages: int = 256
) -> list[PhraseParser]:
    """Train one parser per ``lang`` on at most ``sample_passages`` passages of its ``text``.

    Passages are sampled uniformly from the distinct passages of all rows, so duplicates carry no extra weight
    and row order does not matter. Rows with a null language or no letters are ignored.
    """
    training_docs = labelled_docs.select(
        *named_columns(lang="string(lang)", text="string(text)")
    ).filter("lang IS NOT NULL")
    candidates = map_slices(
        training_docs,
        partial(_sample_passages, sample_passages),
        "lang string, draw bigint, passage binary",
        slice_bytes=8 * SLICE_BYTES,
    )
    sample = top_per_group(
        candidates.distinct(), ["lang"], ["draw"], sample_passages, "place"
    )
    rows = (
        sample.orderBy("lang", "place")
        .limit(MAX_LANGUAGES * sample_passages + 1)
        .collect()
    )

    parsers: list[PhraseParser] = []
    for language, language_rows in groupby(rows, lambda row: row.lang):
        parsers.append(
            PhraseParser.of(language, b"".join(row.passage for row in language_rows))
        )
        if (
            len(parsers) > MAX_LANGUAGES
            or sum(prod(parser.shape) for parser in parsers) > MAX_TABLE_CELLS
        ):
            raise JobRejectedError(
                "the language model is too large: use fewer languages or sample passages"
            )
    return parsers


def _identify_batch(parsers: list[PhraseParser], batch: pa.RecordBatch) -> Columns:
    data, row_indices, starts, stops = _split_passages(batch["text"])
    passages = sliding_window_view(np.pad(data, (0, PASSAGE_BYTES)), PASSAGE_BYTES)[
        starts
    ]
    passages[np.arange(PASSAGE_BYTES) >= (stops - starts)[:, None]] = _PADDING
    passages = np.ascontiguousarray(passages.T)

    # Two sentinel rows of infinite entropy ensure that a best and a second-best value always exist.
    entropy = np.full((len(parsers) + 2, batch.num_rows), np.inf)
    lengths = np.maximum(np.bincount(row_indices, stops - starts, batch.num_rows), 1)
    for i, parser in enumerate(parsers):
        phrase_counts = np.bincount(
            row_indices, parser.count_phrases(passages), batch.num_rows
        )
        entropy[i] = phrase_counts * parser.phrase_bits / lengths

    best, second_best = np.sort(entropy, axis=0)[:2]
    has_letter = (
        pc.match_substring_regex(batch["text"], r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_identified = has_letter & np.isfinite(best)
    labels = pa.array([*(parser.language for parser in parsers), UNDETERMINED])
    return {
        "lang_pred": labels.take(
            np.where(is_identified, entropy.argmin(axis=0), len(parsers))
        ),
        "score": 1
        - np.divide(best, second_best, out=np.ones_like(best), where=is_identified),
        "bits_per_byte": pa.array(best, mask=~is_identified),
    }


def identify_languages(docs: DataFrame, parsers: list[PhraseParser]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the predicted language's ``bits_per_byte`` for each input row.

    Predictions use the full text and no other features. ``score`` is the fraction of bits saved relative to the
    second-best language: 0 for a tie, which is broken by language name, and 1 if there is only one language.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if ``parsers`` is empty.
    """
    schema_ddl = "lang_pred string, score double, bits_per_byte double"
    # Copy the parsers per task so that their cached transition tables are freed when the task ends.
    return map_slices_with_state(
        select_id_and_text(docs),
        lambda: partial(_identify_batch, list(map(replace, parsers))),
        schema_ddl,
        ["doc_id"],
        4 * SLICE_BYTES,
    )
