"""Vectorized word tokenization, representing words as UTF-8 byte offsets and 64-bit hashes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cashloom.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    segment_ids,
    segment_positions,
    find_runs,
    salt_hashes,
    mix64,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE, NEWLINE = b" \n"


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each newline-terminated, and their offsets. Nulls count as empty."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    offsets = segment_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``utf8_bytes``, but lowercased, with one space after each word and other ASCII non-letters removed."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    return np.where(is_letter, data, SPACE)[keep_mask], segment_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a word."""
    return (data != SPACE) & ((data < 0x09) | (data > 0x0D))


def chunk_spans(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split byte ranges into chunks of ``width`` (4 or 8) bytes. Return them as integers, with the count per range."""
    counts = (stops - starts + width - 1) // width
    chunk_starts = np.repeat(starts, counts) + segment_positions(counts) * width
    strided_view = np.ndarray(
        len(data), f"<u{width}", np.pad(data, (0, width)), strides=(1,)
    )
    excess_bytes = np.maximum(chunk_starts + width - np.repeat(stops, counts), 0)
    return (
        strided_view[chunk_starts] << (8 * excess_bytes).astype(strided_view.dtype),
        counts,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash the content of each non-empty byte range."""
    chunks, counts = chunk_spans(data, starts, stops, 8)
    sums = np.add.reduceat(
        mix64(salt_hashes(chunks, segment_positions(counts))),
        segment_offsets(counts)[:-1],
    )
    return mix64(salt_hashes(sums, stops - starts))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes. Each step doubles the window length, up to ``width``."""
    length = 1
    while length < width:
        step = min(length, width - length)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        length += step
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the whole batch."""

    data: np.ndarray
    byte_bounds: np.ndarray  # starting byte offset of each text
    bounds: np.ndarray  # index of each text's first word
    starts: np.ndarray  # starting byte offset of each word
    stops: np.ndarray
    rows: np.ndarray  # index of the text containing each word

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize a string or binary array. A null text has no words."""
        data, byte_bounds = utf8_bytes(texts)
        starts, stops = find_runs(word_byte_mask(data))
        bounds = np.searchsorted(starts, byte_bounds)
        return cls(
            data, byte_bounds, bounds, starts, stops, segment_ids(np.diff(bounds))
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.stops)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that lies within a single text."""
        end_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an index array."""
        return np.bincount(self.rows[selection], minlength=len(self.bounds) - 1)
