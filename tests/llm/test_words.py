import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from cashloom.llm.batches import iter_slices
from cashloom.llm.words import WORD_PATTERN, TokenizedTexts, hash_windows, letter_bytes

TEXTS = st.lists(
    st.none() | st.text("ab\0é😀 \t\n\r\x0b\x1c\xa0", max_size=40),
    min_size=1,
    max_size=6,
)


def hashes_match_equality(hashes, values) -> bool:
    """Return whether equal values have equal hashes and distinct values have distinct hashes."""
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@examples(database=None, deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_tokens_and_ngrams_match_regex_tokenization(texts, ngram_size):
    tokenized = TokenizedTexts.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for tokens in expected
        for start in range(len(tokens) - ngram_size + 1)
    ]
    assert hashes_match_equality(
        hash_windows(tokenized.hashes(), ngram_size)[
            tokenized.window_starts(ngram_size)
        ],
        ngrams,
    )


def test_word_hashes_distinguish_reordered_bytes_and_trailing_nul_bytes():
    words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a",
        "a\0",
        "\0a",
        "a" * 8,
        "a" * 8 + "\0",
    ]
    assert hashes_match_equality(
        TokenizedTexts.of(pa.array([" ".join(words)])).hashes(), words
    )


def test_letter_bytes_lowercases_and_collapses_non_letters_to_single_spaces():
    data, offsets = letter_bytes(pa.array(["  Élan, 42 VITAL!", None, "123", "x"]))
    assert [part.tobytes().decode() for part in np.split(data, offsets[1:-1])] == [
        "élan vital ",
        "",
        "",
        "x ",
    ]


def test_slices_respect_byte_limit_except_for_single_oversized_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (10, 5000, 10, 400, 400, 400, 10)]}
    )
    slices = list(iter_slices(batch, 1000))
    assert pa.Table.from_batches(slices) == pa.table(batch)
    assert all(
        batch_slice.nbytes <= 1000 or batch_slice.num_rows == 1
        for batch_slice in slices
    )
