"""SentencePiece encoding and decoding, with the ``tokenizers`` library as the encoder.

Most words in a corpus repeat, so each task encodes distinct words once, in multithreaded batches, and
assembles documents from the cached results. This makes it affordable to validate every document's normalised
text and every word's token ids against the ``sentencepiece`` library.
"""

import os
import re
from collections.abc import Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cashloom.functions.expressions import named_columns
from cashloom.llm.arrays import segment_offsets, segment_ids
from cashloom.llm.batches import (
    Columns,
    select_id_and_text,
    map_slices,
    map_slices_with_state,
)
from cashloom.llm.piece_model import CONTROL, METASPACE, NO_NORMALISING, PieceModel
from cashloom.llm.words import SPACE

# A task clears its word cache once it exceeds this many words, or this many bytes of token ids.
REMEMBERED_WORDS = 600_000
_REMEMBERED_BYTES = 16 << 20
# The libraries' per-input overhead exceeds the cost of encoding one word, but they also slow down on long inputs.
_WORDS_PER_INPUT, _INPUTS_PER_BATCH = 16, 256
_ID_LIST = pa.list_(pa.int32())
_UNDECODABLE = re.compile("[\udc80-\udcff]")
_REPLACEMENT = "\ufffd"


def _reslice_bytes(values: pa.Array, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Reslice the data buffer of a freshly computed string array at new offsets."""
    buffers = [None, pa.py_buffer(offsets), values.buffers()[2]]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _decode_utf8(raw: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                _UNDECODABLE.sub(_REPLACEMENT, value.decode(errors="surrogateescape"))
                for value in raw.tolist()
            ]
        )


class _Decoder:
    """Decodes lists of token ids to text with a single vectorised lookup."""

    def __init__(self, model: PieceModel):
        surfaces = model.surfaces()
        piece_types = np.array(model.kinds)
        strip_prefix = model.add_dummy_prefix or model.remove_extra_whitespace
        leading_surfaces = [
            surface[1:] if strip_prefix and piece[0] == METASPACE else surface
            for surface, piece in zip(surfaces, model.pieces)
        ]
        # Lookup table layout: each id's bytes mid-text, each id's bytes at the start of a text, then U+FFFD.
        self.surfaces = pa.array(
            [*surfaces, *leading_surfaces, _REPLACEMENT.encode()], pa.large_binary()
        )
        self.is_control = piece_types == CONTROL
        self.begins_text = (
            np.array(list(map(bool, leading_surfaces)))
            if model.remove_extra_whitespace
            else ~self.is_control
        )
        self.continues_character = np.array(
            [b"\x80" <= surface <= b"\xbf" for surface in surfaces]
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        rows = segment_ids(lengths)
        offsets = segment_offsets(lengths)
        is_invalid = (ids < 0) | (ids >= len(self.is_control))
        ids = np.where(is_invalid, 0, ids)

        start_counts = segment_offsets(self.begins_text[ids])
        surface_indices = np.where(
            start_counts[:-1] == start_counts[offsets[rows]],
            ids + len(self.is_control),
            ids,
        )
        surface_indices[1:][
            self.is_control[ids[:-1]] & self.continues_character[ids[1:]]
        ] = (len(self.surfaces) - 1)
        token_bytes = self.surfaces.take(surface_indices)
        texts = _decode_utf8(
            _reslice_bytes(
                token_bytes,
                segment_offsets(pc.binary_length(token_bytes).to_numpy())[offsets],
            )
        )
        return pc.if_else(
            pc.and_(
                id_lists.is_valid(),
                np.bincount(rows[is_invalid], minlength=len(id_lists)) == 0,
            ),
            texts,
            None,
        )


class _Encoder:
    """Encodes the batches of a single task, caching token ids by word."""

    def __init__(self, model: PieceModel, threads: int, remembered_words: int):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        self.model = model
        self.threads = threads
        self.remembered_words = remembered_words
        self.tokenizer = model.tokenizer()
        self.decode = _Decoder(model)
        self.original = SentencePieceProcessor(model_proto=model.serialized)
        self.original_on_normalised = SentencePieceProcessor(
            model_proto=model.serialized + NO_NORMALISING
        )
        self.by_word = model.keeps_words_apart()
        self.opens_word = np.array(
            [piece.startswith(METASPACE) for piece in model.pieces]
        )
        self.only_spaces = np.array(
            [piece.endswith(METASPACE) for piece in model.pieces]
        )
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.word_ids = pa.array([], _ID_LIST)
        self.word_differs = np.zeros(0, bool)

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].fill_null("")
        normalised = self.model.normalise(texts)
        words, text_offsets = self._split(normalised)
        cache_indices = self._learn(words)
        ids_per_word = self.word_ids.take(cache_indices)
        ids = pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

        expected = pc.replace_substring(
            pa.array(self.original.normalize(texts.tolist())), METASPACE, " "
        )
        ids_match = (
            np.diff(segment_offsets(self.word_differs[cache_indices])[text_offsets])
            == 0
        )
        return {
            "ids": ids,
            "n_tokens": ids.value_lengths(),
            "parity": pc.and_(pc.equal(normalised, expected), ids_match),
            "round_trip": pc.equal(self.decode(ids), texts),
        }

    def _split(self, normalised: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words with their leading spaces, and the index of each text's first word.

        Texts are left unsplit if the model's pieces can span words.
        """
        text_offsets = segment_offsets(pc.binary_length(normalised).to_numpy())
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        if self.by_word:
            is_space = (
                np.frombuffer(normalised.buffers()[2], np.uint8, text_offsets[-1])
                == SPACE
            )
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return _reslice_bytes(normalised, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every input word."""
        if (
            len(self.words) > self.remembered_words
            or self.word_ids.nbytes > _REMEMBERED_BYTES
        ):
            self._forget()
        dict_encoded = words.dictionary_encode()
        # Look up the cached words in the batch's dictionary, whose hash table is small enough for the CPU cache.
        dict_indices = pc.index_in(self.words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))

        word_batches = batched(
            new_words.to_numpy(zero_copy_only=False),
            _WORDS_PER_INPUT * _INPUTS_PER_BATCH,
        )
        encoded_batches = list(map(self._encode, word_batches))
        self.words = pa.concat_arrays([self.words, new_words])
        self.word_ids = pa.concat_arrays(
            [self.word_ids, *(ids for ids, _ in encoded_batches)]
        )
        self.word_differs = np.concatenate(
            [self.word_differs, *(mismatches for _, mismatches in encoded_batches)]
        )
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _encode(self, words: Sequence[bytes]) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's token ids, and a mask of the words that ``sentencepiece`` encodes differently."""
        inputs = []
        for group in batched(words, _WORDS_PER_INPUT):
            separable = self.by_word and all(
                word[0] == SPACE != word[-1] for word in group
            )
            inputs += (
                [b"".join(group).decode()]
                if separable
                else [word.decode() for word in group]
            )
        actual_ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
        ]
        expected_ids = self.original_on_normalised.encode(
            inputs, num_threads=self.threads
        )
        ids = self._per_word(actual_ids)
        if actual_ids == expected_ids:
            return ids, np.zeros(len(words), bool)
        expected_ids = self.original_on_normalised.encode(
            [word.decode() for word in words], num_threads=self.threads
        )
        return ids, np.array(
            [
                actual != expected
                for actual, expected in zip(ids.tolist(), expected_ids, strict=True)
            ]
        )

    def _per_word(self, encoded: list[list[int]]) -> pa.ListArray:
        """Split the encoded inputs at word boundaries into one list of token ids per word."""
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        is_boundary = np.zeros(len(ids) + 1, bool)
        if self.by_word:
            is_boundary[1:-1] = self.opens_word[ids[1:]] & ~self.only_spaces[ids[:-1]]
        is_boundary[segment_offsets([len(input_ids) for input_ids in encoded])] = True
        return pa.ListArray.from_arrays(np.flatnonzero(is_boundary), ids, _ID_LIST)


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    threads: int = 2,
    remembered_words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """Encode each row's full ``text``, returning ``doc_id``, token ``ids``, ``n_tokens`` and two validation flags.

    ``parity`` is true if ``sentencepiece`` produces the same normalised text and the same ids for every word.
    ``round_trip`` is true if the ids decode to the original text; it is false when normalisation changes the text or
    the text contains the metaspace marker. Null and empty texts have no ids. No BOS or EOS tokens are added.
    ``threads`` is per task, and a reused Python worker keeps the first value it is given.
    """
    encoder_factory = partial(_Encoder, model, threads, remembered_words)
    schema = "ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
    return map_slices_with_state(
        select_id_and_text(docs), encoder_factory, schema, ["doc_id"]
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Control tokens decode to an empty string, and each invalid UTF-8 byte to U+FFFD. The text is null
    if ``ids`` is null, or contains a null or an out-of-vocabulary id.
    """
    decode = _Decoder(model)
    id_lists = encoded.select(
        *named_columns(doc_id="bigint(doc_id)", ids="CAST(ids AS array<int>)")
    )
    return map_slices(
        id_lists,
        lambda batch: {"text": decode(batch["ids"])},
        "text string",
        ["doc_id"],
    )
