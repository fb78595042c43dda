"""Parse a SentencePiece model file and convert it for use with the ``tokenizers`` library."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

# Represents a space inside pieces.
METASPACE = "\u2581"

# Enum values from the SentencePiece model format: piece types, then model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Appended to a serialised model, this overrides its normaliser (field 3) with one that has an empty character map (2),
# adds no dummy prefix (3) and removes no whitespace (4).
NO_NORMALISING = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value |= (data[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | data[offset] << shift, offset + 1


def _parse_protobuf_fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, otherwise raw bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            (value,), offset = (
                struct.unpack_from(f"{length}s", message, offset),
                offset + length,
            )
        fields[tag >> 3].append(value)
    return fields


def _last(fields: defaultdict[int, list], field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed for encoding and decoding, along with the ``serialized`` model."""

    serialized: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a model file. It only needs to exist on the machine that submits the job."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        """Parse a unigram or BPE model that marks spaces as word prefixes. Raise ``ValueError`` for anything else."""
        try:
            model = _parse_protobuf_fields(serialized)
            entries = [_parse_protobuf_fields(entry) for entry in model[1]]
            trainer = _parse_protobuf_fields(b"".join(model[2]))
            normalizer = _parse_protobuf_fields(b"".join(model[3]))
        except (LookupError, TypeError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error
        algorithm = _last(trainer, 3, UNIGRAM)
        space_as_suffix = _last(trainer, 24, 0)
        escapes_spaces = _last(normalizer, 5, 1)
        if (
            not entries
            or algorithm not in (UNIGRAM, BPE)
            or space_as_suffix
            or not escapes_spaces
        ):
            raise ValueError(
                "only unigram and BPE models that mark spaces before words are supported"
            )
        return cls(
            serialized,
            pieces=[_last(entry, 1, b"").decode() for entry in entries],
            scores=[
                struct.unpack("<f", _last(entry, 2, bytes(4)))[0] for entry in entries
            ],
            kinds=[_last(entry, 3, NORMAL) for entry in entries],
            algorithm=algorithm,
            byte_fallback=bool(_last(trainer, 35, 0)),
            unknown_surface=_last(trainer, 44, " \u2047 ".encode()).decode(),
            character_map=_last(normalizer, 2, b""),
            add_dummy_prefix=bool(_last(normalizer, 3, 1)),
            remove_extra_whitespace=bool(_last(normalizer, 4, 1)),
        )

    def of_kind(self, *piece_types: int) -> dict[str, int]:
        """Return a mapping from piece to token id for the given piece types."""
        return {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if self.kinds[token_id] in piece_types
        }

    def keeps_words_apart(self) -> bool:
        """Return True if no piece spans a word and the spaces after it, so words can be encoded independently."""
        matchable = self.of_kind(NORMAL, USER_DEFINED, UNUSED)
        return METASPACE in matchable and not any(
            METASPACE in piece.lstrip(METASPACE) for piece in matchable
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each token id."""

        def decode_piece(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return (
                {CONTROL: "", UNKNOWN: self.unknown_surface}
                .get(piece_type, piece.replace(METASPACE, " "))
                .encode()
            )

        return list(map(decode_piece, self.pieces, self.kinds))

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the character map and whitespace rules. The output uses plain spaces instead of metaspace markers."""
        normalised = texts
        if self.character_map:
            normalizer = normalizers.Precompiled(self.character_map)
            normalised = pa.array(
                map(normalizer.normalize_str, texts.tolist()), pa.string()
            )
        if self.remove_extra_whitespace:
            trimmed = pc.utf8_rtrim(pc.utf8_ltrim(normalised, " "), " " + METASPACE)
            texts = normalised = pc.replace_substring_regex(trimmed, "  +", " ")
        if self.add_dummy_prefix:
            normalised = pc.if_else(
                pc.equal(texts, ""), "", pc.utf8_replace_slice(normalised, 0, 0, " ")
            )
        return pc.replace_substring(normalised, METASPACE, " ")

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for any substring of normalised text. Special token names are treated as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Replace(" ", METASPACE)
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Byte fallback looks up pieces by name, so split literal text like "<0x41>" to keep it from matching one.
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )
        tokenizer.add_tokens(list(self.of_kind(USER_DEFINED)))
        return tokenizer

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        Special pieces get the minimum score and a plain space prefix, which never occurs in metaspace-escaped text.
        """
        min_score = min(
            score
            for score, piece_type in zip(self.scores, self.kinds)
            if piece_type == NORMAL
        )
        vocabulary = [
            (
                piece if piece_type in (NORMAL, USER_DEFINED, BYTE) else f" {piece}",
                score if piece_type == NORMAL else min_score,
            )
            for piece, score, piece_type in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(vocabulary, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merges since the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score.
        SentencePiece breaks ties by merging the leftmost pair, which is the one with the longest left part.
        """
        normal_pieces = self.of_kind(NORMAL)
        ranked_merges = sorted(
            (-self.scores[token_id], -split_at, piece[:split_at], piece[split_at:])
            for piece, token_id in normal_pieces.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in normal_pieces and piece[split_at:] in normal_pieces
        )
        return models.BPE(
            {piece: token_id for token_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in ranked_merges],
            # Disable the cache: callers pass each word only once, and the threads would retain it after the task ends.
            cache_capacity=0,
            unk_token=self.pieces[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
