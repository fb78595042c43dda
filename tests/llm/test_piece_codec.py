import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cashloom.llm.piece_codec import decode_documents, encode_documents
from cashloom.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from cashloom.llm.queries import load_piece_model
from tests.comparing import rows
from tests.llm.corpus import documents, make_df, random_text

TEXT_FRAGMENTS = [
    "the",
    " the",
    " ",
    "  ",
    " " * 15,
    "\n",
    "\t",
    "\0",
    *"ab a b é 😀 中文 <s> <unk> 12 ▁".split(),
]


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_small_model(
    algorithm: int,
    byte_fallback: bool,
    dummy_prefix: bool,
    collapse: bool,
    more: str = "",
) -> PieceModel:
    """Build a small SentencePiece model from hand-encoded protobuf, with scores chosen to avoid ties."""
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    normal_pieces = f"▁the ab he ▁t ▁a {more} ▁ a b t h e".split()
    pieces += [
        (piece, -((i + 2) ** 0.53), NORMAL) for i, piece in enumerate(normal_pieces)
    ]
    entries = (
        field(1, field(1, piece.encode()) + field(2, score) + field(3, piece_type))
        for piece, score, piece_type in pieces
    )
    trainer_spec = field(3, algorithm) + field(35, byte_fallback)
    normalizer_spec = field(3, dummy_prefix) + field(4, collapse)
    return PieceModel.parse(
        b"".join(entries) + field(2, trainer_spec) + field(3, normalizer_spec)
    )


def edge_case_texts() -> list[str | None]:
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(400)
    ]
    return [
        *texts,
        *(" " * count + "x" for count in range(70)),
        None,
        "",
        " ",
        "<0x41>",
    ]


def assert_parity(spark, model: PieceModel, texts: list[str | None], **options) -> None:
    reference = SentencePieceProcessor(model_proto=model.serialized)
    encoded_df = encode_documents(
        documents(spark, enumerate(texts), partitions=1), model, **options
    )
    expected = [
        (doc_id, reference.encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert rows(encoded_df) == [
        (doc_id, ids, len(ids), True, reference.decode(ids) == text)
        for doc_id, ids, text in expected
    ]


def test_public_model_token_ids_match_sentencepiece(spark):
    long_texts = [random_text(seed, 20_000) * 9 for seed in range(2)]
    assert_parity(
        spark,
        load_piece_model(),
        [*edge_case_texts(), *long_texts, "ab" * 20_000],
        remembered_words=100,
    )


@pytest.mark.parametrize(
    "model",
    [
        make_small_model(UNIGRAM, byte_fallback=True, dummy_prefix=True, collapse=True),
        make_small_model(
            UNIGRAM, byte_fallback=False, dummy_prefix=False, collapse=False
        ),
        make_small_model(
            BPE, byte_fallback=False, dummy_prefix=True, collapse=False, more="b▁"
        ),
    ],
    ids=["unigram", "unigram with unknowns", "pieces that span words"],
)
def test_model_variant_token_ids_match_sentencepiece(spark, model):
    assert_parity(spark, model, edge_case_texts())


def test_nfkc_normalization_and_user_defined_pieces(spark):
    base_model = make_small_model(
        UNIGRAM, byte_fallback=True, dummy_prefix=True, collapse=True
    )
    separator_proto = field(1, field(1, b"<sep>") + field(3, USER_DEFINED))
    nfkc_proto = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    unnormalized_text = "\N{FULLWIDTH LATIN SMALL LETTER A}b\N{IDEOGRAPHIC SPACE} the<sep>a <sep> \N{LATIN SMALL LIGATURE FI}\t"
    assert_parity(
        spark,
        PieceModel.parse(base_model.serialized + separator_proto + nfkc_proto),
        [unnormalized_text, *edge_case_texts()],
    )


def test_parity_check_flags_mismatched_documents(spark):
    model = make_small_model(
        UNIGRAM, byte_fallback=True, dummy_prefix=True, collapse=True
    )
    model.scores[model.pieces.index("▁the")] = -99.0
    docs_df = documents(
        spark, [(1, "a the b"), (2, "a b"), (2, "a b"), (None, "ab")], partitions=1
    )
    assert rows(encode_documents(docs_df, model), "doc_id", "parity") == [
        (None, True),
        (1, False),
        (2, True),
        (2, True),
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    model, rng = load_piece_model(), random.Random(5)
    reference = SentencePieceProcessor(model_proto=model.serialized)
    candidate_ids = [
        0,
        1,
        2,
        *reference.encode("the  😀 \n 𝄞é"),
        model.pieces.index("▁"),
    ]
    valid_sequences = [
        rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(2000)
    ]
    invalid_sequences = [None, [5, None], [-1], [len(model.pieces)]]
    decoded_df = decode_documents(
        make_df(
            spark,
            "doc_id bigint, ids array<int>",
            enumerate(valid_sequences + invalid_sequences),
        ),
        model,
    )
    assert rows(decoded_df) == list(
        enumerate(
            [*map(reference.decode, valid_sequences), *[None] * len(invalid_sequences)]
        )
    )


def test_empty_table(spark):
    model = load_piece_model()
    assert (
        decode_documents(encode_documents(documents(spark), model), model).collect()
        == []
    )


@pytest.mark.parametrize(
    "content", [b"", b"not a model", field(1, field(1, b"a")) + field(2, field(3, 4))]
)
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)
