import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from herdflow.llm import queries, tokenizer
from herdflow.llm.piece_model import PieceType, PieceModel
from herdflow.llm.tokenizer import Tokenizer
from herdflow.llm.viterbi import StreamingViterbi
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_rows,
    make_texts_df,
)


def build_unigram_model(pieces):
    """Serialize the given pieces as a SentencePiece unigram model that preserves whitespace."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in [("<unk>", 0, PieceType.UNKNOWN), *pieces]
    )
    return b"".join(entries) + encode_field(3, b"\x20\x00")


def generate_pieces():
    rng = random.Random(9)
    texts = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("ab▁é", repeat=size)
    ]
    # Use multiples of 1/64 so that scores sum exactly in both single and double precision.
    return [
        (text, -rng.randint(64, 640) / 64, PieceType.NORMAL)
        for text in texts[:4] + texts[4::2]
    ]


MODELS = {
    "byte pair": Path(
        os.environ["TOKENIZER_DIR"], tokenizer.DEFAULT_MODEL
    ).read_bytes(),
    "unigram": build_unigram_model(generate_pieces()),
}
TOKENIZERS = {name: Tokenizer(model) for name, model in MODELS.items()}
REFERENCE_TOKENIZERS = {
    name: SentencePieceProcessor(model_proto=model) for name, model in MODELS.items()
}


@pytest.mark.parametrize("name", MODELS)
@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab é▁=\n😀", max_size=90) | st.text("a ") | st.text(), min_size=1)
)
def test_encode_and_decode_match_sentencepiece(name, texts):
    ids = TOKENIZERS[name].encode([text.encode() for text in texts])
    assert ids.to_pylist() == REFERENCE_TOKENIZERS[name].encode(texts)
    assert TOKENIZERS[name].decode(ids) == [
        REFERENCE_TOKENIZERS[name].decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_STRETCHES", 30)
    small_cache_tokenizer = Tokenizer(MODELS["byte pair"])
    for seed in (1, 2, 1, 3, 3, 2):
        texts = [generate_text(seed, 20), "", "ab" * 100]
        ids = small_cache_tokenizer.encode([text.encode() for text in texts])
        assert ids.to_pylist() == REFERENCE_TOKENIZERS["byte pair"].encode(texts)
    assert len(small_cache_tokenizer._encoder._recent) == 30


@pytest.mark.parametrize(
    ("name", "letters"), [*product(MODELS, ["ab", "▁", "ab▁é"]), ("byte pair", "a")]
)
def test_viterbi_commits_bounded_chunks_for_text_without_spaces(name, letters):
    text = "".join(random.Random(1).choices(letters, k=20_000))
    viterbi = StreamingViterbi(PieceModel.parse(MODELS[name]))
    chunks = list(viterbi.commits(f"▁{text}"))
    assert [piece for chunk in chunks for piece in chunk] == REFERENCE_TOKENIZERS[
        name
    ].encode(text, out_type=str)
    assert max(len("".join(chunk)) for chunk in chunks) <= 32 * viterbi.longest


def test_non_converging_viterbi_paths_resolve_at_end_of_input():
    texts = ["a" * length for length in range(20_000, 20_004)]
    ids = TOKENIZERS["unigram"].encode([text.encode() for text in texts])
    assert ids.to_pylist() == REFERENCE_TOKENIZERS["unigram"].encode(texts)


def test_texts_of_any_length_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "<s> is text",
        generate_text(1, 200_000, "bb"),
    ]
    encoded_df = tokenizer.encode(make_texts_df(spark, texts), tokenizer.load(spark))
    actual = collect_by_id(tokenizer.decode(encoded_df, TOKENIZERS["byte pair"]))
    assert [actual[i]["text"] for i in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert all(row["round_trip"] for row in actual.values()) and actual[0]["ids"] == []


def test_decode_handles_null_special_and_invalid_ids():
    (token_id,) = REFERENCE_TOKENIZERS["byte pair"].encode("the")
    id_lists = [
        None,
        [],
        [1, token_id, token_id, 2],
        [None, -5, token_id, 10**6],
        [3 + 0xFF],
    ]
    decoded = TOKENIZERS["byte pair"].decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == ["", "", "the the", "the", "\ufffd"]


def test_rejects_models_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        Tokenizer(
            build_unigram_model(
                [("a", -1, PieceType.NORMAL), ("<tool>", 0, PieceType.USER_DEFINED)]
            )
        )


def test_sample_document_token_ids_match_sentencepiece(spark, sample_dir):
    actual = collect_by_id(queries.document_tokens(spark, sample_dir))
    for doc in read_rows(sample_dir, "documents"):
        ids = REFERENCE_TOKENIZERS["byte pair"].encode(doc["text"])
        assert tuple(actual[doc["doc_id"]].values()) == (
            doc["doc_id"],
            len(ids),
            ids,
            True,
        )
