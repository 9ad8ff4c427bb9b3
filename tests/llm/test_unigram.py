import os
import struct
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from martlet.llm.double_array import DoubleArrayTrie
from martlet.llm.unigram import (
    DEFAULT_MODEL,
    MIN_VECTORIZED_SEGMENTS,
    UnigramTokenizer,
    decoded_text,
    encode_and_verify,
    encode_documents,
    load_tokenizer,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

BYTES = st.lists(st.sampled_from(b"\0ab\xfe"), max_size=30).map(bytes)


def make_tiny_tokenizer(**scores):
    """Build a tokenizer with byte pieces at IDs 0-255, a control symbol, then the given pieces."""
    return UnigramTokenizer(
        [*range(256), None, *scores], [0] * 257 + list(scores.values())
    )


def write_unigram_model(output_dir):
    """Write a unigram model with the public vocabulary and random scores, and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    source = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    type_predicates = {2: source.is_unknown, 3: source.is_control, 6: source.is_byte}
    rng, model = Random(0), b""
    for piece_id in range(source.get_piece_size()):
        piece_type = next(
            (
                type_id
                for type_id, predicate in type_predicates.items()
                if predicate(piece_id)
            ),
            1,
        )
        score_and_type = struct.pack(
            "<BfBB", 0x15, -rng.uniform(3, 14), 0x18, piece_type
        )
        model += encode_field(
            1, encode_field(1, source.id_to_piece(piece_id).encode()) + score_and_type
        )
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    no_normalisation = b"\x18\x01\x20\x00"
    path = output_dir / "unigram.model"
    path.write_bytes(
        model
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, no_normalisation)
    )
    return str(path)


@settings(deadline=None, database=None)
@given(st.sets(BYTES.map(lambda key: key[:4]).filter(len)), BYTES)
def test_trie_finds_all_keys_at_every_offset(keys, data):
    key_to_id = {key: i for i, key in enumerate(keys)}
    terminated_data = np.frombuffer(data + b"\xff", np.uint8)
    matches = DoubleArrayTrie(key_to_id).matches(terminated_data, np.arange(len(data)))
    actual = {
        match for _, starts, ids in matches for match in zip(starts, ids, strict=True)
    }
    starts = range(len(data))
    assert actual == {
        (start, key_to_id[key])
        for key in keys
        for start in starts
        if data.startswith(key, start)
    }


def test_prefers_highest_total_score_over_longest_match():
    tokenizer = make_tiny_tokenizer(abc=-1.0, d=-9.0, ab=-2.0, cd=-2.0)
    assert tokenizer.encode(pa.array(["abcd", "abc"])).to_pylist() == [
        [32, 259, 260],
        [32, 257],
    ]


def test_ties_prefer_longer_last_piece():
    tokenizer = make_tiny_tokenizer(a=-1.0, aa=-2.0)
    assert tokenizer.encode(pa.array(["aaa"])).to_pylist() == [[32, 257, 258]]


def test_batch_and_individual_encoding_match_for_text_without_spaces():
    rng, tokenizer = Random(0), load_tokenizer()
    texts = [
        "".join(rng.choices("acgt", k=300 + 9 * n))
        for n in range(3 * MIN_VECTORIZED_SEGMENTS)
    ]
    expected = [tokenizer.encode(pa.array([text]))[0].as_py() for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_out_of_vocabulary_character_falls_back_to_bytes():
    assert make_tiny_tokenizer(a=-1.0).encode(pa.array(["aé"])).to_pylist() == [
        [32, 257, 0xC3, 0xA9]
    ]


def test_decode_handles_control_invalid_and_null_ids():
    ids = pa.array(
        [[257, 256, 257], [97, -1, 9999, None, 0xC3], [], None], pa.list_(pa.int32())
    )
    assert make_tiny_tokenizer(**{"▁hi": -1.0}).decode(ids).to_pylist() == [
        "hi hi",
        "a\ufffd",
        "",
        None,
    ]


def test_encoding_matches_sentencepiece(tmp_path):
    path = write_unigram_model(tmp_path)
    texts = [prose(seed, 20) for seed in range(200)] + [
        "Größe 陶器 🦩\n\tf(x) {\r\n}",
        " led",
    ]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    actual = load_tokenizer(path).encode(pa.array(texts)).to_pylist()
    # Ignore order: permutations of the same pieces tie on score, and float rounding breaks the tie.
    assert [sorted(ids) for ids in actual] == [sorted(ids) for ids in expected]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁a\n")))
def test_encode_decode_round_trip(texts):
    tokenizer = load_tokenizer()
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_documents_round_trip_with_edge_case_ids_and_conflicting_columns(spark):
    tokenizer = load_tokenizer()
    texts = [*EDGE_CASE_TEXTS, prose(0, 400_000), "twin", "twin", "nameless"]
    df = with_conflicting_columns(
        make_documents_df(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    )
    encoded_df = encode_documents(df, tokenizer)
    rows = collect_sorted_by_id(
        encoded_df.withColumn("decoded", decoded_text("token_ids", tokenizer))
    )
    assert [row["decoded"] for row in rows] == texts
    assert [(row["token_ids"], row["n_tokens"]) for row in rows[:2]] == [
        (None, 0),
        ([], 0),
    ]
    assert encode_documents(make_documents_df(spark, []), tokenizer).isEmpty()

    verified_rows = collect_sorted_by_id(encode_and_verify(df, tokenizer))
    assert all(row.pop("round_trip") for row in verified_rows)
    assert verified_rows == collect_sorted_by_id(
        encoded_df.select("doc_id", "token_ids", "n_tokens")
    )
