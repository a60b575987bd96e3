import hashlib
import struct
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import byte_pairs, queries
from tastemesh.llm.tables import read_table
from tastemesh.llm.vocabularies import BYTE_RANKS, MULTILINGUAL_RANKS, read_vocabulary
from tests.helpers import assert_rows_equal, rows, table
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    text,
    with_conflicting_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@cache
def ranks_of(name):
    return byte_pairs.read_ranks(read_vocabulary(name))


@cache
def library(name=BYTE_RANKS, pattern=byte_pairs.SPLIT_PATTERN):
    ranks = ranks_of(name)
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def eager_merger():
    return byte_pairs.BytePairCodec(ranks_of(MULTILINGUAL_RANKS), part_chars=2)


@pytest.mark.parametrize("ranks", [BYTE_RANKS, MULTILINGUAL_RANKS])
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        text(1),
        "it's <|endoftext|>  \n\n we'll ",
        "".join(EDGE_CASE_FRAGMENTS),
    ] * 2
    df = documents(spark, texts, ids=[None, 7] * (len(texts) // 2))
    encoded_df = byte_pairs.encode(
        with_conflicting_columns(df, "token_ids", "decoded"), ranks
    )
    decoded_df = byte_pairs.decode(encoded_df, ranks)
    expected = [
        (t, library(ranks).encode_ordinary(t or ""), (t or "").encode()) for t in texts
    ]
    assert_rows_equal(rows(decoded_df, "text", "token_ids", "decoded"), expected)
    assert "Exchange" not in get_physical_plan(decoded_df)


@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
@settings(max_examples=500, deadline=None)
def test_splitting_text_preserves_token_ids(texts):
    reference_encode = library(MULTILINGUAL_RANKS).encode_ordinary
    assert eager_merger().encode_all(texts) == [
        reference_encode(doc_text) for doc_text in texts
    ]
    sliced = pa.array(["unread ", *texts, " unread"])[1:-1]
    for doc_text, words in zip(
        texts, byte_pairs.spaced_words(sliced).to_pylist(), strict=True
    ):
        assert [
            i for word in words for i in reference_encode(word)
        ] == reference_encode(doc_text)


def test_fully_encodes_text_too_long_for_tiktoken_regex(spark):
    whitespace = " \n" * 600_000
    unspaced = "漢字、かな。x1" * 20_000
    [(ids,)] = rows(
        byte_pairs.encode(documents(spark, [f"a{whitespace} b{unspaced}"])), "token_ids"
    )
    encode = library().encode_ordinary
    whitespace_ids = library(pattern="(?s).+").encode_ordinary(whitespace)
    assert ids == encode("a") + whitespace_ids + encode(f" b{unspaced}")


def test_decode_preserves_partial_characters_and_replaces_unknown_ids(spark):
    partial_ids = library().encode_ordinary("\U0001f600")[:1]
    replacement = "�".encode()
    input_rows = [(partial_ids,), (None,), ([],), ([None, -5, 50256, 2**40, 64],)]
    decoded_df = byte_pairs.decode(table(spark, "token_ids array<bigint>", input_rows))
    expected = [library().decode_bytes(partial_ids), b"", b"", replacement * 4 + b"a"]
    assert [decoded for (decoded,) in rows(decoded_df, "decoded")] == expected


def test_packed_ids_are_little_endian_and_round_trip(spark):
    encoded_df = byte_pairs.encode(
        documents(spark, EDGE_CASE_TEXTS), packed=True, round_trip=True
    )
    decoded_df = byte_pairs.decode(encoded_df, into="again")
    for doc_text, packed, *decoded in rows(
        decoded_df, "text", "token_ids", "decoded", "again"
    ):
        ids = library().encode_ordinary(doc_text or "")
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
        assert decoded == [(doc_text or "").encode()] * 2
    # The second value is intentionally truncated.
    malformed_df = table(spark, "token_ids binary", [(None,), (b"\x40\0\0\0\x41",)])
    assert rows(byte_pairs.decode(malformed_df), "decoded") == [(b"",), (b"a",)]


def test_handles_empty_or_null_input_and_rejects_vocabulary_with_missing_bytes(
    spark, tmp_path
):
    assert rows(byte_pairs.decode(byte_pairs.encode(documents(spark, [])))) == []
    assert rows(byte_pairs.encode(documents(spark, [None])), "token_ids") == [([],)]
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        byte_pairs.encode(documents(spark, []), f"{tmp_path}/short.tiktoken")


def test_byte_pair_digests_query_matches_tiktoken(spark, data_dir):
    expected = []
    for doc_id, doc_text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = library().encode_ordinary(doc_text or "")
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (doc_text or "").encode())
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_rows_equal(rows(queries.byte_pair_digests(spark, data_dir)), expected)
