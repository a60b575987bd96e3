import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor

from tastemesh.llm.pieces import SPACE_MARKER, PrefixSearch, decode, encode
from tastemesh.llm.vocabularies import PIECE_MODEL, read_vocabulary
from tests.helpers import rows, table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns

# A protocol buffer field that, appended to a model file, sets the model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"
TEXTS = [
    *EDGE_CASE_TEXTS,
    text(1, 500),
    "<s> <unk> <0x41>",
    " " * 77 + "x" + " " * 19,
    "12,345.67\n\n",
]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


@pytest.fixture(scope="module")
def search(processor):
    return PrefixSearch(processor)


def test_token_ids_match_sentencepiece_and_round_trip(spark, processor):
    encoded_df = encode(
        with_conflicting_columns(documents(spark, TEXTS * 2), "token_ids"), verify=True
    )
    actual = rows(decode(encoded_df, into="again"), "token_ids", "round_trip", "again")
    assert actual == [
        (processor.encode(doc_text or ""), True, doc_text or "")
        for doc_text in TEXTS * 2
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abeinrst-=.é漢\n\U00013000", min_size=1, max_size=30), max_size=8)
)
def test_prefix_search_matches_sentencepiece_on_arbitrary_words(
    processor, search, words
):
    words = sorted(words)
    assert search.encode(
        SPACE_MARKER + word for word in words
    ).to_pylist() == processor.encode(words)


def test_each_trie_node_is_scored_once(search):
    words = sorted({SPACE_MARKER + word for word in text(2, 2000).split()})
    scored_before = search.scored
    search.encode(words)
    prefixes = {word[: end + 1] for word in words for end in range(len(word))}
    assert search.scored - scored_before == len(prefixes) < sum(map(len, words))


def test_unigram_model_selects_highest_scoring_segmentation(spark, processor, tmp_path):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(read_vocabulary(PIECE_MODEL) + UNIGRAM_MODEL_TYPE_PROTO)
    words = text(3, 300).split()
    actual = rows(encode(documents(spark, words), str(model_path)), "token_ids")
    scores = {
        processor.id_to_piece(i): processor.get_score(i) for i in range(len(processor))
    }

    def compute_best_score(suffix):
        split_points = [
            end for end in range(1, len(suffix) + 1) if suffix[:end] in scores
        ]
        return max(
            (
                scores[suffix[:end]] + compute_best_score(suffix[end:])
                for end in split_points
            ),
            default=0,
        )

    for word, (ids,) in zip(words, actual, strict=True):
        assert processor.decode(ids) == word
        assert sum(map(processor.get_score, ids)) == compute_best_score(
            SPACE_MARKER + word
        )


def test_handles_literal_space_marker_and_invalid_utf8(spark):
    docs_df = documents(spark, [f"a{SPACE_MARKER}b", "cut"])
    malformed_df = docs_df.withColumn(
        "text", expr("if(doc_id = 1, string(x'61C3'), text)")
    )
    actual = rows(decode(encode(malformed_df, verify=True)), "text", "round_trip")
    assert actual == [("a b", False), ("a�", True)]


def test_handles_edge_case_token_ids_and_empty_input(spark, processor):
    ids_with_bos_eos = [
        processor.bos_id(),
        *processor.encode("so far"),
        processor.eos_id(),
    ]
    id_lists = [
        None,
        [],
        ids_with_bos_eos,
        [-1, None, 10**6],
        [processor.piece_to_id("<0xC3>")],
    ]
    actual = rows(
        decode(table(spark, "token_ids array<int>", [(ids,) for ids in id_lists])),
        "text",
    )
    assert actual == [("",), ("",), ("so far",), (" ⁇ " * 3,), ("�",)]
    assert rows(encode(documents(spark, [None]), verify=True), "token_ids") == [([],)]
    assert rows(decode(encode(documents(spark, [])))) == []
