import hashlib
import struct
from collections import Counter
from functools import cache
from itertools import batched, groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, reverse, sort_array
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tastemesh.llm import alignment, fragments, queries
from tastemesh.llm.alignment import ChunkSettings
from tastemesh.llm.tables import read_table
from tastemesh.llm.token_bytes import ByteTokenizer
from tastemesh.llm.vocabularies import (
    BYTE_MERGES,
    BYTE_RANKS,
    PIECE_MODEL,
    read_vocabulary,
)
from tests.helpers import assert_rows_equal, rows, table, session_with_limits
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    text,
    with_conflicting_columns,
)

ALIGNMENT_SCHEMA = "doc_id bigint, groups binary"


@cache
def libraries():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_MERGES))
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


@cache
def plain_alignment(each):
    """Return reference groups and links by aligning both libraries' full encodings byte by byte."""
    if not each or "▁" in each:
        return [], []
    a, b = libraries()
    a_ids = a.encode(" " + each, add_special_tokens=False).ids
    b_ids = b.encode(each)
    a_widths = [len(a.id_to_token(i)) for i in a_ids]
    b_widths = [
        b.is_byte(i) or len(b.id_to_piece(i).replace("▁", " ").encode()) for i in b_ids
    ]
    byte_to_token = (
        [n for n, w in enumerate(widths) for _ in range(w)]
        for widths in (a_widths, b_widths)
    )
    index_pairs, groups, prev_pair = (
        [pair for pair, _ in groupby(zip(*byte_to_token, strict=True))],
        [],
        (-1, -1),
    )
    for index_pair in index_pairs:
        advanced = [
            current != previous for current, previous in zip(index_pair, prev_pair)
        ]
        groups += [([], [])] * all(advanced)
        for side, ids in enumerate((a_ids, b_ids)):
            groups[-1][side].extend([ids[index_pair[side]]] * advanced[side])
        prev_pair = index_pair
    return groups, [(a_ids[i], b_ids[j]) for i, j in index_pairs]


def reference_pack_groups(each):
    groups, _ = plain_alignment(each)
    tokens = [
        token for a_ids, b_ids in groups for token in (*a_ids, *(~i for i in b_ids))
    ]
    return struct.pack(f"<{len(tokens)}i", *tokens)


def reference_link_counts(texts):
    counts = Counter(
        link for doc_text in texts for link in plain_alignment(doc_text)[1]
    )
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return {
        link: (count, count == max_counts[link[1]]) for link, count in counts.items()
    }


def reference_scores(each, counts):
    groups, links = plain_alignment(each)
    link_stats = [counts.get(link, (0, False)) for link in links]
    token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
    return (
        *token_counts,
        len(groups),
        len(links),
        *(sum(stats[i] for stats in link_stats) for i in (1, 0)),
    )


def reference_format_groups(each):
    groups, _ = plain_alignment(each)
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def make_edge_case_texts(count):
    rng = Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 30)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "chunking",
    [ChunkSettings(), ChunkSettings(1, 4), ChunkSettings(7, 2), ChunkSettings(50, 3)],
)
def test_groups_match_reference_for_any_chunk_size_and_fan_in(spark, chunking):
    texts = [
        *make_edge_case_texts(150),
        text(1, 20),
        f"{text(2, 9)} ▁ {text(3, 9)}",
        "<|endoftext|><s>",
    ]
    texts += (
        EDGE_CASE_TEXTS
        if chunking == ChunkSettings()
        else [*EDGE_CASE_TEXTS[:6], "x" * 200]
    )
    ids = [None if i % 5 == 0 else i % 7 for i in range(len(texts))]
    df = with_conflicting_columns(
        documents(spark, texts * 2, ids * 2), "row", "start", "a_ids", "fragment"
    )
    expected = [
        (doc_id, reference_pack_groups(doc_text))
        for doc_id, doc_text in zip(ids, texts)
    ]
    assert_rows_equal(rows(alignment.align(df, chunking=chunking)), expected * 2)


def test_single_byte_fragments_compose_to_full_alignment(spark):
    doc_text = "unbelievably 漢字"
    tokenizers = [ByteTokenizer.load(name) for name in alignment.TOKENIZERS]
    ranges = [(n, f" {doc_text}", n, n + 1) for n in range(1 + len(doc_text.encode()))]
    ranges_df = table(spark, "place int, text string, start int, stop int", ranges)
    fragments_df = fragments.add_fragment(ranges_df, tokenizers)
    assert set(rows(fragments_df, "fragment.closed")) == {(None,), (b"",)}
    sorted_fragments = sort_array(collect_list(F.struct("place", "fragment"))).fragment
    composed_df = fragments_df.select(
        aggregate(
            sorted_fragments, fragments.empty_fragment(), fragments.compose
        ).alias("all")
    )
    assert rows(composed_df, fragments.close(col("all"))) == [
        (reference_pack_groups(doc_text),)
    ]


def test_chunks_can_end_mid_group_and_only_long_texts_are_shuffled(spark):
    tokenizers = [ByteTokenizer.load(name) for name in alignment.TOKENIZERS]
    chunks_df = fragments.split_into_chunks(
        table(spark, "text string", [(f" {text(1, 400)}",)]), 20
    )
    suffixes = rows(
        fragments.add_fragment(chunks_df, tokenizers),
        "fragment.a_suffix",
        "fragment.b_suffix",
    )
    assert any(a or b for a, b in suffixes)
    assert "Exchange" not in get_physical_plan(
        alignment.align(documents(spark, [text(1)]))
    )
    nine_chunk_df = documents(session_with_limits(spark, task_rows=10), ["word " * 16])
    plan = get_physical_plan(
        alignment.align(nine_chunk_df, chunking=ChunkSettings(10, 3))
    )
    assert (plan.count("hashpartitioning(row"), plan.count("partial_collect_list")) == (
        4,
        2,
    )


def test_fragments_form_a_monoid(spark):
    no_boundary = (b"a", b"", None, b"", b"")
    with_boundary = (b"b", b"C", b"dE", b"f", b"G")
    elements = [
        (True, *no_boundary),
        (True, *with_boundary),
        (True, b"h", b"I", b"", b"", b"J"),
        (False, *no_boundary),
    ]
    dtype = (
        spark.range(1)
        .select(fragments.empty_fragment())
        .schema[0]
        .dataType.simpleString()
    )
    triples_df = table(
        spark, f"x {dtype}, y {dtype}, z {dtype}", list(product(elements, repeat=3))
    )
    (x, y, z), compose, identity = (
        map(col, "xyz"),
        fragments.compose,
        fragments.empty_fragment(),
    )
    groupings = [compose(compose(x, y), z), compose(x, compose(y, z))]
    for left_assoc, right_assoc, *identity_results in rows(
        triples_df, *groupings, compose(identity, x), compose(x, identity), x
    ):
        assert (
            left_assoc == right_assoc and identity_results == [identity_results[-1]] * 3
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 4000, 0], ids=["all", "common", "none"]
)
def test_link_counts_and_scores_match_reference_for_any_broadcast_threshold(
    spark, broadcast_bytes
):
    session = session_with_limits(spark, broadcast_bytes=broadcast_bytes, group_rows=20)
    texts = [None, "the " * 200, *make_edge_case_texts(20), *[text(1)] * 2]
    input_rows = [
        (n % 3 or None, reference_pack_groups(doc_text))
        for n, doc_text in enumerate([*texts, text(2)])
    ]
    input_rows[0] = (None, None)
    counts_df = alignment.count_links(table(session, ALIGNMENT_SCHEMA, input_rows[:-1]))
    expected_counts = reference_link_counts(texts)
    assert_rows_equal(
        rows(counts_df), [(*link, *stats) for link, stats in expected_counts.items()]
    )

    aligned_df = with_conflicting_columns(
        table(session, ALIGNMENT_SCHEMA, input_rows), "n_best", "pair", "count"
    )
    scored_df = alignment.score_links(aligned_df, counts_df, describe=reverse)
    expected = [
        (
            row[0],
            "clash",
            "clash",
            *reference_scores(doc_text, expected_counts),
            reference_format_groups(doc_text)[::-1],
        )
        for row, doc_text in zip(input_rows, [*texts, text(2)])
    ]
    assert_rows_equal(rows(scored_df), expected)


def test_rank_based_merging_matches_hugging_face_on_every_character():
    characters = [chr(c) for c in range(0x34000) if not 0xD800 <= c < 0xE000]
    texts = [
        "".join(f" {c}'s{c}\n\n{c}" for c in batch)
        for batch in batched(characters, 500)
    ]
    expected = libraries()[0].encode_batch_fast(texts, add_special_tokens=False)
    assert ByteTokenizer.load(BYTE_MERGES).start()(texts) == [
        encoding.ids for encoding in expected
    ]


def test_equivalent_tokenizers_align_one_to_one(spark):
    aligned_df = alignment.align(documents(spark, [text(1)]), (BYTE_MERGES, BYTE_RANKS))
    [(groups,)] = rows(aligned_df, alignment.unpack_groups())
    ids = libraries()[0].encode(f" {text(1)}").ids
    assert groups == [{"a_ids": [i], "b_ids": [i]} for i in ids]


def test_unpack_groups_matches_reference(spark):
    texts = [None, "", *make_edge_case_texts(5)]
    aligned_df = table(
        spark,
        ALIGNMENT_SCHEMA,
        [
            (0, doc_text and reference_pack_groups(doc_text) or None)
            for doc_text in texts
        ],
    )
    unpacked = rows(aligned_df, alignment.unpack_groups())
    actual = [[tuple(group.values()) for group in groups] for (groups,) in unpacked]
    assert actual == [plain_alignment(doc_text)[0] for doc_text in texts]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    aligned_df = alignment.align(documents(spark, []))
    assert (
        rows(alignment.score_links(aligned_df, alignment.count_links(aligned_df))) == []
    )
    for tokenizers in ([BYTE_MERGES], [BYTE_MERGES, "word_bpe_49k.json"]):
        with pytest.raises(ValueError):
            alignment.align(documents(spark, []), tokenizers)
    with pytest.raises(ValueError):
        ChunkSettings(fan_in=1)


def test_token_alignments_query_matches_reference(spark, data_dir):
    input_rows = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    counts = reference_link_counts(doc_text for _, doc_text in input_rows)
    expected = []
    for doc_id, doc_text in input_rows:
        serialized = reference_format_groups(doc_text)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((doc_id, *reference_scores(doc_text, counts), digest))
    assert_rows_equal(rows(queries.token_alignments(spark, data_dir)), expected)
