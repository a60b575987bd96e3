import pytest
from pyspark.sql.functions import col, concat_ws, xxhash64

from tastemesh.llm import fingerprints
from tastemesh.llm.fingerprints import add_sketch
from tastemesh.llm.text import truncate_words, prefix_sums
from tests.helpers import rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    has_no_python_udfs,
    text,
    with_conflicting_columns,
)


def sketch_pairs(spark, pairs, **options):
    pairs_df = table(spark, "first string, second string", pairs)
    return add_sketch(
        add_sketch(pairs_df, "first", "a", **options), "second", "b", **options
    )


def test_sketch_at_scale_one_contains_every_distinct_shingle(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e a b c d e", "A  b\nc d E"]
    sketches_df = add_sketch(
        with_conflicting_columns(documents(spark, texts), "sketch"), scale=1
    )
    assert [len(s) for (s,) in rows(sketches_df, "sketch")] == [
        0,
        0,
        0,
        1,
        1,
        3,
        1,
        29_996,
        5,
        1,
    ]
    assert has_no_python_udfs(sketches_df) and "Exchange" not in get_physical_plan(
        sketches_df
    )


def test_sketch_keeps_hashes_below_threshold_and_serialization_round_trips(spark):
    sketches_df = add_sketch(
        add_sketch(documents(spark, EDGE_CASE_TEXTS), into="all", scale=1), scale=8
    )
    round_trip = fingerprints.deserialize_sketch(
        fingerprints.serialize_sketch(col("sketch"), 8)
    )
    for all_hashes, sketch, downsampled, deserialized in rows(
        sketches_df,
        "all",
        "sketch",
        fingerprints.downsample_sketch(col("all"), 8),
        round_trip,
    ):
        assert (
            sketch
            == downsampled
            == deserialized
            == [value for value in all_hashes if value < 2**60]
        )


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    long_text, passage = text(1, 40_000), text(2, 400)
    pairs = [
        (passage, f"{long_text} {passage}"),
        (f"{passage} {text(3, 400)}", f"{passage} {long_text}"),
    ]
    a, b = col("a"), col("b")
    sketches_df = sketch_pairs(
        spark, [*pairs, (passage, long_text), (None, None), ("", passage)]
    )
    actual = rows(
        sketches_df, fingerprints.containment(a, b), fingerprints.estimate_jaccard(a, b)
    )
    assert [containment for containment, _ in actual] == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        None,
        None,
    ]
    assert [round(similarity, 1) for _, similarity in actual] == [0, 0, 0, 1, 0]


def test_empty_sketches_match_only_for_identical_word_sequences(spark):
    pairs = [("a b", "A \n b"), (None, " "), ("a b", "b a"), ("a b", "ab"), ("a", "")]
    sketches_df = sketch_pairs(spark, pairs, scale=2**40).filter(
        "size(a) + size(b) = 0"
    )
    sketches = (col("a"), col("b"))
    digests = (col("a_digest"), col("b_digest"))
    a_serialized, b_serialized = (
        fingerprints.serialize_sketch(s, 2**40, d) for s, d in zip(sketches, digests)
    )
    similarity = fingerprints.estimate_jaccard(*sketches, digests)
    actual = rows(
        sketches_df,
        similarity,
        a_serialized == b_serialized,
        fingerprints.deserialize_sketch(a_serialized),
    )
    assert actual == [(1, True, [])] * 2 + [(0, False, [])] * 3


def test_merged_sketches_equal_sketch_of_concatenated_texts(spark):
    sketches_df = sketch_pairs(spark, [(text(1), text(2))], shingle_words=1)
    concatenated_df = sketches_df.withColumn("text", concat_ws(" ", "first", "second"))
    merged = fingerprints.merge(col("a"), col("b"))
    [(actual, expected)] = rows(
        add_sketch(concatenated_df, shingle_words=1), merged, "sketch"
    )
    assert actual == expected != []


def test_estimates_containment_against_corpus(either):
    corpus_df = add_sketch(documents(either, [text(1), text(2), text(2)]))
    queries_df = add_sketch(documents(either, [text(2), text(3), None]))
    assert sorted(rows(fingerprints.estimate_containment(queries_df, corpus_df))) == [
        (0, 1.0),
        (1, 0.0),
        (2, None),
    ]


def test_empty_input_returns_no_sketches(spark):
    assert rows(add_sketch(documents(spark, []))) == []


def test_prefix_sums_and_truncate_words(spark):
    arrays_df = table(
        spark, "numbers array<int>", [([],), ([5],), (list(range(1000)),)]
    )
    sums = [values for (values,) in rows(arrays_df, prefix_sums(col("numbers")))]
    assert sums == [[0], [0, 5], [n * (n - 1) // 2 for n in range(1001)]]
    texts_df = table(
        spark, "text string, n bigint", [(" é  b\nc ", n) for n in (1, 2, 3)]
    )
    truncated = rows(texts_df, truncate_words(col("text"), col("n")))
    assert truncated == [(" é",), (" é  b",), (" é  b\nc",)]


def test_sketch_matches_reference_implementation(spark):
    texts = [text(1, 60), f"{text(1, 40).upper()}\n{text(2, 30)}", "a b c d e " * 9]
    shingles = [
        (doc_index, *words[start : start + 5])
        for doc_index, words in enumerate(
            doc_text.lower().split() for doc_text in texts
        )
        for start in range(len(words) - 4)
    ]
    shingles_df = table(
        spark, "n int, a string, b string, c string, d string, e string", shingles
    )
    expected_sketches = [set() for _ in texts]
    for doc_index, shingle_hash in rows(
        shingles_df, "n", xxhash64(*map(xxhash64, "abcde"))
    ):
        if (value := shingle_hash % 2**64 // 2) < 2**63 / 4:
            expected_sketches[doc_index].add(value)
    assert rows(add_sketch(documents(spark, texts)), "sketch") == [
        (sorted(s),) for s in expected_sketches
    ]
    similarity = fingerprints.estimate_jaccard(col("a"), col("b"))
    expected = len(expected_sketches[0] & expected_sketches[1]) / len(
        expected_sketches[0] | expected_sketches[1]
    )
    assert (
        rows(sketch_pairs(spark, [texts[:2]]), similarity) == [(expected,)]
        and 0 < expected < 1
    )


def test_containment_treats_rows_with_same_id_as_one_document(spark):
    sketches_df = table(
        spark, "doc_id int, sketch array<bigint>", [(1, [5, 6, 7]), (1, [8])]
    )
    assert rows(
        fingerprints.estimate_containment(sketches_df, sketches_df.limit(1))
    ) == [(1, 0.75)]
