"""Tests for tokenizer fertility filters. The junk texts are intentionally corrupted."""

import math
from collections import Counter
from random import Random

import duckdb
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from tastemesh.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from tastemesh.llm.fertility import apply_rules, add_text_metrics
from tastemesh.llm.queries import BASE_RULES_SQL
from tastemesh.llm.vocabularies import MULTILINGUAL_RANKS, PIECE_MODEL, read_vocabulary
from tests.helpers import assert_rows_equal, rows, table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns
from tests.llm.prose import PROSE_BY_LANGUAGE


def test_base_counts_match_sql_on_edge_case_texts(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        "go " * 8,
        "go " * 9,
        f"{eight_gram} x {eight_gram}",
        "a\n\n \n \na\na\r\n#<|>\na",
    ]
    texts += [f"{eight_gram} i {text(0, count)} {eight_gram} i" for count in (41, 42)]
    df = documents(spark, texts * 2, ids=[*range(len(texts))] * 2)
    conn = duckdb.connect()
    conn.register("documents", df.toArrow())
    expected = conn.sql(BASE_RULES_SQL)
    result_df = apply_rules(with_conflicting_columns(df, "n_words", "kept", "band"))
    assert_rows_equal(rows(result_df, *expected.columns), expected.fetchall())
    assert rows(result_df.filter("base_failed AND kept")) == []


def test_token_metrics_match_sentencepiece(spark):
    processor = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
    texts = [text(1), "слово за слово and \U00013000\U00013001", "42 42"]
    metrics_df = add_text_metrics(documents(spark, texts), [PIECE_MODEL])
    expected = []
    for doc_text, script in zip(texts, ["Latin", "Cyrillic", "Other"]):
        ids = processor.encode(doc_text)
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        fallback_ratio = sum(map(processor.is_byte, ids)) / len(ids)
        expected.append(
            (script, len(doc_text.replace(" ", "")) / len(ids), fallback_ratio, entropy)
        )
    columns = ["script", "chars_per_token", "fallback_share", "token_entropy"]
    assert_rows_equal(rows(metrics_df, *columns), expected)


def test_applies_thresholds_per_script(either):
    rng = Random(0)

    def make_random_words(alphabet, count):
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(count))

    clean_texts = [text(n, 150) for n in range(20)] + [PROSE_BY_LANGUAGE["Tamil"]] * 5
    junk_by_reason = {
        "chars_per_token": make_random_words("qxzjkwQXZJ0123456789", 150),
        "token_entropy": " ".join(rng.choices(text(0, 14).split(), k=150)),
        "byte_fallback": f"{text(0, 130)} {make_random_words('𓀀𓀁𓀂𓀃', 20)}",
    }
    result_df = apply_rules(
        documents(either, [*clean_texts, *junk_by_reason.values()]).replace("en", None)
    )
    actual = rows(result_df.orderBy("doc_id"), "kept", "reason")
    assert actual == [(True, None)] * len(clean_texts) + [
        (False, reason) for reason in junk_by_reason
    ]


def test_rejects_isolated_or_majority_junk_and_keeps_prose_in_same_script(spark):
    rng = Random(0)

    def make_junk_text(first_char, last_char):
        alphabet = list(map(chr, range(ord(first_char), ord(last_char) + 1)))
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(200)
        )

    junk_cases = [
        ("Russian", "ая"),
        ("Chinese", "一龥"),
        ("Korean", "가힣"),
        ("en", "az"),
    ] * 3
    junk_cases += [(None, "09"), ("fr", "!/"), ("xx", "ая")]
    input_rows = [(1, *sample) for sample in PROSE_BY_LANGUAGE.items()]
    input_rows += [
        (0, lang, make_junk_text(*char_range)) for lang, char_range in junk_cases
    ]
    result_df = apply_rules(
        table(spark, "doc_id int, lang string, text string", input_rows)
    )
    assert set(rows(result_df, "doc_id", "kept")) == {(1, True), (0, False)}


def test_token_count_matches_tiktoken_for_very_long_words(spark):
    ranks = read_ranks(read_vocabulary(MULTILINGUAL_RANKS))
    tokenizer = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    words = ["house" * 6000, text(1, 6000).replace(" ", "-")]
    metrics_df = add_text_metrics(documents(spark, words), [MULTILINGUAL_RANKS])
    assert rows(metrics_df, "n_tokens") == [
        (len(tokenizer.encode_ordinary(f" {w}")),) for w in words
    ]


def test_handles_empty_or_null_input_and_requires_a_vocabulary(spark):
    assert rows(apply_rules(documents(spark, []))) == []
    assert rows(apply_rules(documents(spark, [None])), "kept", "reason") == [
        (False, "too_short")
    ]
    with pytest.raises(ValueError):
        add_text_metrics(documents(spark, []), [])
