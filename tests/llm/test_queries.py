"""Tests for the queries over the standard tables."""

import html
import re
import zlib
from itertools import combinations

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from tastemesh.llm import queries
from tastemesh.llm.tables import SCHEMAS, read_table
from tastemesh.llm.vocabularies import PIECE_MODEL, read_vocabulary
from tests.helpers import assert_rows_equal, rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.rule_verdicts, queries.BASE_RULES_SQL),
        (queries.mix_allotments, queries.SOURCE_TARGETS_SQL),
        (queries.whitened_components, queries.DEVIATIONS_SQL),
    ],
    ids=["rule_verdicts", "mix_allotments", "whitened_components"],
)
def test_query_matches_sql(spark, data_dir, query, statement):
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(statement)
    assert_rows_equal(
        rows(query(spark, data_dir), *expected.columns), expected.fetchall()
    )


def test_main_texts_match_article_content(spark, data_dir):
    expected = []
    for page_id, page in rows(read_table(spark, data_dir, "pages"), "page_id", "html"):
        blocks = re.split(
            "</?p>|</?h1>", page[page.index("<article>") : page.index("</article>")]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected.append((page_id, "\n".join(filter(None, lines))))
    assert_rows_equal(
        rows(queries.main_texts(spark, data_dir), "page_id", "text"), expected
    )


def test_quality_classifier_accuracy_on_held_out_documents(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir)
    for doc_id, held_out, score, predicted in rows(scored_df):
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0) and predicted == (
            score >= 0.3
        )
    labelled_df = scored_df.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    is_correct = [
        predicted == label
        for predicted, label in rows(labelled_df, "predicted", "quality")
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return dict(rows(read_table(spark, data_dir, "documents"), "doc_id", "text"))


def test_secret_findings_match_redacted_spans(spark, data_dir, texts):
    actual = rows(queries.secret_findings(spark, data_dir))
    assert len(actual) == len(texts) and any(row[2] for row in actual)
    for doc_id, n_candidates, n_secrets, secrets, redacted in actual:
        text = texts[doc_id]
        for secret in reversed(secrets):
            text = f"{text[: secret['start']]}[SECRET]{text[secret['end'] :]}"
        assert redacted == text and n_candidates >= n_secrets == len(secrets)
        assert not re.search(r'AKIA[A-Z0-9]{16}|token = "\w{20}', redacted or "")


def test_token_ids_match_sentencepiece(spark, data_dir, texts):
    encode = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL)).encode
    ids_by_doc = {doc_id: encode(text or "") for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, token_ids in sorted(ids_by_doc.items())
    ]
    assert sorted(rows(queries.token_ids(spark, data_dir))) == expected


def test_near_duplicates_match_brute_force_connected_components(spark, data_dir, texts):
    shingles, components = {}, {doc_id: {doc_id} for doc_id in texts}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {b" ".join(words[start : start + 5]) for start in starts}
    for a, b in combinations(
        sorted(filter(shingles.get, shingles), key=lambda n: len(shingles[n])), 2
    ):
        overlap = 4 * len(shingles[a]) >= 3 * len(shingles[b]) and len(
            shingles[a] & shingles[b]
        )
        if 4 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]) - overlap):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    expected = [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    ]
    result_df = queries.near_duplicates(spark, data_dir)
    assert_rows_equal(rows(result_df, "doc_id", "n_shingles", "component_id"), expected)
