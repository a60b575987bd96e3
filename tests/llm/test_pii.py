"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import fields, queries
from tastemesh.llm.pii import (
    LABELS,
    SKIP,
    find_personal_data,
    starter_tagger,
    train_tagger,
)
from tastemesh.llm.pii_patterns import find_pattern_spans
from tastemesh.llm.starter.mentions import (
    generate_labelled_texts,
    generate_uncased_texts,
)
from tastemesh.llm.tables import read_table
from tests.helpers import rows, table
from tests.llm import marked_sentences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, match):
    digits = [int(character) for character in match if character.isdigit()]
    luhn = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return {
        "email": True,
        "ip": kind == "ip" and all(int(octet) <= 255 for octet in match.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def detect_spans(spark, texts, model=None):
    span_rows = rows(
        find_personal_data(
            with_conflicting_columns(documents(spark, texts), "spans"), model
        ),
        "spans",
    )
    return [[tuple(span.values()) for span in spans] for (spans,) in span_rows]


def span_f1(spark, examples, model=None):
    texts, expected = zip(*examples)
    predicted = (
        [s for s in spans if s[0] in LABELS]
        for spans in detect_spans(spark, texts, model)
    )
    pairs = list(zip(predicted, expected))
    return sum(2 * len({*pred} & {*gold}) for pred, gold in pairs) / sum(
        len(pred) + len(gold) for pred, gold in pairs
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- (é0", "@b.c", "1.2.", "0255", "256", "+1", "4242424242"]
        )
    )
)
def test_linear_time_patterns_match_reference_patterns(parts):
    sample = "".join(parts)
    assert find_pattern_spans(sample) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, sample)
        if is_valid_match(kind, match[0])
    ]


def test_skip_edges_propagate_name_label_to_distant_mentions(spark):
    suffix = f" {text(1, 3000)}. " + "Then we asked Quell about it. " * 15
    texts = [f"We met Dr. Quell there.{suffix}", f"We met Quell there.{suffix}"]
    cued_spans, uncued_spans = detect_spans(spark, texts)
    assert [(kind, texts[0][start:end]) for kind, start, end in cued_spans] == [
        ("name", "Quell")
    ] * 16
    assert uncued_spans == []
    pairwise_weights = starter_tagger().pair.copy()
    pairwise_weights[SKIP] = 0
    assert detect_spans(
        spark, texts[:1], starter_tagger()._replace(pair=pairwise_weights)
    ) == [cued_spans[:1]]


def test_masking(spark):
    doc_text = (
        "\U0001f600 My name is Tobias Brandt, and I live at 42 Maple Street. Brandt's card is "
        "4242 4242 4242 4242, SSN: 123-45-6789. Write to t.b@example.org or +1 (555) 555-0100."
    )
    [(masked,)] = rows(
        find_personal_data(documents(spark, [doc_text]), mask=True), "masked"
    )
    assert masked == (
        "\U0001f600 My name is [NAME], and I live at [ADDRESS]. [NAME]'s card is "
        "[CARD], SSN: [ID_NUMBER]. Write to [EMAIL] or [PHONE]."
    )


def test_masks_lowercase_and_uncased_words(spark):
    cases = {
        "We met Dr. Quell. Now ask quell.": "We met Dr. [NAME]. Now ask [NAME].",
        "We met Dr. Quell. See quell's account.": "We met Dr. [NAME]. See [NAME]'s account.",
        "my name is john smith": "my name is [NAME]",
        "She lives at 12 rue de la Paix.": "She lives at [ADDRESS].",
        "We met Dr. van der Berg. Das ist der Hund.": "We met Dr. [NAME]. Das ist der Hund.",
        "We met Dr. 王伟 there. Ask 王伟 again.": "We met Dr. [NAME] there. Ask [NAME] again.",
        "اسمي محمد الخطيب": "اسمي [NAME]",
    }
    masked_df = find_personal_data(documents(spark, list(cases)), mask=True)
    assert [masked for (masked,) in rows(masked_df, "masked")] == list(cases.values())


def test_ignores_common_words_near_cues_and_standalone_name_particles(spark):
    texts = [
        "Please contact customer service about your account balance. The road ahead is long.",
        "Elle vient de la ville, und er kommt von der Arbeit.",
        "la " * 500,
    ]
    assert detect_spans(spark, texts) == [[]] * len(texts)


def test_f1_on_held_out_uncased_texts(spark):
    assert span_f1(spark, generate_uncased_texts(300, seed=8)) > 0.8


def test_f1_on_held_out_texts(spark):
    assert span_f1(spark, generate_labelled_texts(200, seed=8)) > 0.93


def test_trains_tagger_from_labelled_dataframe(spark):
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    train_df = table(
        spark, schema, [*generate_labelled_texts(200, seed=1), (None, None), ("", [])]
    )
    assert (
        span_f1(spark, generate_labelled_texts(100, seed=2), train_tagger(train_df))
        > 0.85
    )
    with pytest.raises(ValueError):
        train_tagger(train_df.limit(0))


def test_precision_and_recall_on_hand_labelled_names_without_cues(spark):
    texts, expected = zip(*marked_sentences.parse_examples())
    predicted = detect_spans(spark, texts)
    true_positives = sum(
        len({*pred} & {*gold}) for pred, gold in zip(predicted, expected)
    )
    assert predicted[:3] == list(expected[:3])
    assert true_positives >= 0.75 * sum(
        map(len, predicted)
    ) and true_positives >= 0.6 * sum(map(len, expected))


def test_training_learns_a_new_cue_and_a_new_name(spark):
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    examples = []
    for name in (f"{first}{second}lo" for first in "BDKMT" for second in "aeiou"):
        examples += [
            (f"Ask comrade {name} now.", [("name", 12, 16)]),
            (f"Ask depot {name} now.", []),
        ]
        examples += [(f"See {name} now.", []), ("See Zerlo now.", [("name", 4, 9)])]
    texts = [
        "Ask comrade Pylo now.",
        "Ask depot Pylo now.",
        "See Zerlo now.",
        "See Pylo now.",
    ]
    actual = detect_spans(spark, texts, train_tagger(table(spark, schema, examples)))
    assert actual == [[("name", 12, 16)], [], [("name", 4, 9)], []]


def test_handles_edge_case_texts_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "7" * 200_000, "a" * 200_000 + "@", "Again " * 20_000]
    assert detect_spans(spark, texts) == [[]] * len(texts)
    assert detect_spans(spark, [None]) == [[]] and detect_spans(spark, []) == []


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    chain = np.arange(7)
    skip_edges = np.array([[0, 2], [5, 7]])
    pairwise_weights = np.stack([rng.normal(0, 0.5, size=(3, 3)), 1.5 * np.eye(3)])
    potentials = fields.Potentials(rng.normal(size=(3, 8)), pairwise_weights)
    stages = [fields.Edges(0, chain, chain + 1), fields.Edges(1, *skip_edges)]
    expected = np.zeros((3, 8))
    for states in map(np.array, product(range(3), repeat=8)):
        score = sum(
            pairwise_weights[kind, states[left], states[right]].sum()
            for kind, left, right in stages
        )
        expected[states, range(8)] += np.exp(
            score + potentials.unary[states, range(8)].sum()
        )
    actual = fields.compute_marginals(
        fields.RandomField([(np.arange(8), 8)], stages, sweeps=4), potentials
    )
    assert actual == pytest.approx(expected / expected.sum(axis=0), abs=0.01)


def test_query_counts_and_digests_match_reference_patterns(spark, data_dir):
    expected = {}
    for doc_id, doc_text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        matches = (
            (k, m)
            for k, p in REFERENCE_PATTERNS.items()
            for m in re.finditer(p, doc_text or "")
        )
        serialized_spans = ",".join(
            f"{k}:{m.start()}:{m.end()}" for k, m in matches if is_valid_match(k, m[0])
        )
        expected[doc_id] = serialized_spans
    actual = rows(queries.personal_data(spark, data_dir))
    assert len(actual) == len(expected) and any(expected.values())
    for doc_id, *counts, digest, spans in actual:
        assert counts == [expected[doc_id].count(kind) for kind in REFERENCE_PATTERNS]
        assert digest == hashlib.sha256(expected[doc_id].encode()).hexdigest()
        assert spans.startswith(expected[doc_id])
