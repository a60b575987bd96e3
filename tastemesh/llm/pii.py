"""Detect and mask PII with regular expressions and a skip-chain conditional random field (CRF).

Names, addresses, document numbers and birth dates are identified from context, which often appears
only once: "Dr. Quell" is later just "Quell". In addition to the linear chain of adjacent words, the
CRF therefore has skip edges between mentions of the same word at any distance, and loopy belief
propagation runs over both edge types. See Sutton and McCallum, *Collective Segmentation and
Labeling of Distant Entities in Information Extraction*, 2004.

Every word is a variable, regardless of case or script. Words are split on whitespace, so a name in
text written without spaces is not a separate token. Besides word shapes and predefined cue words,
the CRF has weights for frequent words and suffixes in the training data, so it learns new names,
new cues and ordinary words that only look like names.
"""

import functools
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastemesh.llm import fields
from tastemesh.llm.batches import (
    Words,
    rebatch_by_bytes,
    first_match,
    map_rows,
    run_start_mask,
)
from tastemesh.llm.fields import Edges, Feature, RandomField, crossed
from tastemesh.llm.learning import deterministic_sample
from tastemesh.llm.pii_patterns import (
    CASELESS_CUE_WORDS,
    CUE_WORDS,
    Span,
    find_pattern_spans,
)
from tastemesh.llm.starter.mentions import (
    generate_labelled_texts,
    generate_uncased_texts,
)
from tastemesh.llm.starter.reports import generate_report_texts
from tastemesh.llm.text import WORD, text_of

LABELS = ["none", "name", "address", "id_number", "birth_date"]
# Edge types: adjacent words, adjacent words separated by punctuation, and repeated mentions.
# A "plain" word has no initial capital and no digits; its chain edges have separate types.
CHAIN, PAUSE, SKIP, FROM_PLAIN, TO_PLAIN, BOTH_PLAIN, PLAIN_PAUSE = _EDGE_KINDS = range(
    7
)

MIN_TEXTS = 5

_SWEEPS = 4
_SUFFIX_LETTERS = 3
_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’„¿¡…،؟।。，、"
_CAPITAL_OR_DIGIT_PATTERN = r"^\p{Lu}|[0-9]"
_PLAIN_SHAPES = {"lower": r"^\p{Ll}[\pL\pM'’-]*$", "caseless": r"^\p{Lo}"}
_SHAPES = {
    "capitalized": r"^\p{Lu}\p{Ll}+$",
    "initial": r"^\p{Lu}$",
    "capitals": r"^\p{Lu}+$",
    "compound": r"^\p{Lu}[\p{L}'’-]+$",
    "dashed number": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "date": r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})$",
    "year": r"^(19|20)[0-9]{2}$",
    "small number": r"^[0-9]{1,4}$",
    "number": r"^[0-9]{5,12}$",
    "long number": r"^[0-9]+$",
    "code": r"^[A-Z]{1,3}[0-9]{6,}$",
    "handle": "@",
}
# Codes 0 and 1 are reserved for plain and non-plain words, respectively, that match no shape.
_SHAPE_CODES = {name: code for code, name in enumerate(_SHAPES | _PLAIN_SHAPES, 2)}
_CUE_CODES = {kind: code for code, kind in enumerate(CUE_WORDS, 1)}
_ENDING_PATTERNS = [r"[\pL\pM\pN]$", "[.!?؟।。]$", "[,،，、]$", ":$"]
_UNMARKED, _STOP = 1, 2
_PLAIN, _ALONE, _OPENS, _CONTINUES = _ROLES = range(4)
_STOPWORD_CUES = [_CUE_CODES["particle"], _CUE_CODES["function"]]
# Indexed by cue code: no cue, each cue type, then padding for positions outside the sentence.
_IS_INFORMATIVE_CUE = np.r_[
    False,
    ~np.isin(list(_CUE_CODES.values()), [_CUE_CODES["link"], *_STOPWORD_CUES]),
    False,
]
_WORD = re.compile(WORD)
# Separator allowed within a span: spaces, optionally after a comma or the period of an initial.
_SPAN_SEPARATOR = re.compile(r"(,|(?<=\b\w)\.)? +")
_POSSESSIVE = "['’]s$"

_Examples = Sequence[tuple[str, Sequence[Span]]]


class Tagger(NamedTuple):
    """Trained CRF potentials and their lowercase word and suffix vocabularies."""

    unary: np.ndarray
    pair: np.ndarray
    words: pa.Array
    suffixes: pa.Array


def find_personal_data(
    documents: DataFrame,
    model: Tagger | None = None,
    threshold: float = 0.6,
    mask: bool = False,
) -> DataFrame:
    """Detect PII in each full ``text`` and add a ``spans`` column. Does not shuffle.

    Each span has a ``kind``, ``start`` and ``end``. Spans are ordered by kind (email, ip, card,
    phone, name, address, id_number, birth_date), then by start. The first four kinds are matched
    by regex and may overlap each other. The rest never overlap any span. Null or empty text
    yields no spans.

    Duplicate rows are preserved, empty input returns an empty result, and existing columns with
    the same name as an output column are overwritten.

    Args:
        documents: DataFrame with a ``text`` column.
        model: Tagger returned by `train_tagger`. Defaults to `starter_tagger`.
        threshold: Minimum marginal probability for assigning a word its most likely PII label.
        mask: Whether to add a ``masked`` column with each span replaced by a placeholder such as
            ``[NAME]``. Overlapping spans use the first span's placeholder.
    """
    model = model or starter_tagger()

    def tag_batches(batches: Iterator[pa.Array]):
        for texts in rebatch_by_bytes(batches):
            spans = _detect_spans(texts, model, threshold)
            masked = list(map(_mask_spans, texts.to_pylist(), spans)) if mask else None
            yield {"spans": spans, "masked": masked}

    schema = _SPANS_SCHEMA + (", masked string" if mask else "")
    return map_rows(documents, text_of(), tag_batches, schema)


def train_tagger(
    labelled_df: DataFrame, max_texts: int = 2000, min_texts: int = MIN_TEXTS
) -> Tagger:
    """Train a CRF tagger on texts annotated with PII spans.

    Args:
        labelled_df: ``text`` and ``spans`` in the `find_personal_data` format. Rows with nulls and
            spans whose kind is not in `LABELS` are ignored. Raises ValueError if no rows remain.
        max_texts: Maximum number of training texts, sampled by content hash.
        min_texts: Minimum document frequency in the sample for a word or suffix to get weights.
            The tagger stores this vocabulary, so it is as sensitive as any names it contains.
    """
    sample_df = deterministic_sample(
        labelled_df.select("text", "spans").dropna(), max_texts
    )
    examples = sample_df.select(text_of(), "spans").collect()
    if not examples:
        raise ValueError("The tagger needs at least one marked text.")
    return _fit(examples, _find_frequent_terms(examples, min_texts))


@functools.cache
def starter_tagger() -> Tagger:
    """Return a default tagger trained on the starter dataset, for use without labelled data."""
    reports = generate_report_texts()
    # Build the vocabulary from reports only: the other texts' made-up words would add noise.
    return _fit(
        generate_labelled_texts() + generate_uncased_texts() + reports,
        _find_frequent_terms(reports, MIN_TEXTS),
    )


class _Lexicon(NamedTuple):
    """Context-independent features of each distinct word.

    ``form`` indexes the lowercase ``spellings`` and is equal for words with the same normalized form.
    """

    is_plain: np.ndarray
    has_capital: np.ndarray
    is_common: np.ndarray
    ends_sentence: np.ndarray
    form: np.ndarray
    spellings: pa.Array
    cue: Feature
    shape: Feature
    ending: Feature

    @classmethod
    def of(cls, words: pa.Array) -> "_Lexicon":
        stripped = pc.utf8_trim(words, _PUNCTUATION)
        is_plain = first_match(stripped, [_CAPITAL_OR_DIGIT_PATTERN]) == 0
        stems = pc.replace_substring_regex(stripped, _POSSESSIVE, "")
        lowercased = pc.utf8_lower(stems)
        shape = np.zeros(len(words), np.int16)
        plain_shape = first_match(stems.filter(is_plain), list(_PLAIN_SHAPES.values()))
        shape[is_plain] = np.array([0, *map(_SHAPE_CODES.get, _PLAIN_SHAPES)])[
            plain_shape
        ]
        shape[~is_plain] = 1 + first_match(
            stems.filter(~is_plain), list(_SHAPES.values())
        )
        cue_groups = [*CUE_WORDS.items(), *CASELESS_CUE_WORDS.items()]
        cue_by_word = {
            word: _CUE_CODES[kind]
            for kind, cue_words in cue_groups
            for word in cue_words.split()
        }
        cue_index = pc.index_in(
            pc.utf8_lower(stripped), pa.array(list(cue_by_word))
        ).fill_null(len(cue_by_word))
        cue = np.array([*cue_by_word.values(), 0], np.int16)[cue_index]
        ending = first_match(words, _ENDING_PATTERNS)
        # A capitalized stopword may be a name, as in "Mr. He".
        cue[~is_plain & np.isin(cue, _STOPWORD_CUES)] = 0
        # A very short, uncapitalized given name such as "li" is usually an ordinary word.
        is_short = pc.utf8_length(stripped).to_numpy() < np.where(
            shape == _SHAPE_CODES["caseless"], 2, 3
        )
        cue[is_plain & is_short & (cue == _CUE_CODES["given_name"])] = 0
        is_abbreviation = np.isin(cue, [_CUE_CODES["title"], _CUE_CODES["number"]])
        is_common = (
            is_short
            | np.isin(shape, [_SHAPE_CODES["year"], _SHAPE_CODES["small number"]])
            | ~np.isin(cue, [0, _CUE_CODES["given_name"]])
        )
        forms = lowercased.dictionary_encode()
        return cls(
            is_plain,
            np.asarray(pc.not_equal(stems, lowercased)),
            is_common,
            (ending == _STOP) & ~is_abbreviation,
            forms.indices.to_numpy(),
            forms.dictionary,
            (cue, len(CUE_WORDS) + 1),
            (shape, len(_SHAPE_CODES) + 2),
            (ending, len(_ENDING_PATTERNS) + 1),
        )

    def terms(self) -> tuple[pa.Array, pa.Array]:
        """Return the normalized word forms and their suffixes."""
        return self.spellings, pc.utf8_slice_codeunits(self.spellings, -_SUFFIX_LETTERS)

    def looked_up(self, word_vocab: pa.Array, suffix_vocab: pa.Array) -> list[Feature]:
        """Return each distinct word's 1-based index in each vocabulary, or 0 if absent."""
        return [
            (
                1 + pc.index_in(terms, vocab).fill_null(-1).to_numpy()[self.form],
                1 + len(vocab),
            )
            for terms, vocab in zip(self.terms(), (word_vocab, suffix_vocab))
        ]


def _build_field(
    chunk: Words, lexicon: _Lexicon, word_feature: Feature, suffix_feature: Feature
) -> RandomField:
    """Build a CRF with one node per entry in ``chunk.index``."""
    word_ids, text_ids = chunk.index, chunk.owners()
    ends_sentence = lexicon.ends_sentence[word_ids]
    shapes = lexicon.shape[0][word_ids]
    is_middle_initial = (shapes[1:] == _SHAPE_CODES["initial"]) & (
        shapes[:-1] == _SHAPE_CODES["capitalized"]
    )
    ends_sentence[1:] &= ends_sentence[:-1] | ~is_middle_initial
    sentence_ids = np.cumsum(ends_sentence) - ends_sentence + text_ids
    is_plain = lexicon.is_plain[word_ids]
    case = _case_feature(word_ids, sentence_ids, text_ids, lexicon)
    # Pad so that positions beyond either end of the chunk belong to no sentence.
    padded = np.r_[sentence_ids, np.full(3, -1)]
    outside_sentence = {
        offset: np.roll(padded, -offset)[: len(word_ids)] != sentence_ids
        for offset in range(-3, 3)
    }

    def get_window(feature: Feature, offsets: Sequence[int]) -> dict[int, Feature]:
        values, size = feature
        node_values = values.take(word_ids).astype(np.min_scalar_type(size))
        return {
            o: (np.where(outside_sentence[o], size, np.roll(node_values, -o)), size + 1)
            for o in offsets
        }

    def cross_with_case(*features: Feature) -> Feature:
        return _downcast_feature(*crossed(case, *features))

    cue = get_window(lexicon.cue, range(-3, 3))
    word = get_window(word_feature, range(-2, 3))
    shape = get_window(lexicon.shape, range(-1, 2))
    ending = get_window(lexicon.ending, range(-2, 1))
    cue_contexts, _ = crossed(
        *((values * _IS_INFORMATIVE_CUE[values], size) for values, size in cue.values())
    )
    joins_next = (
        (ending[0][0] == _UNMARKED)
        & ~outside_sentence[1]
        & (word_ids != np.roll(word_ids, -1))
    )
    role = _role_feature(shapes, is_plain, joins_next)
    features = [
        *(cross_with_case(shape[0], nearby_cue) for nearby_cue in cue.values()),
        cross_with_case(cue[-2], cue[-1]),
        cross_with_case(ending[-2], shape[-1], ending[-1]),
        cross_with_case(cue[-1], ending[-1]),
        cross_with_case(cue[-2], shape[-1], ending[-1]),
        cross_with_case(cue[0], ending[0], shape[1]),
        cross_with_case(ending[0], cue[1], shape[1]),
        cross_with_case(shape[0], shape[-1], ending[-1]),
        cross_with_case(shape[0], ending[0], shape[1]),
        cross_with_case(cue[-3], shape[-1], ending[-1]),
        cross_with_case(cue[-1], cue[0], shape[-1]),
        cross_with_case((cue_contexts > 0, 2)),
        cross_with_case((cue_contexts > 0, 2), cue[0]),
        *_lexical_features(role, word, get_window(suffix_feature, [0])[0]),
    ]

    form_ids = text_ids * len(lexicon.form) + lexicon.form[word_ids]
    skip_edges, is_new = _build_skip_edges(
        form_ids, cue_contexts, lexicon.is_common[word_ids], is_plain
    )
    # Prune chain edges at repeats of a name, or the ordinary words nearby would outweigh its one cue.
    is_linkable = ~is_plain | (cue[0][0] == _CUE_CODES["particle"])
    is_linked = (is_new[1:] & is_new[:-1]) | (
        (is_new[1:] | is_new[:-1]) & is_linkable[1:] & is_linkable[:-1]
    )
    left_nodes = np.flatnonzero(is_linked & (np.diff(sentence_ids) == 0))
    chain_edges = _build_chain_edges(
        left_nodes, ending[0][0][left_nodes] == _UNMARKED, is_plain
    )
    return RandomField(features, [*chain_edges, skip_edges], _SWEEPS, is_new)


def _downcast_feature(values: np.ndarray, size: int) -> Feature:
    """Cast a feature to the smallest dtype that fits. Features otherwise dominate memory on long texts."""
    return values.astype(np.min_scalar_type(size)), size


def _role_feature(
    shapes: np.ndarray, is_plain: np.ndarray, joins_next: np.ndarray
) -> Feature:
    """Classify each word as plain, standalone, or starting or continuing a capitalized sequence."""
    is_proper = np.isin(shapes, [_SHAPE_CODES["capitalized"], _SHAPE_CODES["compound"]])
    starts_pair = is_proper & np.roll(is_proper, -1) & joins_next
    roles = np.select(
        [is_plain, np.roll(starts_pair, 1), starts_pair],
        [_PLAIN, _CONTINUES, _OPENS],
        _ALONE,
    )
    return _downcast_feature(roles, len(_ROLES))


def _lexical_features(
    role: Feature, word: dict[int, Feature], suffix: Feature
) -> Iterator[Feature]:
    """Yield vocabulary features. Both words of a capitalized pair share their left and right context."""
    roles, size = role[0], word[0][1]
    left_context = np.where(roles == _CONTINUES, word[-2][0], word[-1][0]), size
    right_context = np.where(roles == _OPENS, word[2][0], word[1][0]), size
    far_left_context = word[-2][0] * (roles == _OPENS), size
    paired_suffix = suffix[0] * (roles >= _OPENS), suffix[1]
    coarse_role = np.minimum(roles, _OPENS), _OPENS + 1
    yield word[0]
    yield _downcast_feature(
        *crossed(role, *((word[offset][0] > 0, 2) for offset in (-1, 0, 1)))
    )
    # Zero these out for plain words, where they add more noise than signal.
    for values, cardinality in (
        left_context,
        right_context,
        far_left_context,
        paired_suffix,
    ):
        yield _downcast_feature(
            *crossed(coarse_role, (values * (roles != _PLAIN), cardinality))
        )


def _case_feature(
    word_ids: np.ndarray, sentence_ids: np.ndarray, text: np.ndarray, lexicon: _Lexicon
) -> Feature:
    """Categorize each word by how informative its lack of capitalization is.

    The first matching category applies: the word is not plain, its script is caseless, its sentence
    contains a capital, most sentences in its text do, or its text is written in lowercase.
    """
    in_cased_sentence = np.isin(
        sentence_ids, sentence_ids[lexicon.has_capital[word_ids]]
    )
    votes = np.bincount(
        text, run_start_mask(sentence_ids) * np.where(in_cased_sentence, 1, -1)
    )
    is_caseless = lexicon.shape[0][word_ids] == _SHAPE_CODES["caseless"]
    conditions = [
        ~lexicon.is_plain[word_ids],
        is_caseless,
        in_cased_sentence,
        votes[text] > 0,
    ]
    return (
        np.select(conditions, range(len(conditions)), len(conditions)),
        len(conditions) + 1,
    )


def _build_chain_edges(
    left_nodes: np.ndarray, is_unpunctuated: np.ndarray, is_plain: np.ndarray
) -> list[Edges]:
    """Build edges from each of ``left_nodes`` to the next word, grouped by edge type."""
    kind_lookup = np.array(
        [[PAUSE, *[PLAIN_PAUSE] * 3], [CHAIN, FROM_PLAIN, TO_PLAIN, BOTH_PLAIN]]
    )
    kinds = kind_lookup[
        is_unpunctuated.astype(int), is_plain[left_nodes] + 2 * is_plain[left_nodes + 1]
    ]
    nodes_by_kind = {kind: left_nodes[kinds == kind] for kind in np.unique(kind_lookup)}
    return [Edges(kind, nodes, nodes + 1) for kind, nodes in nodes_by_kind.items()]


def _build_skip_edges(
    form_ids: np.ndarray,
    cue_contexts: np.ndarray,
    is_common: np.ndarray,
    is_plain: np.ndarray,
) -> tuple[Edges, np.ndarray]:
    """Return skip edges linking each form's mentions to a hub, and a mask of those with new evidence.

    A repeat with the same cue context adds no evidence and only inherits from the other mentions.
    The same holds for a plain repeat that has no cues, or whose form also appears capitalized near
    cues. Common words repeat by chance, so they are linked only to repeats with the same cue
    context, and plain ones such as the "der" in "van der Berg" get no skip edges.
    """
    is_uninformative = is_plain & (
        (cue_contexts == 0)
        | np.isin(form_ids, form_ids[~is_plain & (cue_contexts > 0)])
    )
    context_keys = np.where(
        is_uninformative, np.iinfo(cue_contexts.dtype).max, 2 * cue_contexts + is_plain
    )
    order = np.lexsort((context_keys, form_ids))
    is_new = np.zeros(len(form_ids), bool)
    form_changed = run_start_mask(form_ids[order])
    context_changed = run_start_mask(context_keys[order])
    is_hub = form_changed | ((context_changed | is_plain[order]) & is_common[order])
    is_new[order] = is_hub | (context_changed & ~is_uninformative[order])
    hubs = order[is_hub][np.cumsum(is_hub) - 1]
    return Edges(SKIP, hubs[~is_hub], order[~is_hub]), is_new


def _detect_spans(texts: pa.Array, model: Tagger, threshold: float) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(first_match(texts, ["[0-9@]"])):
        spans_by_row[row] = find_pattern_spans(texts[row].as_py())
    words, row_offset = Words.of(texts), 0
    lexicon = _Lexicon.of(words.distinct)
    vocab_features = lexicon.looked_up(model.words, model.suffixes)
    potentials = fields.Potentials(model.unary, model.pair)
    for chunk in words.runs():
        marginals = fields.compute_marginals(
            _build_field(chunk, lexicon, *vocab_features), potentials
        )
        positions = np.flatnonzero(marginals[1:].max(axis=0) >= threshold)
        labels = 1 + marginals[1:, positions].argmax(axis=0)
        text_ids = np.searchsorted(chunk.offsets, positions, side="right") - 1
        tagged_words = zip(
            text_ids + row_offset, positions - chunk.offsets[text_ids], labels
        )
        for row, tags in groupby(tagged_words, key=lambda tag: tag[0]):
            spans_by_row[row] += _merge_adjacent_spans(
                texts[row].as_py(), [tag[1:] for tag in tags], spans_by_row[row]
            )
        row_offset += len(chunk.offsets) - 1
    return spans_by_row


def _merge_adjacent_spans(
    text: str, tags: Sequence[tuple[int, int]], existing_spans: Sequence[Span]
) -> list[Span]:
    """Merge adjacent words with the same label into spans, skipping any that overlap ``existing_spans``."""
    label_by_position = dict(tags)
    is_covered = np.zeros(len(text), bool)
    word_spans = {
        i: word.span()
        for i, word in enumerate(_WORD.finditer(text))
        if i in label_by_position
    }
    for _, start, end in existing_spans:
        is_covered[start:end] = True
    spans, prev_tag = [], None
    for position, label in tags:
        start, end = word_spans[position]
        start = end - len(text[start:end].lstrip(_PUNCTUATION))
        end = start + len(re.sub(_POSSESSIVE, "", text[start:end].rstrip(_PUNCTUATION)))
        if start == end or is_covered[start:end].any():
            continue
        if prev_tag == (position - 1, label) and _SPAN_SEPARATOR.fullmatch(
            text, spans[-1][2], start
        ):
            start = spans.pop()[1]
        spans.append((label, start, end))
        prev_tag = (position, label)
    return [(LABELS[label], start, end) for label, start, end in sorted(spans)]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_frequent_terms(examples: _Examples, min_texts: int) -> list[pa.Array]:
    """Return sorted vocabularies of the words and suffixes found in at least ``min_texts`` texts."""
    words = Words.of(pa.array([text for text, _ in examples], pa.string()))
    lexicon = _Lexicon.of(words.distinct)

    def filter_by_doc_freq(terms: pa.Array) -> pa.Array:
        occurrences = pa.table(
            {"term": terms.take(lexicon.form[words.index]), "text": words.owners()}
        )
        doc_freqs = (
            occurrences.group_by("term")
            .aggregate([("text", "count_distinct")])
            .sort_by("term")
        )
        return doc_freqs.filter(pc.field("text_count_distinct") >= min_texts)[
            "term"
        ].combine_chunks()

    return list(map(filter_by_doc_freq, lexicon.terms()))


def _fit(examples: _Examples, vocabs: Sequence[pa.Array]) -> Tagger:
    labels = []
    for text, spans in examples:
        char_labels = np.zeros(len(text), np.int8)
        for kind, start, end in (span for span in spans if span and None not in span):
            char_labels[start:end] = LABELS.index(kind) if kind in LABELS else 0
        char_labels = char_labels.tobytes()
        labels += [
            max(char_labels[word.start() : word.end()]) for word in _WORD.finditer(text)
        ]
    words = Words.of(pa.array([text for text, _ in examples], pa.string()))
    lexicon = _Lexicon.of(words.distinct)
    crf = _build_field(words, lexicon, *lexicon.looked_up(*vocabs))
    # Upcast the features once to avoid repeating the cast at every training step.
    crf = crf._replace(features=list(map(crossed, crf.features)))
    # Keep skip edges label-neutral, since any bias would accumulate over a word's mentions.
    crf_options = {
        "states": len(LABELS),
        "kinds": len(_EDGE_KINDS),
        "impartial": [SKIP],
    }
    return Tagger(
        *fields.fit(crf, np.array(labels), steps=80, decay=0.05, **crf_options), *vocabs
    )
