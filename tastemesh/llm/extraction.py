"""Extract the main text of web pages with a graphical model on their DOM trees.

Each node is labelled as article content, a frame around the article, or boilerplate. Unary
potentials come from its tag, attributes, text and position. Pairwise potentials propagate evidence
between parents and children, so a fluent paragraph in a comment section is dropped and a one-word
line in the article is kept. One upward and one downward sum-product pass give exact marginals.
"""

import functools
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemesh.llm import fields
from tastemesh.llm.batches import (
    rebatch_by_bytes,
    first_match,
    map_rows,
    run_start_mask,
    to_python_strings,
)
from tastemesh.llm.dom import HINT_CODES, KIND_CODES, DomTrees, parse_pages
from tastemesh.llm.fields import Edges, Feature, RandomField, Potentials, crossed
from tastemesh.llm.learning import deterministic_sample
from tastemesh.llm.starter.pages import generate_labelled_pages
from tastemesh.llm.text import text_of

BOILERPLATE, FRAME, ARTICLE = range(3)

_PARSE_BATCH_BYTES = 2 * 2**20
_NOTICE_PATTERN = (
    r"(?i)©|\b(cookies|all rights reserved|advertisement|sponsored|subscribe|newsletter|sign up"
    r"|log in|share this|read more|related|comments|reply|posted by|wrote|says:)"
)
_SENTENCE_END_PATTERN = r"""[.!?…。]["')”]?$"""


def extract_main_text(
    pages: DataFrame, model: Potentials | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, one line per block, without a shuffle.

    Null pages, empty pages and pages without an article produce an empty string. Unclosed and
    unmatched tags are tolerated, ``<br>`` counts as a space, and hidden elements add no text.
    Duplicate rows are preserved, empty input gives an empty result, and existing columns with the
    same names as the output columns are replaced.

    Args:
        pages: A DataFrame with an ``html`` column.
        model: The result of `train_extractor`. Defaults to `starter_extractor`.
        threshold: Minimum marginal probability for a text node to count as article content.

    Returns:
        The pages with ``text`` and ``confidence``, the mean marginal of the predicted states.
    """
    model = model or starter_extractor()

    def kernel(batches: Iterator[pa.Array]):
        for html in rebatch_by_bytes(batches, _PARSE_BATCH_BYTES):
            trees = parse_pages(to_python_strings(html))
            field = build_page_field(trees)
            # Ignore page-level hiding, which often lasts only until the page's scripts have run.
            is_hidden = (trees.hint == HINT_CODES["hidden"]) & (
                trees.kind != KIND_CODES["page"]
            )
            is_visible = _ancestor_sums(is_hidden, field.stages) == 0
            text_nodes = np.flatnonzero((trees.kind == KIND_CODES["text"]) & is_visible)
            article_probs = fields.compute_marginals(field, model)[ARTICLE, text_nodes]
            blocks = [[] for _ in trees.titles]
            for node in text_nodes[article_probs >= threshold]:
                blocks[trees.page[node]].append(trees.texts[node])
            error_probs = np.where(
                article_probs >= threshold, 1 - article_probs, article_probs
            )
            counts = np.maximum(
                np.bincount(trees.page[text_nodes], minlength=len(blocks)), 1
            )
            mean_error = (
                np.bincount(trees.page[text_nodes], error_probs, len(blocks)) / counts
            )
            yield {
                "text": list(map("\n".join, blocks)),
                "confidence": (1 - mean_error).round(4),
            }

    return map_rows(pages, text_of("html"), kernel, "text string, confidence double")


def train_extractor(labelled: DataFrame, max_pages: int = 1000) -> Potentials:
    """Train the extractor's potentials on pages labelled with their main text.

    Args:
        labelled: ``html`` and its main ``text``, one line per block. Rows with a null are ignored,
            and an error is raised if no rows remain.
        max_pages: Maximum number of training pages, sampled by content hash.
    """
    sample = deterministic_sample(labelled.select("html", "text").dropna(), max_pages)
    return _fit(sample.select(text_of("html"), text_of()).collect())


@functools.cache
def starter_extractor() -> Potentials:
    """Return potentials trained on the starter set, for use when no labelled pages exist."""
    return _fit(generate_labelled_pages())


def build_page_field(trees: DomTrees) -> RandomField:
    """Build a random field over the DOM trees, with one stage per tree level."""
    children = np.flatnonzero(trees.depth)
    levels = fields.group_edges_by_stage(
        0, trees.parent[children], children, trees.depth[children]
    )
    return RandomField(_extract_features(trees, levels), levels)


def _fit(examples: Sequence[tuple[str, str]]) -> Potentials:
    if not examples:
        raise ValueError("The extractor needs at least one labelled page.")
    trees = parse_pages(html for html, _ in examples)
    field = build_page_field(trees)
    matched = np.zeros(len(trees.page), int)
    text_nodes = np.flatnonzero(trees.kind == KIND_CODES["text"])
    by_page = np.split(
        text_nodes, np.searchsorted(trees.page[text_nodes], np.arange(1, len(examples)))
    )
    for nodes, (_, text) in zip(by_page, examples):
        matcher = SequenceMatcher(
            None, [trees.texts[i] for i in nodes], text.split("\n"), False
        )
        for start, _, length in matcher.get_matching_blocks():
            matched[nodes[start : start + length]] = 1

    # The article's root is the deepest element containing all its text. Its ancestors are FRAME.
    n_matched = _subtree_sums(matched, field.stages)
    contains_all = (n_matched == np.bincount(trees.page, matched)[trees.page]) & (
        n_matched > matched
    )
    labels = np.where(n_matched > 0, ARTICLE, BOILERPLATE)
    labels[trees.parent[contains_all & (trees.depth > 0)]] = FRAME
    return fields.fit(field, labels, steps=100, decay=0.5, states=ARTICLE + 1)


def _extract_features(trees: DomTrees, levels: list[Edges]) -> list[Feature]:
    lengths = np.array([len(text) for text in trees.texts])
    chars = _subtree_sums(lengths, levels)
    link_chars = _subtree_sums(trees.linked, levels)
    n_texts = _subtree_sums(lengths > 0, levels)
    prose_chars = lengths - trees.linked
    prose_share = (chars - link_chars) / np.maximum(
        np.bincount(trees.page, prose_chars), 1
    )[trees.page]
    matches = first_match(
        pa.array(trees.texts, pa.string()), [_NOTICE_PATTERN, _SENTENCE_END_PATTERN]
    )
    notice_share, sentence_share = (
        _subtree_sums(matches == code, levels) / np.maximum(n_texts, 1)
        for code in (1, 2)
    )
    sibling_keys = trees.parent * (trees.style.max() + 1) + trees.style
    _, group_ids, group_sizes = np.unique(
        sibling_keys, return_inverse=True, return_counts=True
    )
    group_share = np.bincount(group_ids, chars)[group_ids] / np.maximum(
        chars[trees.parent], 1
    )

    is_penalized = np.isin(
        trees.hint,
        [HINT_CODES["mixed"], HINT_CODES["boilerplate"], HINT_CODES["hidden"]],
    )
    # Don't penalize wrappers like "with-sidebar" that contain the headline and much of the text.
    is_penalized &= (
        _subtree_sums(trees.kind == KIND_CODES["headline"], levels) == 0
    ) | (prose_share < 0.25)
    weights = np.where(
        _ancestor_sums(is_penalized | (trees.kind == KIND_CODES["aside"]), levels),
        0.01,
        1,
    )
    headline_pos = _relative_position_feature(
        trees, levels, weights * _headline_scores(trees, prose_chars)
    )
    # The article body is the element with the most non-link text in itself or its children.
    container = np.where(
        n_texts[trees.parent] > 1, trees.parent, trees.parent[trees.parent]
    )
    body_pos = _relative_position_feature(
        trees, levels, np.bincount(container, weights * prose_chars, len(lengths))
    )

    kind = (trees.kind, len(KIND_CODES))
    hint = (trees.hint, len(HINT_CODES))
    size_bin = _bin_feature(np.where(lengths > 0, 0, n_texts + 1), [1, 2, 3, 5, 9])
    return [
        kind,
        hint,
        crossed(kind, hint),
        crossed(kind, (trees.kind[trees.parent], len(KIND_CODES))),
        crossed(kind, _bin_feature(group_sizes[group_ids], [2, 3, 5])),
        crossed(kind, _bin_feature(group_share, [0.1, 0.3, 0.6, 0.99])),
        crossed(kind, body_pos),
        crossed(kind, headline_pos),
        crossed(kind, size_bin),
        crossed(hint, headline_pos),
        crossed(hint, body_pos, size_bin),
        crossed(kind, body_pos, _bin_feature(group_share, [0.3])),
        crossed(body_pos, headline_pos),
        crossed(body_pos, headline_pos, _bin_feature(prose_share, [0.15, 0.4])),
        crossed(size_bin, (weights < 1, 2)),
        crossed(size_bin, body_pos),
        crossed(
            size_bin,
            _bin_feature(link_chars / np.maximum(chars, 1), [0.01, 0.3, 0.6, 0.9]),
        ),
        crossed(
            size_bin,
            _bin_feature(chars / np.maximum(n_texts, 1), [12, 30, 80, 200, 600]),
        ),
        crossed(size_bin, _bin_feature(prose_share, [0.05, 0.2, 0.5, 0.8, 0.999])),
        crossed(size_bin, _bin_feature(notice_share, [0.01, 0.3])),
        crossed(size_bin, _bin_feature(sentence_share, [0.01, 0.55, 0.99])),
    ]


def _headline_scores(trees: DomTrees, prose_chars: np.ndarray) -> np.ndarray:
    """Score each heading as a headline candidate by its level, title overlap and length."""
    scores = np.zeros(len(prose_chars))
    parent_kind = trees.kind[trees.parent]
    is_heading = np.isin(parent_kind, [KIND_CODES["headline"], KIND_CODES["heading"]])
    for node in np.flatnonzero(is_heading & (prose_chars > 0)):
        text = trees.texts[node]
        title = trees.titles[trees.page[node]]
        title_overlap = len(text) / len(title) if text in title else 0
        level_score = 2 if parent_kind[node] == KIND_CODES["headline"] else 1
        scores[trees.parent[node]] = (
            level_score + 3 * title_overlap + min(len(text), 30) / 60
        )
    return scores


def _relative_position_feature(
    trees: DomTrees, levels: list[Edges], scores: np.ndarray
) -> Feature:
    """Encode each node's position relative to the node with its page's highest positive score."""
    nodes = np.arange(len(scores))
    order = np.lexsort((-scores, trees.page))
    best = order[run_start_mask(trees.page[order])][trees.page]
    is_ancestor = _subtree_sums(nodes == best, levels) > 0
    is_after = nodes > best
    is_sibling = trees.parent == trees.parent[best]
    cases = [
        scores[best] <= 0,
        nodes == best,
        nodes == trees.parent[best],
        is_ancestor,
        trees.parent == best,
        _ancestor_sums(nodes == best, levels) > 0,
        is_sibling & (trees.style == trees.style[best]),
        is_sibling & is_after,
        is_sibling,
        is_ancestor[trees.parent] & is_after,
        is_ancestor[trees.parent],
        is_after,
    ]
    return np.select(cases, range(len(cases)), len(cases)), len(cases) + 1


def _bin_feature(values: np.ndarray, bounds: Sequence[float]) -> Feature:
    return np.digitize(values, bounds), len(bounds) + 1


def _subtree_sums(values: np.ndarray, levels: list[Edges]) -> np.ndarray:
    """Sum the values of each node and its descendants."""
    sums = values.astype(np.int64)
    for _, parents, children in reversed(levels):
        np.add.at(sums, parents, sums[children])
    return sums


def _ancestor_sums(values: np.ndarray, levels: list[Edges]) -> np.ndarray:
    """Sum the values of each node and its ancestors."""
    sums = values.astype(np.int64)
    for _, parents, children in levels:
        sums[children] += sums[parents]
    return sums
