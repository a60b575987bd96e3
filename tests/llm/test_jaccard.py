import re
from itertools import combinations
from random import Random

import pytest

from tastemesh.llm.components import find_connected_components
from tastemesh.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    link_documents,
    build_comparison_groups,
    group_candidates,
)
from tastemesh.llm.shingle_sets import find_candidate_sets
from tastemesh.runtime.scratch import materialize
from tests.helpers import assert_rows_equal, rows, table, session_with_limits
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns


def brute_force_pairs(ids, texts, percent):
    """Compute the expected `link_documents` output by comparing every pair of rows."""
    shingle_sets = []
    for doc_text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (doc_text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    roots, link_counts = {doc_id: doc_id for doc_id in ids}, [0] * len(ids)
    for a, b in combinations(range(len(ids)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        is_similar = overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )
        if is_similar and None not in (ids[a], ids[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_root, max_root = sorted([roots[ids[a]], roots[ids[b]]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [(i, len(s), roots[i], n) for i, s, n in zip(ids, shingle_sets, link_counts)]


def apply_random_edits(rng, original, n_edits):
    words = original.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", f"new{rng.random()}"])
    return " ".join(words)


def make_overlapping_corpus():
    rng = Random(0)
    passage = text("passage", 60)
    chain_words = text("chain", 400).split()
    unique_words = [f"n{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        *[text("hot")] * 40,
    ]
    texts += [
        apply_random_edits(rng, text("hot"), rng.randint(1, 3)) for _ in range(60)
    ]
    texts += [
        apply_random_edits(rng, text(n // 3, 120), rng.randint(0, 3)) for n in range(60)
    ]
    texts += [f"{passage} {text(-n, rng.choice([5, 9, 12, 90]))}" for n in range(1, 40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [" ".join(unique_words[:length]) for length in (104, 79)] + [
        " ".join(unique_words[26:])
    ]
    # Texts sharing a template that link directly, only transitively, or not at all.
    texts += [f"{text('form')} number{n}" for n in range(20)] + [
        f"{text('form')} number0"
    ]
    for template, suffix_length in (("bridged", 15), ("apart", 16)):
        suffixes = (
            " ".join(f"{template}{n}x{k}" for k in range(suffix_length))
            for n in (0, 1, 1)
        )
        texts += [f"{text(template)} {suffix}" for suffix in suffixes]
    texts += [text("bridged")]
    ids = [2**40 * rng.choice([-1, 1]) + i for i in range(len(texts))]
    rng.shuffle(ids)
    return [*ids, None, ids[25], ids[30]], [
        *texts,
        text("hot"),
        texts[25],
        text(0, 120),
    ]


@pytest.mark.parametrize(
    "settings, limits",
    [
        (JoinSettings(), {}),
        (
            JoinSettings(group_sets=3),
            {"task_rows": 9000, "broadcast_bytes": 0, "group_rows": 12},
        ),
        (JoinSettings(percent=50, group_tokens=500), {}),
    ],
)
def test_links_and_components_match_brute_force(spark, settings, limits):
    ids, texts = make_overlapping_corpus()
    df = documents(session_with_limits(spark, **limits), texts, ids).repartition(3)
    linked_df = link_documents(
        with_conflicting_columns(df, "digest", "n_shingles", "root"), settings
    )
    assert_rows_equal(rows(linked_df), brute_force_pairs(ids, texts, settings.percent))


def test_shared_boilerplate_adds_no_comparison_groups(spark):
    rng = Random(1)
    texts = [
        f"{text('common', 60)} {apply_random_edits(rng, text(n // 2, 150), 1)}"
        for n in range(80)
    ]
    candidates_df = materialize(
        find_candidate_sets(documents(spark, texts), 5, 75, 20_000)
    )
    groups_df = materialize(group_candidates(candidates_df, JoinSettings(group_sets=2)))
    for member_ids, query_ids in rows(
        build_comparison_groups(groups_df, 75), "members.doc_id", "queries.doc_id"
    ):
        assert all(query_id ^ 1 in member_ids for query_id in query_ids)


def test_large_near_duplicate_cluster_needs_no_comparison_groups(spark):
    rng = Random(3)
    texts = [apply_random_edits(rng, text("family", 300), 3) for _ in range(300)]
    candidates_df = materialize(
        find_candidate_sets(documents(spark, texts), 5, 75, 90_000)
    )
    groups_df = materialize(
        group_candidates(candidates_df, JoinSettings(group_tokens=200))
    )
    assert candidates_df.select("anchor").distinct().count() > 1
    assert len(set(rows(groups_df, "clique"))) == 1 and groups_df.count() > 100
    assert build_comparison_groups(groups_df, 75).isEmpty()


@pytest.mark.parametrize("percent", [75, 100])
def test_clusters_with_mixed_similarity_match_brute_force(spark, percent):
    rng, base_text = Random(4), text("first", 200)
    originals = [
        base_text,
        apply_random_edits(rng, base_text, 4),
        f"{base_text} {text('tail', 50)}",
    ]
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 7))
        for original in originals
        for _ in range(90)
    ]
    settings = JoinSettings(percent=percent, group_sets=8)
    linked_df = link_documents(documents(spark, texts), settings)
    assert_rows_equal(
        rows(linked_df), brute_force_pairs(range(len(texts)), texts, percent)
    )


def test_deduplication_keeps_one_row_per_component(spark):
    texts = [text(1), text(1).replace("a", "A"), text(2), text(2), None, None, text(1)]
    df = with_conflicting_columns(
        documents(spark, texts, [5, 3, 7, 7, 8, 9, None]), "row", "dropped"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [(3, texts[1]), (7, texts[2]), (8, None), (9, None), (None, texts[0])]
    assert_rows_equal(rows(deduplicated_df, "doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert rows(link_documents(documents(spark, []))) == []


def test_connected_components_of_long_path_and_star_graph(spark):
    path = Random(2).sample(range(100, 160), 60)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(1, 30)), (500, 500)]
    actual = dict(
        rows(find_connected_components(table(spark, "a bigint, b bigint", edges)))
    )
    assert actual == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(2, 30), 99], 1
    )
