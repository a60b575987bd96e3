"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar sets are partitioned into groups of bounded size, and the matrix records the tokens in each
group's union. A set's overlap with that union is an upper bound on its overlap with any member, so
members are compared only with sets whose bound meets the threshold. Partitioning affects the cost
of the join but never its result. See Li, Yu and Koudas, *LES3: Learning-based Exact Set Similarity
Search*, 2021.

Each candidate group is compared in one matrix multiplication, which yields link counts and a
spanning forest without materializing near-duplicate pairs. Sets of equal size that differ only in
globally unique shingles share a profile and are compared through one representative. Billions of
templated documents that differ only in unique numbers therefore cost no more than exact duplicates.
Comparisons between groups in the same clique are also skipped (see `cliques`), so a very large
cluster of near duplicates takes linear work.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tastemesh.functions.arrow import map_chunks
from tastemesh.llm.cliques import compute_clique_links, find_clique_members
from tastemesh.llm.components import find_connected_components
from tastemesh.llm.shingle_sets import find_candidate_sets, compute_set_digests
from tastemesh.llm.text import let
from tastemesh.operators.joins import lookup_join
from tastemesh.runtime.scratch import materialize, measure_size, stored

_PRODUCT_COLUMNS = 4096
_LINK_COUNT_SCHEMA = "profile binary, doc_id bigint, root bigint, linked bigint"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and group size limits for the join.

    Attributes:
        percent: Minimum Jaccard similarity, as a percentage, for two sets to be linked.
        shingle_words: Number of words per shingle.
        group_sets: Mean number of sets above which a group is split.
        group_tokens: Mean total token count above which a group is split.
    """

    percent: int = 75
    shingle_words: int = 5
    group_sets: int = 512
    group_tokens: int = 250_000

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")
        if min(self.shingle_words, self.group_sets, self.group_tokens) < 1:
            raise ValueError("Shingles and groups must have a positive size.")


def link_documents(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Link documents with similar shingle sets and label the resulting connected components.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` forms one shingle. Rows with
    no words or a null id are never linked, and rows with the same id share a component. Shingles
    are compared by 48-bit hash, so for texts of 1,000 words a collision miscounts the overlap by
    one in about 1 in 300 million pairs.

    Args:
        documents: Rows with an integer ``doc_id`` and ``text``, scanned twice. Other columns are
            ignored.
        settings: The similarity threshold and shingle size.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
        its connected component) and ``n_links`` (the number of other rows it is linked to).
    """
    doc_digests = materialize(compute_set_digests(documents, settings.shingle_words))
    distinct_sets = materialize(
        doc_digests.dropna(subset="digest")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("lowest"), count("*").alias("copies"))
    )
    num_shingles = distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = find_candidate_sets(
        documents, settings.shingle_words, settings.percent, num_shingles
    )
    candidates = materialize(candidates)
    duplicate_profiles = materialize(
        _summarize_duplicate_profiles(candidates, settings.percent)
    )
    groups = materialize(
        group_candidates(
            _deduplicate_by_profile(candidates, duplicate_profiles), settings
        )
    )
    group_links = _compare_groups(
        build_comparison_groups(groups, settings.percent), settings.percent
    )
    clique_members = groups.dropna(subset="clique").selectExpr(
        "clique", "inline(members)"
    )
    link_counts = materialize(
        group_links.union(compute_clique_links(clique_members.drop("size", "tokens")))
    )

    linked_sets = (
        distinct_sets.join(
            _count_links_per_set(candidates, duplicate_profiles, link_counts),
            "digest",
            "left",
        )
        .selectExpr(
            "digest",
            "coalesce(leader, lowest) AS lowest",
            "coalesce(n_links, copies - 1) AS n_links",
        )
        .filter("n_links > 0")
    )
    doc_links = lookup_join(doc_digests, linked_sets, ["digest"], "left")
    edges = link_counts.select("doc_id", "root").union(
        doc_links.select("doc_id", "lowest")
    )
    components = find_connected_components(edges)
    components = stored(
        components.withColumnRenamed("node", "doc_id"), part_of=components
    )
    return lookup_join(doc_links, components, ["doc_id"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each component, preserving all columns.

    Ties on that id are broken by content hash. Rows with a null id are all kept. Only the ids that
    need deduplication are joined back to the texts. See `link_documents` for the matching rules.
    """
    duplicate_ids = materialize(
        link_documents(documents, settings)
        .groupBy("doc_id")
        .agg(expr("min(component_id) < doc_id AS dropped"), count("*").alias("rows"))
        .filter("dropped OR rows > 1")
    )
    wrapped = documents.select("doc_id", struct("*").alias("row"))
    flagged = lookup_join(wrapped, duplicate_ids, ["doc_id"], "left")
    deduped = flagged.filter("dropped IS NULL").select("row")
    if not duplicate_ids.filter("NOT dropped").isEmpty():
        first_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduped = deduped.union(
            flagged.filter("NOT dropped").groupBy("doc_id").agg(first_row).select("row")
        )
    return deduped.select("row.*")


def group_candidates(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Group candidate sets by clique or anchor, salting the key to split oversized groups.

    Each ``group`` has its ``members``, their token ``union``, the ``smallest`` and ``largest`` set
    sizes, and a nullable ``clique``.
    """
    labeled = _with_cliques(materialize(candidates), settings)
    salt = expr("pmod(xxhash64(profile, anchor), coalesce(parts, 1))")
    member = struct("profile", "doc_id", "copies", "size", "tokens")
    groups = (
        lookup_join(
            labeled, _find_oversized_anchors(labeled, settings), ["anchor"], "left"
        )
        .groupBy(xxhash64("anchor", salt).alias("group"), "clique")
        .agg(collect_list(member).alias("members"))
    )
    return groups.select(
        "*",
        array_distinct(flatten("members.tokens")).alias("union"),
        array_min("members.size").alias("smallest"),
        array_max("members.size").alias("largest"),
    )


def build_comparison_groups(groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each group's ``members`` with ``queries`` from another group that may match them.

    A row with no queries means the members are compared with each other. Sets in the same clique
    are already known to be linked, so they are never paired.
    """
    probe_groups = materialize(_with_probes(groups, threshold_pct)).filter(
        "size(probes) > 0"
    )

    def is_candidate(query: Column) -> Column:
        def meets_threshold(overlap: Column) -> Column:
            union_size = query.size + greatest("smallest", overlap) - overlap
            return 100 * overlap >= threshold_pct * union_size

        return let(
            least(size(array_intersect("union", query.tokens)), "largest"),
            meets_threshold,
        )

    query_groups = probe_groups.selectExpr("group AS asking", "members AS queries")
    candidate_queries = F.filter(
        array(F.filter("queries", is_candidate)), lambda queries: size(queries) > 0
    )
    pairs = (
        _find_candidate_group_pairs(probe_groups, threshold_pct)
        .join(query_groups, "asking")
        .join(probe_groups, "group")
    )
    non_clique_groups = groups.filter("clique IS NULL AND size(members) > 1")
    self_comparisons = non_clique_groups.selectExpr("members", "slice(members, 1, 0)")
    return pairs.select("members", explode(candidate_queries).alias("queries")).union(
        self_comparisons
    )


def _with_cliques(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add a nullable ``clique`` column and assign each clique a unique anchor."""
    oversized_anchors = materialize(_find_oversized_anchors(sets, settings))
    if not measure_size(oversized_anchors).rows:
        return sets.withColumn("clique", lit(None).cast("long"))
    cliques = find_clique_members(sets, oversized_anchors, settings.percent)
    labeled = lookup_join(sets, cliques, ["profile"], "left", even_keys=True)
    # Tokens are non-negative, so negative anchors can't collide with existing ones.
    return labeled.withColumn("anchor", expr("coalesce(-1 - clique, anchor)"))


def _find_oversized_anchors(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each ``anchor`` too large for one group, with its ``sets`` and ``parts`` counts."""
    num_parts = greatest(
        count("*") / settings.group_sets, F.sum(size("tokens")) / settings.group_tokens
    )
    anchor_stats = sets.groupBy("anchor").agg(
        count("*").alias("sets"), ceil(num_parts).alias("parts")
    )
    return anchor_stats.filter("parts > 1")


def _find_candidate_group_pairs(
    probe_groups: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find (``asking``, ``group``) pairs that share a probe token, treating a clique as a unit."""
    keyed_groups = probe_groups.withColumn("party", coalesce("clique", "group"))
    probes = (
        keyed_groups.select(
            explode("probes").alias("token"), "party", "smallest", "largest"
        )
        .groupBy("token", "party")
        .agg(F.min("smallest").alias("smallest"), F.max("largest").alias("largest"))
    )
    left = probes.alias("ours")
    right = probes.alias("theirs")
    return (
        left.join(right, "token")
        .filter("ours.party < theirs.party")
        .filter(f"100 * ours.largest >= {threshold_pct} * theirs.smallest")
        .filter(f"100 * theirs.largest >= {threshold_pct} * ours.smallest")
        .selectExpr("ours.party AS caller", "theirs.party AS called")
        .distinct()
        .join(keyed_groups.selectExpr("party AS caller", "group AS asking"), "caller")
        .join(keyed_groups.selectExpr("party AS called", "group"), "called")
        .select("asking", "group")
    )


def _summarize_duplicate_profiles(
    candidates: DataFrame, threshold_pct: int
) -> DataFrame:
    """For each profile with multiple sets, count its documents and flag if its sets are linked."""
    is_mutual = expr(
        f"100L * size(tokens) >= {threshold_pct} * (2 * size - size(tokens))"
    )
    profiles = candidates.groupBy("profile", is_mutual.alias("mutual")).agg(
        F.sum("copies").alias("all_copies"),
        F.min("doc_id").alias("leader"),
        F.min("digest").alias("chosen"),
        count("*").alias("sets"),
    )
    return profiles.filter("sets > 1")


def _deduplicate_by_profile(
    candidates: DataFrame, duplicate_profiles: DataFrame
) -> DataFrame:
    """Keep one representative set per profile."""
    joined = lookup_join(candidates, duplicate_profiles, ["profile"], "left")
    return joined.filter("digest = coalesce(chosen, digest)").selectExpr(
        "profile",
        "coalesce(leader, doc_id) AS doc_id",
        "coalesce(all_copies, copies) AS copies",
        "size",
        "anchor",
        "tokens",
    )


def _count_links_per_set(
    candidates: DataFrame, duplicate_profiles: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Return each candidate's ``n_links``, and its ``leader`` if its profile is connected."""
    profile_links = link_counts.groupBy("profile").agg(F.sum("linked").alias("linked"))
    profiles = duplicate_profiles.join(profile_links, "profile", "full")
    set_counts = candidates.select("profile", "digest", "copies")
    return lookup_join(set_counts, profiles, ["profile"]).selectExpr(
        "digest",
        "if(mutual, all_copies, copies) - 1 + coalesce(linked, 0) AS n_links",
        "if(mutual OR linked > 0, leader, NULL) AS leader",
    )


def _with_probes(groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Add the probe tokens used to find candidate groups, selected by prefix filtering.

    Linked sets must share ``threshold_pct`` percent of each set's tokens. With tokens sorted by
    ascending group frequency, two linked sets must therefore share a token in their prefixes. As a
    result, a common passage is probed only by sets that contain little else.
    """
    matrix = groups.select("group", explode("union").alias("token"))
    shared_tokens = (
        matrix.groupBy("token").agg(count("*").alias("holders")).filter("holders > 1")
    )
    rarest_first = sort_array(collect_list(struct("holders", "token"))).token
    sorted_tokens = (
        matrix.join(shared_tokens, "token")
        .groupBy("group")
        .agg(rarest_first.alias("crossing"))
    )

    def get_probes(member: Column) -> Column:
        def take_prefix(tokens: Column) -> Column:
            max_misses = size(tokens) - ceil(member.size * threshold_pct / 100)
            return F.slice(tokens, 1, greatest(max_misses + 1, lit(0)).cast("int"))

        return let(array_intersect("crossing", member.tokens), take_prefix)

    probes = array_distinct(flatten(transform("members", get_probes)))
    return (
        groups.join(sorted_tokens, "group")
        .withColumn("probes", probes)
        .drop("crossing")
    )


def _compare_groups(comparison_groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each matched set's ``linked`` document count and ``root`` per comparison group."""

    def process_chunk(_, rows: pa.Table):
        blocks = rows["sets"].combine_chunks()
        sets = blocks.flatten()
        offsets = np.r_[0, np.cumsum(blocks.value_lengths())]
        ids, copies, sizes = (
            sets.field(name).to_numpy() for name in ("doc_id", "copies", "size")
        )
        tokens = sets.field("tokens").to_numpy(zero_copy_only=False)
        link_counts = np.zeros(len(sets), np.int64)
        roots = ids.copy()
        for start, stop, num_queries in zip(
            offsets, offsets[1:], rows["asking"].to_numpy()
        ):
            block = slice(start, stop)
            links = _compute_link_matrix(
                tokens[block], sizes[block], num_queries, threshold_pct
            )
            link_counts[block], roots[block] = links @ copies[block], _min_linked_ids(
                links, ids[block]
            )
        has_links = link_counts > 0
        yield {
            "profile": sets.field("profile").filter(has_links),
            "doc_id": ids[has_links],
            "root": roots[has_links],
            "linked": link_counts[has_links],
        }

    blocks = comparison_groups.selectExpr(
        "concat(queries, members) AS sets", "size(queries) AS asking"
    )
    return map_chunks(blocks, [], process_chunk, _LINK_COUNT_SCHEMA)


def _compute_link_matrix(
    tokens: np.ndarray, sizes: np.ndarray, num_queries: int, threshold_pct: int
) -> np.ndarray:
    """Return the adjacency matrix of linked sets.

    The first ``num_queries`` sets are compared with the rest. If it is 0, all pairs are compared.
    """
    left, right = (
        (slice(num_queries), slice(num_queries, None))
        if num_queries
        else (slice(None), slice(None))
    )
    row_idx = np.repeat(
        np.arange(len(sizes)), [len(set_tokens) for set_tokens in tokens]
    )
    vocab, col_idx = np.unique(np.concatenate(tokens), return_inverse=True)
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(vocab), _PRODUCT_COLUMNS):
        incidence = np.zeros(
            (len(sizes), min(_PRODUCT_COLUMNS, len(vocab) - start)), np.float32
        )
        in_range = (col_idx >= start) & (col_idx < start + _PRODUCT_COLUMNS)
        incidence[row_idx[in_range], col_idx[in_range] - start] = 1
        overlap[left, right] += (incidence[left] @ incidence[right].T).astype(np.int64)
    links = 100 * overlap >= threshold_pct * (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(links, False)
    return links | links.T


def _min_linked_ids(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    while ((min_ids := np.where(links, ids, ids[:, None]).min(axis=1)) < ids).any():
        ids = min_ids
    return ids
