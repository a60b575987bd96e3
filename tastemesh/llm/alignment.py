"""Align two tokenizations of the same texts and count overlapping token id pairs.

Token boundaries shared by both tokenizers split a text into groups, the units matched in
cross-tokenizer distillation. Two tokens are linked if their byte ranges overlap. Link counts
identify the best match in one vocabulary for each token id in the other.

An aligned DataFrame stores each text's ``groups`` as one packed value (see `fragments`). Arrays
are far more expensive for the JVM, so `unpack_groups` builds them only on demand.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tastemesh.functions.arrow import map_chunks, to_list_array
from tastemesh.llm import fragments
from tastemesh.llm.batches import (
    rebatch_by_bytes,
    set_max_batch_bytes,
    map_rows,
    run_start_mask,
    unpack,
)
from tastemesh.llm.text import text_of, unique_column_name
from tastemesh.llm.token_bytes import ByteTokenizer
from tastemesh.llm.vocabularies import BYTE_MERGES, PIECE_MODEL
from tastemesh.operators.joins import lookup_join, union_all
from tastemesh.runtime.limits import Limits, estimate_task_count
from tastemesh.runtime.scratch import materialize, measure_size

TOKENIZERS = (BYTE_MERGES, PIECE_MODEL)

_SCORE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_SEPARATORS = [",", "|", ";", ""]
# An id pair is packed into one integer, with the first tokenizer's id in the high bits.
_HALF_BITS = 32
_UNPACK_BATCH_SIZE = 2**20
_MIN_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class ChunkSettings:
    """Settings for distributing long texts across tasks. They do not affect results.

    Attributes:
        chunk_bytes: Chunk size in bytes. Texts that fit in one chunk are aligned without a shuffle.
        fan_in: Maximum number of fragments merged in one step of the tree reduction.
    """

    chunk_bytes: int = 2**16
    fan_in: int = 16

    def __post_init__(self):
        if self.chunk_bytes < 1 or self.fan_in < 2:
            raise ValueError("A range needs a byte, and a step needs two fragments.")


def align(
    documents: DataFrame,
    tokenizer_paths: Sequence[str] = TOKENIZERS,
    chunking: ChunkSettings = ChunkSettings(),
) -> DataFrame:
    """Align both tokenizations and return one ``doc_id, groups`` row per document.

    Both tokenizers encode the full text with a leading space and no special tokens. A text has no
    groups if it is null or empty, or if either tokenizer fails to reproduce its exact bytes. Only
    texts longer than one chunk are shuffled: their chunks are aligned in separate tasks and the
    resulting `fragments` are merged by tree reduction. Rows with a duplicate or null ``doc_id``
    are kept separate, other columns are ignored, and empty input returns an empty result.

    Args:
        documents: DataFrame with ``doc_id, text``. It is scanned twice.
        tokenizer_paths: Paths to the two tokenizer files. See `ByteTokenizer.load` for formats.
        chunking: Chunk size and fan-in of the tree reduction.
    """
    tokenizers = _load_tokenizers(tokenizer_paths)
    text = text_of()
    prefixed_text = when(octet_length("text") > 0, concat(lit(" "), text)).otherwise("")
    is_long = coalesce(octet_length("text") >= chunking.chunk_bytes, lit(False))
    short_df = documents.where(~is_long).select("doc_id", prefixed_text.alias("text"))
    long_df = documents.where(is_long).select("doc_id", prefixed_text.alias("text"))

    single_chunk_df = short_df.withColumns(
        {"start": lit(0), "stop": octet_length("text")}
    )
    numbered_df = long_df.withColumn("row", monotonically_increasing_id())
    chunks_df = materialize(
        fragments.split_into_chunks(numbered_df, chunking.chunk_bytes)
    )
    fragment_dfs = [
        fragments.add_fragment(single_chunk_df, tokenizers),
        *_reduce(chunks_df, tokenizers, chunking.fan_in),
    ]
    return union_all(fragment_dfs).select(
        "doc_id", fragments.close(col("fragment")).alias("groups")
    )


def count_links(
    aligned_df: DataFrame, tokenizer_paths: Sequence[str] = TOKENIZERS
) -> DataFrame:
    """Return ``a_id, b_id, count, is_best`` for every linked pair of token ids.

    ``is_best`` marks the pairs with the highest count for their ``b_id``, including ties. Duplicate
    rows are each counted, other columns are ignored, and empty input returns no pairs. Links are
    pre-aggregated within each task so that frequent pairs do not become hot keys.
    """
    token_widths = [
        tokenizer.widths() for tokenizer in _load_tokenizers(tokenizer_paths)
    ]

    def count_pairs(_, table: pa.Table):
        pair_arrays = [
            batch.links(token_widths)[0] for batch in _Groups.of(table["groups"].chunks)
        ]
        pairs, counts = np.unique(np.concatenate(pair_arrays), return_counts=True)
        yield {
            "a_id": pairs >> _HALF_BITS,
            "b_id": pairs % 2**_HALF_BITS,
            "count": counts,
        }

    set_max_batch_bytes(aligned_df.sparkSession)
    partial_df = map_chunks(
        aligned_df.select("groups"), [], count_pairs, "a_id int, b_id int, count bigint"
    )
    totals_df = partial_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return totals_df.withColumn("is_best", col("count") == max_count)


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    tokenizer_paths: Sequence[str] = TOKENIZERS,
    describe: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace each row's ``groups`` with size and link frequency metrics.

    The metrics are ``n_a`` and ``n_b`` (token counts), ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair is marked ``is_best``) and ``count_sum`` (the sum of the links' counts). Pairs
    missing from ``counts_df`` count as 0, and null or empty groups score all zeros. Duplicate rows
    are preserved, empty input returns an empty result, and existing columns with these names are
    overwritten.

    The most frequent pairs are broadcast, up to the broadcast size limit, and looked up locally.
    Only links for the remaining pairs are shuffled, and often there are none.

    Args:
        aligned_df: DataFrame with a ``groups`` column.
        counts_df: Output of `count_links`, for this corpus or another.
        tokenizer_paths: Paths to the tokenizer files used to build both DataFrames.
        describe: Derives a ``description`` from the formatted groups, e.g. ``7,8|3;9|4,5``.
    """
    spark = aligned_df.sparkSession
    token_widths = [
        tokenizer.widths() for tokenizer in _load_tokenizers(tokenizer_paths)
    ]
    pair_expr = f"shiftleft(bigint(a_id), {_HALF_BITS}) + b_id AS pair"
    common_df, rare_df = _split_by_frequency(
        materialize(counts_df.selectExpr(pair_expr, "count", "is_best"))
    )
    broadcast_pairs = spark.sparkContext.broadcast(common_df.toArrow())
    unmatched_col = f"{unique_column_name(aligned_df)}pairs"
    has_rare_pairs = rare_df is not None
    with_description = describe is not None

    def kernel(batches: Iterator[pa.Array]):
        lookup_indices = pd.Index(broadcast_pairs.value["pair"].to_numpy()).get_indexer
        counts, is_best = (
            np.r_[broadcast_pairs.value[name].to_numpy(), 0]
            for name in ("count", "is_best")
        )
        id_strings = (
            _format_ids(max(map(len, token_widths))) if with_description else None
        )
        for batch in _Groups.of(batches):
            pairs, offsets = batch.links(token_widths)
            indices = lookup_indices(pairs)
            missing = np.flatnonzero((indices < 0) & has_rare_pairs)
            yield {
                **batch.sizes(),
                "n_links": np.diff(offsets),
                "n_best": _segment_sums(is_best[indices], offsets),
                "count_sum": _segment_sums(counts[indices], offsets),
                unmatched_col: to_list_array(
                    pairs[missing], np.diff(missing.searchsorted(offsets))
                ),
                "description": with_description and batch.written(id_strings),
            }

    schema = [
        *(f"{name} bigint" for name in _SCORE_COLUMNS),
        f"{unmatched_col} array<bigint>",
    ]
    schema += ["description string"] * with_description
    scored_df = map_rows(aligned_df, col("groups"), kernel, ", ".join(schema)).drop(
        "groups"
    )
    if with_description:
        scored_df = scored_df.withColumn("description", describe(col("description")))
    return (
        _add_rare_pair_scores(scored_df, unmatched_col, rare_df)
        if has_rare_pairs
        else scored_df.drop(unmatched_col)
    )


def unpack_groups(groups: Column | str = "groups") -> Column:
    """Unpack groups into an array of ``a_ids, b_ids`` structs. Null becomes an empty array."""

    def unpack_batch(packed: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch.listed() for batch in _Groups.of([packed])])

    return arrow_udf(
        unpack_batch, "array<struct<a_ids: array<int>, b_ids: array<int>>>"
    )(groups)


def _load_tokenizers(paths: Sequence[str]) -> list[ByteTokenizer]:
    if len(paths) != len(fragments.SIDES):
        raise ValueError(f"An alignment needs two tokenizers, not {len(paths)}.")
    return [ByteTokenizer.load(path) for path in paths]


def _reduce(
    chunks_df: DataFrame, tokenizers: list[ByteTokenizer], fan_in: int
) -> list[DataFrame]:
    """Tree-reduce the chunks of each text into one ``doc_id, fragment`` row.

    Returns a list with one DataFrame, or an empty list if there are no chunks. Each text enters the
    tree only as deep as its chunk count requires, so shorter texts take fewer steps and each chunk
    is read by exactly one level.
    """
    size = measure_size(chunks_df)
    if not size.rows:
        return []
    max_parts = chunks_df.select(F.max("parts")).first()[0]
    capacities = [0, fan_in]
    while capacities[-1] < max_parts:
        capacities.append(capacities[-1] * fan_in)
    n_partitions = estimate_task_count(
        chunks_df.sparkSession, size.bytes / _MIN_BYTES_PER_ROW
    )
    level_dfs = []
    sorted_fragments = sort_array(collect_list(struct("place", "fragment"))).fragment
    composed = aggregate(
        sorted_fragments, fragments.empty_fragment(), fragments.compose
    ).alias("fragment")
    while len(capacities) > 1:
        level_chunks_df = chunks_df.where(
            f"parts <= {capacities.pop()} AND parts > {capacities[-1]}"
        ).drop("parts")
        leaves_df = fragments.add_fragment(
            level_chunks_df.repartition(n_partitions, "row", "place"), tokenizers
        )
        parent = expr(f"int(place div {fan_in}) AS parent")
        siblings = union_all([leaves_df, *level_dfs]).groupBy("row", "doc_id", parent)
        level_dfs = [siblings.agg(composed).withColumnRenamed("parent", "place")]
    return [level_dfs[0].select("doc_id", "fragment")]


class _Groups:
    """Unpacked groups for a batch of rows. Each group is a run of A tokens, then a run of B tokens."""

    def __init__(self, packed: pa.Array):
        lists = unpack(packed)
        self._tokens = lists.values.to_numpy()
        self._offsets = lists.offsets.to_numpy()
        self._is_a = self._tokens >= 0
        self._a_places = np.flatnonzero(self._is_a)
        self._a, self._b = self._tokens[self._a_places], ~self._tokens.compress(
            ~self._is_a
        )

    @classmethod
    def of(cls, batches: Iterable[pa.Array]) -> Iterator["_Groups"]:
        return map(
            cls,
            rebatch_by_bytes(
                (batch.fill_null(b"") for batch in batches), _UNPACK_BATCH_SIZE
            ),
        )

    @cached_property
    def _run_ends(self) -> np.ndarray:
        return np.flatnonzero(run_start_mask(np.r_[self._is_a, True]))[1:]

    def sizes(self) -> dict[str, np.ndarray]:
        n_a = np.diff(self._a_places.searchsorted(self._offsets))
        n_runs = np.diff(self._run_ends.searchsorted(self._offsets, "right"))
        return {
            "n_a": n_a,
            "n_b": np.diff(self._offsets) - n_a,
            "n_groups": n_runs // 2,
        }

    def links(
        self, token_widths: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed id pair of every link and each row's offset into those pairs.

        The token start offsets of both tokenizers split the bytes into segments, one per link.
        """
        sides = zip(token_widths, (self._a, self._b))
        a_bounds, b_bounds = (
            _prefix_sums(widths.take(ids, mode="clip")) for widths, ids in sides
        )
        if a_bounds[-1] != b_bounds[-1]:
            raise ValueError("The table was aligned with other tokenizers.")
        flags = np.zeros(a_bounds[-1], np.int8)
        flags[a_bounds[:-1]] = 1
        flags[b_bounds[:-1]] += 2
        starts = np.flatnonzero(flags > 0)
        start_flags = flags[starts]
        a_ids = self._a[np.cumsum(start_flags & 1) - 1]
        b_ids = self._b[np.cumsum(start_flags >> 1) - 1]
        offsets = starts.searchsorted(
            a_bounds[self._a_places.searchsorted(self._offsets)]
        )
        return (a_ids.astype(np.int64) << _HALF_BITS) + b_ids, offsets

    def listed(self) -> pa.ListArray:
        run_lengths = np.diff(self._run_ends, prepend=0)
        id_lists = [
            to_list_array(self._a, run_lengths[::2]),
            to_list_array(self._b, run_lengths[1::2]),
        ]
        groups = pa.StructArray.from_arrays(id_lists, ["a_ids", "b_ids"])
        return to_list_array(groups, self.sizes()["n_groups"])

    def written(self, id_strings: pa.Array) -> pa.Array:
        separator_indices = np.zeros(len(self._tokens), np.int8)
        lengths = np.diff(self._offsets)
        separator_indices[self._run_ends[::2] - 1] = _SEPARATORS.index("|")
        separator_indices[self._run_ends[1::2] - 1] = _SEPARATORS.index(";")
        separator_indices[self._offsets[1:][lengths > 0] - 1] = _SEPARATORS.index("")
        ids = np.maximum(self._tokens, ~self._tokens)
        token_strings = id_strings.take(ids * len(_SEPARATORS) + separator_indices)
        return pc.binary_join(to_list_array(token_strings, lengths), "")


def _format_ids(vocab_size: int) -> pa.Array:
    """Build a string lookup table for every combination of token id and trailing separator."""
    return pa.array(
        [f"{i}{separator}" for i in range(vocab_size) for separator in _SEPARATORS]
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, dtype=np.int64, include_initial=True)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(_prefix_sums(values)[offsets])


def _split_by_frequency(pairs_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split pairs into common ones that fit in a broadcast and rare ones (None if all fit).

    The count threshold bounds the size: fewer than n pairs can each exceed 1/n of all links.
    """
    size = measure_size(pairs_df)
    max_bytes = Limits.of(pairs_df.sparkSession).broadcast_bytes
    if size.bytes <= max_bytes:
        return pairs_df, None
    max_rows = max(1, size.rows * max_bytes // size.bytes)
    is_common = col("count") > pairs_df.select(F.sum("count")).first()[0] // max_rows
    return pairs_df.where(is_common), pairs_df.where(~is_common)


def _add_rare_pair_scores(
    scored_df: DataFrame, unmatched_col: str, rare_df: DataFrame
) -> DataFrame:
    """Join the pairs in ``unmatched_col`` to ``rare_df`` and add their scores to each row's metrics."""
    row_id_col = unique_column_name(scored_df)
    scored_df = materialize(
        scored_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    links_df = lookup_join(
        scored_df.select(row_id_col, explode(unmatched_col).alias("pair")),
        rare_df,
        ["pair"],
    )
    sums = struct(
        count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum")
    )
    joined_df = scored_df.drop(unmatched_col).join(
        links_df.groupBy(row_id_col).agg(sums.alias(unmatched_col)), row_id_col, "left"
    )
    updated_scores = {
        c: col(c) + zeroifnull(col(unmatched_col)[c]) for c in ("n_best", "count_sum")
    }
    return joined_df.withColumns(updated_scores).drop(row_id_col, unmatched_col)
