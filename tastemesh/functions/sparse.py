"""Compute one block of a sparse matrix product on Arrow tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa

from tastemesh.functions.arrow import KernelOutput

# Returns a column by name from either side of the join, with one value per joined row.
MatchedColumnGetter = Callable[[str], pa.ChunkedArray]
# Returns the named terms to sum for each joined row. Boolean terms are combined with logical OR.
TermsFunction = Callable[[MatchedColumnGetter], Mapping[str, object]]

_MATCH_BATCH_SIZE = 2**16


def sum_block(
    left: pa.Table,
    right: pa.Table,
    on: Sequence[str],
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    terms: TermsFunction,
) -> KernelOutput:
    """Join two tables and sum ``terms`` by ``left_keys`` and ``right_keys``, batched by left key.

    ``right`` must have no nulls in the join columns ``on``. All other nulls follow SQL semantics.
    """
    join_codes = _factorize_rows(pa.concat_tables([left.select(on), right.select(on)]))[
        0
    ]
    left_codes = join_codes[: len(left)]
    right_codes = join_codes[len(left) :]
    left, right = left.combine_chunks(), right.combine_chunks()
    right_order = np.argsort(right_codes, kind="stable")
    key_counts = np.bincount(right_codes, minlength=join_codes.max() + 1)
    end_offsets = np.cumsum(key_counts)
    left_group_ids, left_groups = _factorize_rows(left.select(left_keys))
    right_group_ids, right_groups = _factorize_rows(right.select(right_keys))

    def get_column(
        left_indices: np.ndarray, right_indices: np.ndarray, name: str
    ) -> pa.ChunkedArray:
        return (
            left[name].take(left_indices)
            if name in left.column_names
            else right[name].take(right_indices)
        )

    left_order = np.argsort(left_group_ids, kind="stable")
    batch_ids = (
        np.cumsum(np.bincount(left_group_ids, key_counts[left_codes]))
        // _MATCH_BATCH_SIZE
    )[left_group_ids[left_order]]
    for row_indices in np.split(left_order, np.flatnonzero(np.diff(batch_ids)) + 1):
        match_counts = key_counts[left_codes[row_indices]]
        left_indices = np.repeat(row_indices, match_counts)
        if not len(left_indices):
            continue
        right_indices = right_order[
            _concat_ranges(end_offsets[left_codes[row_indices]], match_counts)
        ]
        terms_table = pa.table(
            terms(cache(partial(get_column, left_indices, right_indices)))
        )
        aggregations = [
            (f.name, "any" if f.type == pa.bool_() else "sum")
            for f in terms_table.schema
        ]
        cell_terms = terms_table.append_column(
            "_cell",
            pa.array(
                left_group_ids[left_indices] * len(right_groups)
                + right_group_ids[right_indices]
            ),
        )
        cell_sums = cell_terms.group_by("_cell", use_threads=False).aggregate(
            aggregations
        )
        cell_left_ids, cell_right_ids = np.divmod(
            cell_sums["_cell"].to_numpy(), len(right_groups)
        )
        yield {
            **{name: left_groups[name].take(cell_left_ids) for name in left_keys},
            **{name: right_groups[name].take(cell_right_ids) for name in right_keys},
            **{
                name: cell_sums[f"{name}_{aggregate}"]
                for name, aggregate in aggregations
            },
        }


def lookup_rows_by_block(
    requests: pa.Table, table: pa.Table, on: Sequence[str], block_col: str
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each block ID with the rows of ``table`` that match its requests, sorted by ``on``.

    Each matching row appears once per block, and blocks without matches are skipped. ``table`` must
    have no nulls in the join columns ``on``.
    """
    table = table.sort_by([(name, "ascending") for name in on])
    join_codes = _factorize_rows(
        pa.concat_tables([table.select(on), requests.select(on)])
    )[0]
    key_counts = np.bincount(join_codes[: len(table)], minlength=join_codes.max() + 1)
    end_offsets = np.cumsum(key_counts)
    request_keys = np.sort(
        requests[block_col].to_numpy().astype(np.int64) * len(key_counts)
        + join_codes[len(table) :]
    )
    block_ids, requested_codes = np.divmod(
        request_keys[np.diff(request_keys, prepend=-1) != 0], len(key_counts)
    )
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    for block_id, codes in zip(
        block_ids[block_starts].tolist(), np.split(requested_codes, block_starts[1:])
    ):
        if len(
            matched_indices := _concat_ranges(end_offsets[codes], key_counts[codes])
        ):
            yield block_id, table.take(matched_indices)


def _concat_ranges(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[end - size, end)`` for each end and size."""
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _factorize_rows(table: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return an integer code per row and the distinct rows, in order of first appearance."""
    codes = np.zeros(len(table), np.int64)
    for column in table.columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        codes = pd.factorize(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )[0]
    unique_indices = np.empty(codes.max() + 1, np.int64)
    unique_indices[codes] = np.arange(len(table))
    return codes, table.take(unique_indices)
