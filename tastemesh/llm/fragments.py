"""Align two tokenizations over byte ranges of a text, using fragments that form a monoid.

A token belongs to the range in which it ends. A shared boundary is an offset at which both sides
end a token. These boundaries split a range's tokens into the three parts of its fragment:

* ``a_prefix`` and ``b_prefix``: tokens up to the first boundary. Their group may start earlier.
* ``closed``: groups between boundaries. With no boundary it is null and all tokens are prefix.
* ``a_suffix`` and ``b_suffix``: tokens after the last boundary. Their group ends past the range.

Tokens are packed as 32-bit integers: a group's side A ids, followed by the bitwise complements of
its side B ids. A new group therefore starts wherever the values turn non-negative.

Adjacent fragments are composed by merging the left suffix with the right prefix. The operation is
associative, so a text's fragments can be reduced in a tree of any shape.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nvl2,
    posexplode_outer,
    size,
    struct,
    when,
)

from tastemesh.functions.arrow import to_list_array
from tastemesh.llm.batches import (
    BATCH_BYTES,
    Words,
    map_rows,
    pack,
    spans,
    encode_words,
)
from tastemesh.llm.byte_pairs import spaced_words
from tastemesh.llm.token_bytes import ByteTokenizer

SIDES = "ab"

_FRAGMENT_PARTS = ["a_prefix", "b_prefix", "closed", "a_suffix", "b_suffix"]
_FRAGMENT_SCHEMA = ", ".join(
    ["exact boolean", *(f"{part} binary" for part in _FRAGMENT_PARTS)]
)


def split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each ``text`` into ``parts`` rows, one per byte range, with a zero-based ``place``.

    A range may end anywhere, even mid-character. Each row's ``text`` is extended to word boundaries
    so that it tokenizes as it would in the full text, and ``start`` and ``stop`` give the range's
    offsets within it. A word is split at most once, so no byte is tokenized more than twice.
    """

    def chunk_text(text: pa.Array) -> list[dict]:
        content = text.cast(pa.binary())[0].as_py()
        word_offsets = np.r_[
            0, np.cumsum(pc.binary_length(spaced_words(text).flatten()))
        ]
        splits = np.arange(0, len(content), chunk_bytes)
        word_idx, split_idx = np.unique(
            word_offsets.searchsorted(splits, "right") - 1, return_index=True
        )
        starts = splits[split_idx]
        stops = np.r_[splits[split_idx[1:]], len(content)]
        text_starts = word_offsets[word_idx]
        text_stops = np.r_[word_offsets[word_idx[1:] + 1], len(content)]
        return [
            {
                "text": content[low:high].decode(),
                "start": start - low,
                "stop": stop - low,
            }
            for low, high, start, stop in zip(text_starts, text_stops, starts, stops)
        ]

    def process_batches(batches: Iterator[pa.Array]):
        for batch in batches:
            yield {
                "chunks": [chunk_text(batch.slice(row, 1)) for row in range(len(batch))]
            }

    schema = "chunks array<struct<text: string, start: int, stop: int>>"
    chunked = map_rows(texts, col("text"), process_batches, schema).withColumn(
        "parts", size("chunks")
    )
    exploded = chunked.select("*", posexplode_outer("chunks").alias("place", "chunk"))
    return exploded.select(*chunked.drop("text", "chunks").columns, "place", "chunk.*")


def add_fragment(chunks: DataFrame, tokenizers: Sequence[ByteTokenizer]) -> DataFrame:
    """Replace each row's ``text``, ``start`` and ``stop`` with that range's ``fragment``.

    If either side's tokens don't decode to the original text, the fragment has no tokens and its
    ``exact`` field is false.
    """

    def process_batches(batches: Iterator[pa.StructArray]):
        encoders = [tokenizer.start() for tokenizer in tokenizers]
        token_bytes = [
            pa.array(tokenizer.spellings, pa.binary()) for tokenizer in tokenizers
        ]
        token_widths = [tokenizer.widths() for tokenizer in tokenizers]
        for batch in batches:
            for start, stop in spans(
                pc.binary_length(batch.field("text")).to_numpy(), BATCH_BYTES
            ):
                ranges = batch[start:stop]
                words = Words.of(ranges.field("text"), spaced_words)
                encoded = [encode_words(words.distinct, encode) for encode in encoders]
                match_masks = map(
                    _tokens_match_words,
                    encoded,
                    token_bytes,
                    [words.distinct] * len(SIDES),
                )
                is_exact_word = reduce(np.logical_and, match_masks)
                for run in words.runs():
                    run_ranges = ranges[: len(run.offsets) - 1]
                    ranges = ranges[len(run.offsets) - 1 :]
                    yield _build_fragments(
                        run, run_ranges, is_exact_word, encoded, token_widths
                    )

    fragments = map_rows(
        chunks, struct("text", "start", "stop"), process_batches, _FRAGMENT_SCHEMA
    )
    passthrough_cols = chunks.drop("text", "start", "stop").columns
    return fragments.select(
        *passthrough_cols, struct("exact", *_FRAGMENT_PARTS).alias("fragment")
    )


def empty_fragment() -> Column:
    """Return the fragment of an empty range, the identity for `compose`."""
    parts = (lit(None if part == "closed" else b"") for part in _FRAGMENT_PARTS)
    return struct(lit(True), *parts).cast(f"struct<{_FRAGMENT_SCHEMA}>")


def compose(left: Column, right: Column) -> Column:
    """Merge the fragments of two adjacent ranges."""
    has_boundary = left.closed.isNotNull()
    middle = []
    parts = {}
    for prefix, suffix in ((f"{side}_prefix", f"{side}_suffix") for side in SIDES):
        middle.append(concat(left[suffix], right[prefix]))
        parts[prefix] = nvl2(
            left.closed, left[prefix], concat(left[prefix], right[prefix])
        )
        parts[suffix] = when(
            has_boundary & right.closed.isNull(), middle[-1]
        ).otherwise(right[suffix])
    merged_groups = concat(left.closed, *middle, right.closed)
    parts["closed"] = coalesce(merged_groups, left.closed, right.closed)
    exact = (left.exact & right.exact).alias("exact")
    return struct(exact, *(parts[name].alias(name) for name in _FRAGMENT_PARTS))


def close(fragment: Column) -> Column:
    """Return all packed groups of a full text's fragment, with its prefix as the first group."""
    groups = concat(fragment.a_prefix, fragment.b_prefix, fragment.closed)
    return coalesce(when(fragment.exact, groups), lit(b""))


def _tokens_match_words(
    spelled: pa.ListArray, spellings: pa.Array, words: pa.Array
) -> np.ndarray:
    tokens = to_list_array(spellings.take(spelled.flatten()), spelled.value_lengths())
    return np.asarray(pc.equal(pc.binary_join(tokens, b""), words.cast(pa.binary())))


def _build_fragments(
    run: Words,
    ranges: pa.StructArray,
    is_exact_word: np.ndarray,
    spelled: Sequence[pa.ListArray],
    token_widths: Sequence[np.ndarray],
) -> dict[str, object]:
    """Build fragments for a batch of ranges by concatenating and aligning their exact texts."""
    range_idx, num_ranges = run.owners(), len(ranges)
    exact = np.bincount(range_idx[~is_exact_word[run.index]], minlength=num_ranges) == 0
    offsets = np.r_[0, np.cumsum(np.diff(run.offsets) * exact)]
    run = Words(run.distinct, run.index[exact[range_idx]], offsets)
    lengths = pc.binary_length(ranges.field("text")).to_numpy() * exact
    text_starts = np.cumsum(lengths) - lengths
    byte_ranges = np.stack(
        [
            text_starts + ranges.field(name).to_numpy() * exact
            for name in ("start", "stop")
        ]
    )

    a_ids, b_ids = (run.joined(encoded).flatten().to_numpy() for encoded in spelled)
    token_ends = [
        np.cumsum(widths.take(ids)) for widths, ids in zip(token_widths, (a_ids, b_ids))
    ]
    end_counts = np.zeros(lengths.sum() + 1, np.int8)
    for ends in token_ends:
        end_counts[ends] += 1
    # Per side, the token count before each shared boundary. Offset 0 counts as a boundary.
    group_offsets = [
        np.r_[0, np.flatnonzero(end_counts[ends] == len(SIDES)) + 1]
        for ends in token_ends
    ]
    prev_boundary, last_boundary = token_ends[0][group_offsets[0][1:] - 1].searchsorted(
        byte_ranges, "right"
    )
    has_boundary = last_boundary > prev_boundary
    first_boundary = prev_boundary + has_boundary

    groups = np.empty(len(a_ids) + len(b_ids), np.int32)
    groups[
        np.arange(len(a_ids))
        + np.repeat(group_offsets[1][:-1], np.diff(group_offsets[0]))
    ] = a_ids
    groups[
        np.arange(len(b_ids))
        + np.repeat(group_offsets[0][1:], np.diff(group_offsets[1]))
    ] = ~b_ids
    closed = _pack_slices(
        groups,
        *(
            group_offsets[0][i] + group_offsets[1][i]
            for i in (first_boundary, last_boundary)
        ),
    )
    columns = {"exact": exact, "closed": pc.if_else(has_boundary, closed, None)}
    for side, tokens, ends, counts in zip(
        SIDES, (a_ids, ~b_ids), token_ends, group_offsets
    ):
        starts, stops = ends.searchsorted(byte_ranges, "right")
        prefix_end, suffix_start = np.where(
            has_boundary, counts[[first_boundary, last_boundary]], stops
        )
        columns[f"{side}_prefix"] = _pack_slices(tokens, starts, prefix_end)
        columns[f"{side}_suffix"] = _pack_slices(tokens, suffix_start, stops)
    return columns


def _pack_slices(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.BinaryArray:
    """Pack each token slice as a binary value. Slices must be sorted and non-overlapping."""
    offsets = np.column_stack([starts, stops]).ravel().astype(np.int32)
    return pack(pa.ListArray.from_arrays(offsets, tokens)).take(
        np.arange(0, len(offsets), 2)
    )
