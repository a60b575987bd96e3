"""Reduce a corpus to the distinct shingle sets that are near-duplicate candidates.

Most shingles occur in only one set. They contribute to its size but to no intersection, so they can
be counted and dropped, and a set made up mostly of them cannot be similar to any other. Finding
them is the only step that shuffles every shingle, so it is designed to shuffle little else:

1. Each distinct set is shuffled, as compressed text, to one block of bounded size.
2. Each block shuffles the union of its shingles to hash buckets, at six bytes per shingle. Even a
   passage repeated in a third of the corpus is therefore sent only once per block.
3. Each bucket returns to each block those of its shingles that also occur in other blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, pmod, xxhash64

from tastemesh.functions.arrow import map_chunks, map_cogroups, map_groups
from tastemesh.llm.batches import (
    Words,
    rebatch_by_bytes,
    map_rows,
    run_start_mask,
    to_python_strings,
    window_hashes,
)
from tastemesh.llm.text import text_of
from tastemesh.runtime.limits import Limits, estimate_task_count

# Shingles are compared by their hashes truncated to this many bits, referred to as tokens.
TOKEN_BITS = 48

_MIN_BUCKETS = 256
_MAX_TOKEN_COUNT = 255
_MEDIAN_FREQUENCY_FACTOR = 4

_PACKED_SCHEMA = "digest binary, doc_id bigint, copies bigint, packed binary"
_CANDIDATE_SCHEMA = """digest binary, doc_id bigint, copies bigint, size bigint, anchor bigint,
                tokens array<bigint>, profile binary"""


def compute_set_digests(documents: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and the 128-bit ``digest`` of its shingle set.

    Rows with a null id or no words are excluded from matching and get a null digest.
    """

    def digest_batches(batches: Iterator[pa.Array]):
        for texts in batches:
            summaries = [
                (len(shingles), _digest(shingles))
                for shingles in _iter_shingle_sets(texts, width)
            ]
            yield {
                "n_shingles": [size for size, _ in summaries],
                "digest": [d for _, d in summaries],
            }

    texts = documents.select("doc_id", "text")
    return map_rows(
        texts, text_of(), digest_batches, "n_shingles bigint, digest binary"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(doc_id IS NULL OR n_shingles = 0, NULL, digest) AS digest",
    )


def find_candidate_sets(
    documents: DataFrame, width: int, threshold_pct: int, shingles: int
) -> DataFrame:
    """Return the distinct sets that share at least ``threshold_pct``% of their shingles with others.

    Args:
        documents: ``doc_id, text``.
        width: Number of words per shingle.
        threshold_pct: Minimum similarity, in percent, for two sets to be linked.
        shingles: Total size of all distinct sets, used to choose the number of blocks.

    Returns:
        Each set's ``digest``, minimum ``doc_id``, number of ``copies`` and ``size``; its shared
        ``tokens`` in ascending order; its ``anchor``, a token that tends to be the same for similar
        sets; and its ``profile``, a digest of its size and shared tokens.
    """
    spark = documents.sparkSession
    n_tasks = estimate_task_count(spark, shingles)
    n_blocks = max(n_tasks, math.ceil(shingles / Limits.of(spark).task_rows))
    packer = _TokenCountPacker(max(n_blocks, _MIN_BUCKETS))

    def deduplicate_and_compress(_, rows: pa.Table):
        texts = rows["text"].combine_chunks()
        by_digest = {}
        compress = zstandard.ZstdCompressor(level=1).compress
        for doc_id, text, shingle_set in zip(
            rows["doc_id"].to_pylist(), texts, _iter_shingle_sets(texts, width)
        ):
            if existing := by_digest.get(digest := _digest(shingle_set)):
                by_digest[digest] = (
                    digest,
                    min(existing[1], doc_id),
                    existing[2] + 1,
                    existing[3],
                )
            elif len(shingle_set):
                by_digest[digest] = (digest, doc_id, 1, compress(text.as_buffer()))
        if by_digest:
            yield dict(
                zip(("digest", "doc_id", "copies", "packed"), zip(*by_digest.values()))
            )

    def count_block_tokens(_, chunks: Iterator[pa.Table]):
        sets = [token_set for chunk in chunks for token_set in _unpack(chunk, width)]
        tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
        remainders, buckets = np.divmod(tokens, packer.buckets)
        yield packer.pack(buckets, remainders, counts)

    def find_shared_tokens(_, chunks: Iterator[pa.Table]):
        block_ids, remainders, counts = packer.unpack(pa.concat_tables(chunks), "block")
        _, token_index, blocks_per_token = np.unique(
            remainders, return_inverse=True, return_counts=True
        )
        is_shared = blocks_per_token[token_index] > 1
        totals = np.bincount(token_index, counts)[token_index[is_shared]]
        yield packer.pack(block_ids[is_shared], remainders[is_shared], totals)

    def select_candidates(_, rows: pa.Table, shared_rows: pa.Table):
        buckets, remainders, totals = packer.unpack(shared_rows, "bucket")
        sets = _unpack(rows, width)
        counts = _token_set_frequencies(
            sets, remainders * packer.buckets + buckets, totals
        )
        selected = [
            i
            for i, c in enumerate(counts)
            if 100 * np.sum(c > 1) >= threshold_pct * len(c)
        ]
        shared_tokens = [
            sets[i][(counts[i] > 1) & run_start_mask(sets[i])] for i in selected
        ]
        sizes = [len(sets[i]) for i in selected]
        if selected:
            yield {
                **{
                    name: rows[name].take(selected)
                    for name in ("digest", "doc_id", "copies")
                },
                "size": sizes,
                "anchor": [_select_anchor(sets[i], counts[i]) for i in selected],
                "tokens": shared_tokens,
                "profile": list(map(_digest, map(np.append, shared_tokens, sizes))),
            }

    texts = documents.select(
        col("doc_id").cast("long"), text_of().alias("text")
    ).dropna()
    # Both consumers of this DataFrame reuse its shuffle, which also deduplicates the sets.
    distinct_sets = (
        map_chunks(texts, [], deduplicate_and_compress, _PACKED_SCHEMA)
        .withColumn("block", pmod(xxhash64("digest"), lit(n_blocks)).cast("int"))
        .repartition(n_tasks, "block")
        .groupBy("block", "digest")
        .agg(F.min("doc_id"), F.sum("copies"), first("packed"))
        .toDF("block", "digest", "doc_id", "copies", "packed")
    )
    token_counts = map_groups(
        distinct_sets, ["block"], count_block_tokens, packer.SCHEMA
    )
    token_counts = token_counts.withColumnRenamed("address", "bucket").repartition(
        n_tasks, "bucket"
    )
    shared_counts = map_groups(
        token_counts, ["bucket"], find_shared_tokens, packer.SCHEMA
    )
    shared_counts = shared_counts.withColumnRenamed("address", "block").repartition(
        n_tasks, "block"
    )
    return map_cogroups(
        distinct_sets, shared_counts, ["block"], select_candidates, _CANDIDATE_SCHEMA
    ).drop("block")


class _TokenCountPacker:
    """Packs tokens and their counts into one row per destination. A token's bucket is implicit."""

    SCHEMA = "address int, remainders binary, counts binary"

    def __init__(self, buckets: int):
        self.buckets = buckets
        self._bytes = math.ceil(((2**TOKEN_BITS - 1) // buckets).bit_length() / 8)

    def pack(
        self, destinations: np.ndarray, remainders: np.ndarray, counts: np.ndarray
    ) -> dict:
        order = np.argsort(
            destinations.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        destinations = destinations[order]
        offsets = np.r_[np.flatnonzero(run_start_mask(destinations)), len(order)]

        def to_binary_array(values: np.ndarray, byte_width: int) -> pa.Array:
            data = (
                values[order]
                .astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, :byte_width]
                .tobytes()
            )
            buffers = [
                None,
                pa.py_buffer((offsets * byte_width).astype(np.int32)),
                pa.py_buffer(data),
            ]
            return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

        return {
            "address": destinations[offsets[:-1]],
            "remainders": to_binary_array(remainders, self._bytes),
            "counts": to_binary_array(np.minimum(counts, _MAX_TOKEN_COUNT), 1),
        }

    def unpack(
        self, rows: pa.Table, source_col: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def concat_bytes(name: str) -> np.ndarray:
            return np.frombuffer(b"".join(to_python_strings(rows[name])), np.uint8)

        counts = concat_bytes("counts")
        padded = np.zeros((len(counts), 8), np.uint8)
        padded[:, : self._bytes] = concat_bytes("remainders").reshape(-1, self._bytes)
        sources = np.repeat(
            rows[source_col].to_numpy(), pc.binary_length(rows["counts"]).to_numpy()
        )
        return sources, padded.view("<i8").ravel(), counts


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    for batch in rebatch_by_bytes([texts]):
        words = Words.of(pc.ascii_lower(batch))
        hashes = words.hashes()
        for word_ids in words.by_text():
            shingles = window_hashes(hashes[word_ids], min(width, len(word_ids)) or 1)
            shingles.sort()
            yield shingles[run_start_mask(shingles)]


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _unpack(rows: pa.Table, width: int) -> list[np.ndarray]:
    """Decompress each packed text and return its tokens."""
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(
        map(decompress, to_python_strings(rows["packed"])), pa.binary()
    ).view(pa.string())
    return [
        (shingles >> (64 - TOKEN_BITS)).view(np.int64)
        for shingles in _iter_shingle_sets(texts, width)
    ]


def _token_set_frequencies(
    sets: list[np.ndarray], shared_tokens: np.ndarray, totals: np.ndarray
) -> list:
    """Count the sets containing each token of each set, using ``totals`` for cross-block tokens."""
    tokens, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    counts[np.searchsorted(tokens, shared_tokens)] = totals
    offsets = np.cumsum([len(token_set) for token_set in sets[:-1]], dtype=int)
    return np.split(np.minimum(counts, _MAX_TOKEN_COUNT)[inverse], offsets)


def _select_anchor(tokens: np.ndarray, counts: np.ndarray) -> int:
    """Return the smallest token whose frequency is close to the set's median frequency.

    This excludes rare edits and common boilerplate, leaving tokens shared with near-duplicates.
    """
    median_count = np.partition(counts, len(counts) // 2)[len(counts) // 2]
    min_count = max(median_count / _MEDIAN_FREQUENCY_FACTOR, min(median_count, 2))
    return int(
        tokens[
            (counts >= min_count) & (counts <= median_count * _MEDIAN_FREQUENCY_FACTOR)
        ][0]
    )
