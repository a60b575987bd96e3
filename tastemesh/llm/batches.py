"""Run NumPy kernels over batches of whole texts inside Spark tasks.

Batches are dictionary-encoded as their distinct words plus an index for each occurrence, so
expensive work such as hashing or tokenizing runs once per distinct word in a batch.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tastemesh.functions.arrow import to_list_array
from tastemesh.llm.text import with_struct_fields

# Takes a task's input batches and yields the output columns for every row, in input order.
Kernel = Callable[[Iterator[pa.Array]], Iterable[Mapping[str, object]]]

BATCH_BYTES = 14 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPLIT_BYTES = 2**20
_RUN_WORDS = 100_000
_CONVERSION_BATCH_SIZE = 10_000
_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def set_max_batch_bytes(spark: SparkSession, max_bytes: int = BATCH_BYTES) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, max_bytes)


def map_rows(df: DataFrame, column: Column, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to one column and add the output columns defined by ``schema``."""
    set_max_batch_bytes(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in kernel(batches):
            arrays = [pa.array(columns[field.name], field.type) for field in fields]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(df, arrow_udf(apply_kernel, return_type)(column))


def spans(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges with a total weight of at most ``limit`` plus one row."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(weights)])


def rebatch_by_bytes(
    batches: Iterable[pa.Array], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Slice batches to about ``target_bytes`` each, without splitting individual texts."""
    for texts in batches:
        for start, stop in spans(pc.binary_length(texts).to_numpy(), target_bytes):
            yield texts[start:stop]


def to_python_strings(values: pa.Array) -> np.ndarray:
    """Convert an Arrow string array to a NumPy array of Python strings."""
    return values.to_numpy(zero_copy_only=False)


def iter_strings(values: pa.Array) -> Iterator:
    """Iterate over strings, calling `to_python_strings` in small batches to limit memory use."""
    starts = range(0, len(values), _CONVERSION_BATCH_SIZE)
    return chain.from_iterable(
        to_python_strings(values.slice(i, _CONVERSION_BATCH_SIZE)) for i in starts
    )


def encode_words(
    words: pa.Array, encode: Callable[[Sequence[str]], list[list[int]]]
) -> pa.ListArray:
    """Return the token ids of each word, calling the tokenizer in small batches."""
    batches = chain([()], batched(iter_strings(words), _CONVERSION_BATCH_SIZE))
    return pa.concat_arrays(
        [pa.array(encode(batch), pa.list_(pa.int32())) for batch in batches]
    )


def pack(lists: pa.ListArray) -> pa.BinaryArray:
    """Serialize int32 lists as little-endian bytes, which are very cheap for the JVM to transfer."""
    values = lists.flatten().to_numpy().astype("<i4", copy=False)
    offsets = pa.array(4 * np.r_[0, np.cumsum(lists.value_lengths())], pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def unpack(packed: pa.Array) -> pa.ListArray:
    """Deserialize `pack` output. Nulls become empty lists and a truncated last integer is dropped."""
    trimmed = [
        content[: len(content) // 4 * 4]
        for content in to_python_strings(packed.fill_null(b""))
    ]
    lengths = np.fromiter(map(len, trimmed), np.int64) // 4
    return to_list_array(np.frombuffer(b"".join(trimmed), "<i4"), lengths)


def first_match(values: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    """Return the 1-based index of the first pattern found in each string, or 0 if none match."""
    result = np.zeros(len(values), np.int16)
    unmatched = np.arange(len(values))
    for index, pattern in enumerate(patterns, 1):
        is_match = np.asarray(pc.match_substring_regex(values, pattern))
        result[unmatched[is_match]] = index
        unmatched = unmatched[~is_match]
        values = values.filter(~is_match)
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` word hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    result = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        result += hashes[offset : offset + n_windows]
        result *= _WINDOW_MULTIPLIER
    return result


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        distinct: The unique words.
        index: Index into ``distinct`` for each word occurrence, in text order.
        offsets: Start offset of each text in ``index``, followed by the final end offset.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split: Callable[[pa.Array], pa.ListArray] | None = None
    ) -> "Words":
        """Split texts on whitespace or with ``split``. Requires at least one text and no nulls."""
        encoded, word_counts = [], [[0]]
        for batch in rebatch_by_bytes([texts], _SPLIT_BYTES):
            parts = (split or pc.ascii_split_whitespace)(batch)
            is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
            encoded.append(parts.flatten().filter(is_word).dictionary_encode())
            word_counts.append(np.diff(np.r_[0, np.cumsum(is_word)][parts.offsets]))
        chunks = pa.chunked_array(encoded).unify_dictionaries().chunks
        index = np.concatenate([chunk.indices for chunk in chunks])
        words = cls(chunks[0].dictionary, index, np.cumsum(np.concatenate(word_counts)))
        del encoded, chunks, parts
        pa.default_memory_pool().release_unused()
        return words

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        encoded = iter_strings(self.distinct.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(self.distinct)
        )

    def owners(self) -> np.ndarray:
        """Return the position of the source text for each entry in ``index``."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def by_text(self) -> Iterator[np.ndarray]:
        """Yield the slice of ``index`` for each text."""
        return (
            self.index[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def joined(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text in word order."""
        by_word = lists.take(self.index)
        return pa.ListArray.from_arrays(
            by_word.offsets.take(self.offsets), by_word.values
        )

    def runs(self) -> Iterator["Words"]:
        """Yield smaller batches of texts, for operations that allocate several values per word."""
        for start, stop in spans(np.diff(self.offsets), _RUN_WORDS):
            offsets = self.offsets[start : stop + 1]
            yield Words(
                self.distinct,
                self.index[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )
