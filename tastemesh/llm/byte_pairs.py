"""Byte-level BPE encoding and decoding to raw bytes, using tiktoken and a local rank file.

tiktoken pre-tokenizes text with a regex and applies merges to each match independently. Text can
therefore be split in advance at any guaranteed match boundary that doesn't depend on what follows.
Splitting before spaces lets a batch encode each distinct word once. Splitting long segments without
spaces keeps tiktoken from running out of memory or overflowing its regex engine's stack.
"""

import base64
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemesh.llm.batches import (
    Words,
    rebatch_by_bytes,
    map_rows,
    pack,
    encode_words,
    unpack,
)
from tastemesh.llm.text import text_of
from tastemesh.llm.vocabularies import BYTE_RANKS, read_vocabulary

# Pre-tokenization regex that the byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters with the Unicode White_Space property, matched by \s in the split pattern.
_WHITESPACE = "\t-\r \x85\xa0  -     　"
# ASCII punctuation, plus the Chinese and Japanese commas and full stop.
_PUNCTUATION = r"!-/:-@\[-`{-~、，。"
# A match never crosses from non-whitespace to whitespace, or from a letter or digit to punctuation.
_SAFE_SPLIT_PATTERN = re.compile(
    rf"[^{_WHITESPACE}](?=[{_WHITESPACE}])|[^\W_](?=[{_PUNCTUATION}])"
)
_PART_CHARS = 2**14
_DECODE_BATCH_SIZE = 2**16
_REPLACEMENT_CHAR = "�"


def encode(
    documents: DataFrame,
    ranks_path: str = BYTE_RANKS,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` matching tiktoken's output for each full ``text``, without a shuffle.

    Special token strings are treated as plain text. Null or empty texts produce no ids, and long
    texts are never truncated. Duplicate rows are preserved, empty input returns an empty result,
    and output columns overwrite existing columns of the same name.

    Args:
        documents: DataFrame with a ``text`` column.
        ranks_path: Path to a ``.tiktoken`` file compatible with `SPLIT_PATTERN`.
        packed: Return the ids as concatenated little-endian 32-bit integers (the training shard
            format) instead of an array.
        round_trip: Also add ``decoded``, as `decode` would, without a second pass through Python.
    """
    content = _read_validated(ranks_path)

    def kernel(batches: Iterator[pa.Array]):
        codec = BytePairCodec(read_ranks(content))
        for texts in rebatch_by_bytes(batches):
            words = Words.of(texts, spaced_words)
            ids_by_word = encode_words(words.distinct, codec.encode_all)
            for sub_batch in words.runs():
                ids = sub_batch.joined(ids_by_word)
                decoded = {"decoded": codec.decode_all(ids)} if round_trip else {}
                yield {"token_ids": pack(ids) if packed else ids, **decoded}

    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded binary" * round_trip
    )
    return map_rows(documents, text_of(), kernel, schema)


def decode(
    encoded_df: DataFrame, ranks_path: str = BYTE_RANKS, into: str = "decoded"
) -> DataFrame:
    """Decode packed or array ``token_ids`` into a binary column, without a shuffle.

    Raw bytes are returned because a token sequence may start or end inside a multi-byte character.
    Null or empty lists decode to empty bytes. Null or out-of-vocabulary ids decode to the bytes of
    U+FFFD. Duplicate rows are preserved, empty input returns an empty result, and an existing
    column with the name given by ``into`` is overwritten.
    """
    content = _read_validated(ranks_path)
    is_packed = encoded_df.select("token_ids").dtypes[0][1] == "binary"

    def kernel(batches: Iterator[pa.Array]):
        codec = BytePairCodec(read_ranks(content))
        for ids in batches:
            yield {into: codec.decode_all(unpack(ids) if is_packed else ids)}

    ids = col("token_ids").try_cast("binary" if is_packed else "array<int>")
    return map_rows(encoded_df, ids, kernel, f"`{into}` binary")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file into a token-to-id mapping. Lower ids merge first."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def spaced_words(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space that follows a non-whitespace character.

    Texts must not be null. The split is lossless and zero-copy. A single trailing space stays
    attached to the last word.
    """
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8, bounds[-1])
    spaces = bounds[0] + np.flatnonzero(data[bounds[0] :] == ord(" "))
    follows_word = ~_WHITESPACE_SUFFIX_TABLE[
        data.take(spaces - 2, mode="clip"), data[spaces - 1]
    ]
    is_interior = np.isin(spaces, np.r_[bounds, bounds - 1], invert=True)
    word_offsets = np.sort(
        np.r_[bounds, spaces[follows_word & is_interior]].astype(np.int32),
        kind="stable",
    )
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return pa.ListArray.from_arrays(
        word_offsets.searchsorted(bounds).astype(np.int32), words
    )


class BytePairCodec:
    """A tiktoken encoder and decoder for the given ranks that safely handles texts of any length."""

    def __init__(self, ranks: Mapping[bytes, int], part_chars: int = _PART_CHARS):
        self._ranks, self._part_chars = ranks, part_chars
        vocab_ids = np.fromiter(ranks.values(), np.int32)
        self._known_id = np.full(vocab_ids.max() + 2, vocab_ids.max() + 1)
        self._known_id[vocab_ids] = vocab_ids
        # This special token is only used for decoding. Ordinary encoding never emits it.
        encoding = _build_encoding(
            ranks, SPLIT_PATTERN, {_REPLACEMENT_CHAR: int(self._known_id[-1])}
        )
        self._encode = encoding.encode_ordinary
        self._to_bytes = encoding.decode_bytes
        whitespace_run = f"[{_WHITESPACE}]{{{part_chars},}}"
        self._long_blank = re.compile(
            f"(?<![{_WHITESPACE}])({whitespace_run})(?![^{_WHITESPACE}])"
        )

    def encode_all(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode each text as a list of token ids."""
        max_chars = self._part_chars
        encode_text = self._encode
        return [
            encode_text(text) if len(text) <= max_chars else self._in_parts(text)
            for text in texts
        ]

    def decode_all(self, id_lists: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to bytes."""
        raw_ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = self._known_id[raw_ids.clip(-1, len(self._known_id) - 1)]
        ends = np.cumsum(id_lists.value_lengths().fill_null(0)).tolist()
        return [self._decode(ids[start:stop]) for start, stop in pairwise([0, *ends])]

    def _decode(self, ids: np.ndarray) -> bytes:
        starts = range(0, len(ids), _DECODE_BATCH_SIZE)
        return b"".join(
            self._to_bytes(ids[i : i + _DECODE_BATCH_SIZE].tolist()) for i in starts
        )

    def _in_parts(self, text: str) -> list[int]:
        ids = []
        for index, segment in enumerate(self._long_blank.split(text)):
            if index % 2:
                ids += self._blank_encoding.encode_ordinary(segment)
                continue
            start = 0
            while boundary := _SAFE_SPLIT_PATTERN.search(
                segment, start + self._part_chars
            ):
                ids += self._encode(segment[start : boundary.end()])
                start = boundary.end()
            ids += self._encode(segment[start:])
        return ids

    @cached_property
    def _blank_encoding(self) -> tiktoken.Encoding:
        """Encoding that matches a whole whitespace run, avoiding the lookahead's stack usage."""
        return _build_encoding(self._ranks, r"\s+")


def _build_encoding(
    ranks: Mapping[bytes, int],
    pattern: str,
    special_tokens: Mapping[str, int] | None = None,
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks",
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens or {},
    )


def _read_validated(path: str) -> bytes:
    content = read_vocabulary(path)
    if sum(len(token) == 1 for token in read_ranks(content)) < 256:
        raise ValueError(
            f"{path} lacks some single bytes, so it can't encode every text."
        )
    return content


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for char in re.findall(
        f"[{_WHITESPACE}]", "".join(map(chr, range(ord(_WHITESPACE[-1]) + 1)))
    ):
        *leading, last = char.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()
