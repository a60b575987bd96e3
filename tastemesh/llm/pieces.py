"""SentencePiece encoding and decoding, using a Viterbi search with prefix sharing.

The distinct pre-tokenized words in a batch are sorted, which is equivalent to a depth-first
traversal of their trie. The best path to a trie node depends only on its prefix, so each node is
scored once and each word only needs work for the characters after its common prefix with the
previous word.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks, so their sum
is meaningless. For BPE, a path is the model's encoding if and only if applying the merges to each
adjacent pair of pieces reproduces that pair, so the search allows only those transitions.
"""

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tastemesh.functions.arrow import to_list_array
from tastemesh.llm.batches import (
    Words,
    rebatch_by_bytes,
    iter_strings,
    map_rows,
    spans,
    to_python_strings,
)
from tastemesh.llm.text import text_of
from tastemesh.llm.vocabularies import PIECE_MODEL, read_vocabulary

SPACE_MARKER = "▁"

_MARKED_WORD = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}\n]+|{SPACE_MARKER}+|\n")
_UNKNOWN_PENALTY = 10
_MAX_CACHE_SIZE = 500_000
_DECODE_BATCH_SIZE = 2**20


def encode(
    documents: DataFrame, model: str = PIECE_MODEL, verify: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` and add ``token_ids``. Null or empty text yields no tokens.

    Out-of-vocabulary characters fall back to byte pieces, or to one unknown ID each if the model
    has no byte pieces. Does not shuffle.

    Duplicate rows are preserved, empty input returns an empty result, and existing columns with
    the same name as an output column are overwritten.

    Args:
        documents: DataFrame with a ``text`` column.
        model: Unigram or BPE model file whose pieces don't cross word boundaries.
        verify: Whether to decode the IDs and add a ``round_trip`` column indicating if the result
            matches the input. It is false if normalization changes the text or the text contains
            the space marker U+2581.
    """
    model_proto = read_vocabulary(model)

    def encode_batches(batches: Iterator[pa.Array]):
        processor = SentencePieceProcessor(model_proto=model_proto)
        search = PrefixSearch(processor)
        decoder = _Decoder(processor)

        def pre_tokenize(texts: pa.Array) -> pa.ListArray:
            words = [
                _MARKED_WORD.findall(processor.normalize(text))
                for text in to_python_strings(texts)
            ]
            return pa.array(words, pa.list_(pa.string()))

        for texts in rebatch_by_bytes(batches):
            words, row_offset = Words.of(texts, pre_tokenize), 0
            order = pc.sort_indices(words.distinct)
            encoded_words = search.encode(iter_strings(words.distinct.take(order)))
            rank = np.argsort(order)
            for chunk in words.runs():
                ids_by_word = encoded_words.take(rank[chunk.index])
                ids = pa.ListArray.from_arrays(
                    ids_by_word.offsets.take(chunk.offsets), ids_by_word.values
                )
                columns = {"token_ids": ids}
                if verify:
                    original = texts.slice(row_offset, len(ids)).cast(pa.binary())
                    columns["round_trip"] = pc.equal(decoder.decode(ids), original)
                row_offset += len(ids)
                yield columns

    schema = "token_ids array<int>" + (", round_trip boolean" if verify else "")
    return map_rows(documents, text_of(), encode_batches, schema)


def decode(
    encoded_df: DataFrame, model: str = PIECE_MODEL, into: str = "text"
) -> DataFrame:
    """Decode each row's ``token_ids`` into a text column. Does not shuffle.

    A null list decodes to an empty string, and control IDs are skipped. Null and out-of-range IDs
    decode to the unknown piece. Byte pieces that form invalid UTF-8 become U+FFFD.
    Duplicate rows are preserved, empty input returns an empty result, and the column named by
    ``into`` is overwritten if it exists.
    """
    model_proto = read_vocabulary(model)

    def decode_batches(batches: Iterator[pa.Array]):
        decoder = _Decoder(SentencePieceProcessor(model_proto=model_proto))
        for ids in batches:
            for start, stop in spans(
                ids.value_lengths().to_numpy(), _DECODE_BATCH_SIZE
            ):
                yield {into: decoder.decode(ids[start:stop])}

    ids = coalesce(col("token_ids").cast("array<bigint>"), F.array())
    decoded_df = map_rows(encoded_df, ids, decode_batches, f"`{into}` binary")
    return decoded_df.withColumn(into, make_valid_utf8(col(into).cast("string")))


class _MemoCache(dict):
    """A dict that computes and caches each value on first lookup."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class PrefixSearch:
    """Viterbi search for a single model that reuses work across common word prefixes.

    Attributes:
        scored: The number of trie nodes scored so far.
    """

    def __init__(self, processor: SentencePieceProcessor):
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        regular_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        self._ids = {processor.id_to_piece(i): i for i in regular_ids}
        self._scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        if not all(map(_MARKED_WORD.fullmatch, self._ids)):
            raise ValueError("The model has pieces that reach across words.")
        self._prefixes = {
            piece[:end] for piece in self._ids for end in range(len(piece))
        }
        self._ranked = not _is_unigram(processor)
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._has_bytes = processor.is_byte(self._byte_ids[0])
        self._steps, self._arcs, self._remembered = (
            _MemoCache(self._step),
            _MemoCache(self._arc),
            0,
        )
        self.scored = 0

    def encode(self, words: Iterable[str]) -> pa.ListArray:
        """Return each word's token IDs. Any order works, but sorting maximizes prefix reuse."""
        if self._remembered > _MAX_CACHE_SIZE:
            self._steps, self._arcs, self._remembered = (
                _MemoCache(self._step),
                _MemoCache(self._arc),
                0,
            )
        transitions = self._steps
        is_bpe = self._ranked
        neg_inf = -math.inf
        # One node per character of the current word: (forward score, last piece on the best path,
        # that piece's IDs, backpointer, suffix that can still be extended into a piece).
        path = [root := (0.0, "", (), None, "")]
        reversed_ids = array("i")
        end_offsets = array("i")
        prev_word = ""
        for word in words:
            prefix_len = 0
            for current_char, prev_char in zip(word, prev_word):
                if current_char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            node = path[prefix_len]
            for char in word[prefix_len:]:
                (suffix, arcs), best_score = transitions[node[4] + char], neg_inf
                for start_offset, score, can_follow, piece, ids in arcs:
                    prev_node = path[start_offset]
                    if can_follow[prev_node[1]] and prev_node[0] + score > best_score:
                        best_score = prev_node[0] + score
                        node = (best_score, piece, ids, prev_node, suffix)
                        if is_bpe:
                            break
                path.append(node)
            while node is not root:
                reversed_ids += node[2]
                node = node[3]
            end_offsets.append(len(reversed_ids))
            self.scored += len(word) - prefix_len
            prev_word = word
        end_offsets = np.asarray(end_offsets)
        counts = np.diff(end_offsets, prepend=0)
        forward_order = np.repeat(2 * end_offsets - counts - 1, counts) - np.arange(
            len(reversed_ids)
        )
        return to_list_array(np.asarray(reversed_ids)[forward_order], counts)

    def _step(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix extendable into a piece, and arcs for pieces ending the text."""
        self._remembered += 1
        suffixes = [text[start:] for start in range(len(text))]
        arcs = [
            self._arcs[suffix]
            for suffix in suffixes
            if suffix in self._ids or len(suffix) == 1
        ]
        return (
            next((suffix for suffix in suffixes if suffix in self._prefixes), ""),
            arcs,
        )

    def _arc(self, piece: str) -> tuple:
        """Build a lattice arc: (start offset, score, allowed predecessors, piece, reversed IDs)."""
        byte_ids = [self._byte_ids[byte] for byte in reversed(piece.encode())]
        fallback_ids = byte_ids if self._has_bytes else byte_ids[:1]
        ids = array("i", [self._ids[piece]] if piece in self._ids else fallback_ids)
        can_follow = _MemoCache(lambda prev_piece: self._stay_apart(prev_piece, piece))
        return (
            -len(piece),
            self._scores.get(piece, self._unknown_score),
            can_follow,
            piece,
            ids,
        )

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE re-encodes the joined pair as the same pieces. True for unigram."""
        self._remembered += 1
        if not self._ranked:
            return True
        if prev_piece and prev_piece + piece in self._ids:
            return False
        symbols = list(prev_piece + piece)
        get_rank = self._scores.get
        while len(symbols) > 1:
            ranks = [
                get_rank(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            if (best_rank := max(ranks)) == -math.inf:
                break
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([prev_piece, piece] if prev_piece else [piece])


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library doesn't expose the model type."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


class _Decoder:
    """Vectorized decoder that concatenates piece bytes for a batch of token ID lists."""

    def __init__(self, processor: SentencePieceProcessor):
        def id_to_bytes(i: int) -> bytes:
            if processor.is_byte(i):
                return bytes.fromhex(processor.id_to_piece(i)[3:5])
            if processor.is_control(i) or processor.is_unknown(i):
                return processor.decode([i]).encode()
            return processor.id_to_piece(i).replace(SPACE_MARKER, " ").encode()

        self._size = len(processor)
        self._unknown = processor.unk_id()
        inner_pieces = [id_to_bytes(i) for i in range(self._size)]
        # Strip the dummy prefix that encoding adds to the first piece of a text.
        has_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        leading_pieces = [
            (
                piece[1:]
                if has_dummy_prefix
                and processor.id_to_piece(i).startswith(SPACE_MARKER)
                else piece
            )
            for i, piece in enumerate(inner_pieces)
        ]
        self._spellings = pa.array(inner_pieces + leading_pieces, pa.binary())
        self._shown = np.array([bool(piece) for piece in inner_pieces])

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        lengths = id_lists.value_lengths().to_numpy()
        end_offsets = np.cumsum(lengths)
        visible_indices = np.r_[np.flatnonzero(self._shown[ids]), len(ids)]
        first_visible = visible_indices[
            np.searchsorted(visible_indices, end_offsets - lengths)
        ]
        ids[first_visible[first_visible < end_offsets]] += self._size
        return pc.binary_join(to_list_array(self._spellings.take(ids), lengths), b"")
