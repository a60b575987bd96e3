"""A common interface for different tokenizer formats that maps each token ID to its bytes."""

import json
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from tastemesh.llm.byte_pairs import BytePairCodec, read_ranks
from tastemesh.llm.pieces import SPACE_MARKER
from tastemesh.llm.vocabularies import read_vocabulary

Encoder = Callable[[Sequence[str]], list[list[int]]]

_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")


class ByteTokenizer(NamedTuple):
    """A serializable tokenizer that can be sent to executors.

    Attributes:
        spellings: The bytes of each token, indexed by token ID.
        start: Factory for an encoder that maps space-prefixed words to token IDs.
    """

    spellings: list[bytes]
    start: Callable[[], Encoder]

    @classmethod
    def load(cls, path: str) -> "ByteTokenizer":
        """Load a SentencePiece ``.model``, a ``.tiktoken`` file or a byte-level BPE ``.json``.

        Text is encoded word by word, so tokenizers whose tokens can span words are rejected.
        """
        content = read_vocabulary(path)
        if path.endswith(".model"):
            return cls._of_pieces(content)
        ranks = (
            read_ranks(content)
            if path.endswith(".tiktoken")
            else _ranks_from_merges(content)
        )
        rank_to_token = {rank: token for token, rank in ranks.items()}
        token_bytes = [
            rank_to_token.get(rank, b"") for rank in range(max(rank_to_token) + 1)
        ]

        def create_encoder() -> Encoder:
            return BytePairCodec(
                {token: i for i, token in enumerate(token_bytes) if token}
            ).encode_all

        return cls(token_bytes, create_encoder)

    def widths(self) -> np.ndarray:
        """Return the byte length of each token, indexed by token ID."""
        return np.fromiter(map(len, self.spellings), np.int32)

    @classmethod
    def _of_pieces(cls, content: bytes) -> "ByteTokenizer":
        model = SentencePieceProcessor(model_proto=content)
        pieces = model.id_to_piece(list(range(len(model))))
        if any(map(_CROSS_WORD_PATTERN.search, pieces)):
            raise ValueError("The model has pieces that reach across words.")
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(i)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for i, piece in enumerate(pieces)
        ]
        dummy_prefix_len = int(model.normalize("a").startswith(SPACE_MARKER))

        def create_encoder() -> Encoder:
            processor = SentencePieceProcessor(model_proto=content)
            return lambda words: processor.encode(
                [word[dummy_prefix_len:] for word in words], num_threads=1
            )

        return cls(token_bytes, create_encoder)


def _ranks_from_merges(content: bytes) -> dict[bytes, int]:
    """Build a token-to-rank mapping from a BPE JSON file. Token IDs must increase in merge order.

    The IDs can then be used as ranks. Merging by rank is several times faster than by pair lookup.
    """
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config.get("normalizer") or not is_byte_level or "merges" not in model:
        raise ValueError(
            "Only byte-level BPE without a normalizer is read from a .json file."
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merged_tokens = list(map("".join, pairs))
    vocab = model["vocab"]
    byte_decoder = _build_byte_decoder()
    if np.any(np.diff([vocab[token] for token in merged_tokens]) <= 0):
        raise ValueError(
            "The ids of the vocabulary don't follow the order of its merges."
        )
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points to bytes. Space and non-printable bytes start at U+0100."""
    escaped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256) if byte not in escaped} | dict(
        enumerate(escaped, 256)
    )
