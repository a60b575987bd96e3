"""Vocabulary files for public tokenizers, read on the driver and sent to executors with tasks."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MERGES = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file. A bare filename is resolved against ``TOKENIZER_DIR``."""
    if not os.path.dirname(path):
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise FileNotFoundError(
                f"Give the whole path of {path}, or set {TOKENIZER_DIR_ENV_VAR}."
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], path)
    return Path(path).read_bytes()
