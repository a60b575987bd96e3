"""Quality rules based on word counts, repetition and the fertility of public tokenizers.

Tokenizers need few tokens for ordinary prose and many for junk. Typical values vary by language and
script, so each has its own rejection bands. Fixed outer bands always apply and corpus medians can
only narrow them, so a low-quality corpus can't loosen the thresholds beyond those limits.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    lit,
    log2,
    median,
    size,
    split,
    struct,
    try_divide,
    when,
)
from sentencepiece import SentencePieceProcessor

from tastemesh.llm.batches import (
    Words,
    rebatch_by_bytes,
    first_match,
    map_rows,
    encode_words,
    window_hashes,
)
from tastemesh.llm.byte_pairs import BytePairCodec, read_ranks
from tastemesh.llm.text import WORD, nested_literal, count_matches, let, text_of
from tastemesh.llm.vocabularies import MULTILINGUAL_RANKS, PIECE_MODEL, read_vocabulary
from tastemesh.operators.joins import lookup_join
from tastemesh.runtime.scratch import materialize

VOCABULARIES = (PIECE_MODEL, MULTILINGUAL_RANKS)
SCRIPTS = """
    Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Hangul Hiragana Katakana Han
""".split()

# Minimum characters per token and maximum byte-fallback share of prose with the default
# vocabularies. Keyed by script, with stricter limits for the best-covered languages.
OUTER_BANDS = {
    "Latin": (1.2, 0.25),
    "Cyrillic": (1.25, 0.25),
    "Greek": (0.95, 0.15),
    "Arabic": (0.95, 0.2),
    "Hebrew": (0.97, 0.15),
    "Devanagari": (0.6, 0.55),
    "Bengali": (0.48, 0.7),
    "Tamil": (0.72, 0.35),
    "Thai": (0.72, 0.3),
    "Hangul": (0.52, 0.7),
    "Hiragana": (0.55, 0.55),
    "Katakana": (0.55, 0.55),
    "Han": (0.48, 0.65),
    "Unlisted": (0.25, 1.0),
    "Other": (1.6, 0.25),
    **{
        f"Latin/{lang}": (1.6, 0.25)
        for lang in ("de", "en", "es", "fr", "it", "nl", "pt")
    },
}

_REPEAT_WORDS = 8
_EVENNESS_TOKENS = 400
_METRIC_COLUMNS = ("chars_per_token", "fallback_share", "evenness")
_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_repeat_words bigint, script string,
               n_tokens double, fallback_share double, token_entropy double"""


@dataclass(frozen=True)
class FilterRules:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: Minimum word count (a base rule).
        max_repeat_percent: Maximum percentage of words in repeated passages (a base rule).
        chars_per_token: Accepted range of characters per token, as multiples of the median.
        fallback_margin: Maximum amount by which the byte-fallback share may exceed the median.
        min_evenness: Minimum evenness, as a multiple of the median.
        outer_bands: Fixed limits as in `OUTER_BANDS`. Custom vocabularies need their own limits.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    chars_per_token: tuple[float, float] = (0.8, 2.0)
    fallback_margin: float = 0.1
    min_evenness: float = 0.93
    outer_bands: Mapping[str, tuple[float, float]] = field(
        default_factory=OUTER_BANDS.copy
    )


def apply_rules(
    documents: DataFrame,
    rules: FilterRules = FilterRules(),
    vocabularies: Sequence[str] = VOCABULARIES,
) -> DataFrame:
    """Check each document against the base rules, then the bands for its language and script.

    Medians are computed over all documents that pass the base rules and the outer bands, including
    duplicate rows. Documents with a null ``lang`` are evaluated by script alone. Null or blank text
    fails the base rules, and empty input gives an empty result. Only the metrics are materialized
    and shuffled, never the text.

    Args:
        documents: ``doc_id, lang, text``. Other columns are ignored.
        rules: Rejection thresholds.
        vocabularies: SentencePiece ``.model`` and ``.tiktoken`` files.

    Returns:
        The `add_text_metrics` columns, ``base_failed``, ``kept`` and any rejection ``reason``.
    """
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics = add_text_metrics(
        documents.select("doc_id", "lang", "text"), vocabularies
    ).drop("text")
    metrics = materialize(metrics.withColumn("base_failed", too_short | too_repetitive))
    # A struct join key is null-safe: unlike bare nulls, null fields compare equal.
    keyed = metrics.withColumn("band", struct("lang", "script"))
    # Rounding leaves a few thousand distinct values, whose counts give the exact median.
    medians = [
        median(F.round(name, 3)).alias(f"usual_{name}") for name in _METRIC_COLUMNS
    ]
    chars_per_token, fallback, evenness = map(col, _METRIC_COLUMNS)
    limits = nested_literal(dict(rules.outer_bands), "map<string, array<double>>")
    candidate_bands = (
        limits[key] for key in (concat_ws("/", "script", "lang"), col("script"))
    )
    outer_band = coalesce(*candidate_bands, lit([0.0, 1.0]))
    high_fertility = chars_per_token < outer_band[0]
    high_fallback = F.round(fallback, 9) > outer_band[1]
    valid = keyed.filter(~(col("base_failed") | high_fertility | high_fallback))
    band_medians = valid.groupBy("band").agg(*medians)

    median_chars, median_fallback, median_evenness = (
        col(f"usual_{n}") for n in _METRIC_COLUMNS
    )
    min_chars, max_chars = (
        median_chars * multiple for multiple in rules.chars_per_token
    )
    reason = (
        when(too_short, "too_short")
        .when(too_repetitive, "repeated_passages")
        .when(
            high_fallback | (fallback > median_fallback + rules.fallback_margin),
            "byte_fallback",
        )
        .when(
            high_fertility | ~chars_per_token.between(min_chars, max_chars),
            "chars_per_token",
        )
        .when(evenness < median_evenness * rules.min_evenness, "token_entropy")
    )
    joined = lookup_join(keyed, band_medians, ["band"], "left")
    return joined.select(
        *metrics.columns, reason.isNull().alias("kept"), reason.alias("reason")
    )


def add_text_metrics(
    documents: DataFrame, vocabularies: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Add metrics computed over each full ``text``. Without words, counts are 0 and ratios null.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``script``: the dominant script, detected per word and weighted by length. It is ``Unlisted``
      for letters outside `SCRIPTS`, and ``Other`` for text without letters.
    - ``n_tokens``, ``fallback_share`` and ``token_entropy`` in bits, each averaged over the
      vocabularies. Words are tokenized individually, so whitespace adds no tokens.
    - ``chars_per_token``, and ``evenness``: entropy relative to that attainable at the token count.

    Existing columns with these names are replaced, and duplicate rows are preserved.
    """
    if not vocabularies:
        raise ValueError("At least one vocabulary is needed.")
    files = [
        (path.endswith(".tiktoken"), read_vocabulary(path)) for path in vocabularies
    ]

    def kernel(batches: Iterator[pa.Array]):
        tokenizers = [
            _ranks(content) if is_tiktoken else _load_sentencepiece(content)
            for is_tiktoken, content in files
        ]
        for texts in rebatch_by_bytes(batches):
            yield from _compute_metrics(Words.of(texts), tokenizers)

    lines = F.filter(split(text_of(), "\n"), lambda line: line.rlike(WORD))
    with_counts = documents.withColumns(
        {
            "n_symbols": count_matches(text_of(), "[#*$%&|<>]"),
            "n_dup_lines": let(lines, _count_duplicates).cast("long"),
        }
    )
    n_tokens = col("n_tokens")
    max_entropy = log2(1 + n_tokens * _EVENNESS_TOKENS / (n_tokens + _EVENNESS_TOKENS))
    return map_rows(with_counts, text_of(), kernel, _METRICS_SCHEMA).withColumns(
        {
            "chars_per_token": try_divide("word_chars", n_tokens),
            "fallback_share": when(n_tokens > 0, col("fallback_share")),
            "evenness": try_divide("token_entropy", max_entropy),
        }
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


class _Tokenizer(NamedTuple):
    """A word encoder and a mask of its fallback (partial-character or unknown) token ids."""

    encode: Callable[[Sequence[str]], list[list[int]]]
    is_fallback: np.ndarray


def _load_sentencepiece(content: bytes) -> _Tokenizer:
    processor = SentencePieceProcessor(model_proto=content)
    is_fallback = [
        processor.is_byte(i) or processor.is_unknown(i) for i in range(len(processor))
    ]
    return _Tokenizer(
        lambda words: processor.encode(list(words), num_threads=1),
        np.array(is_fallback),
    )


def _ranks(content: bytes) -> _Tokenizer:
    ranks = read_ranks(content)
    codec = BytePairCodec(ranks)
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    is_fallback[
        [rank for token, rank in ranks.items() if "�" in token.decode(errors="replace")]
    ] = 1
    return _Tokenizer(
        lambda words: codec.encode_all([f" {word}" for word in words]), is_fallback
    )


def _compute_metrics(words: Words, tokenizers: Sequence[_Tokenizer]) -> Iterator[dict]:
    hashes = words.hashes()
    lengths = pc.utf8_length(words.distinct).to_numpy()
    script_names = np.array(["Other", *SCRIPTS, "Unlisted"])
    script_ids = first_match(
        words.distinct, [rf"\p{{{script}}}" for script in (*SCRIPTS, "L")]
    )
    encodings = [
        encode_words(words.distinct, tokenizer.encode) for tokenizer in tokenizers
    ]
    for chunk in words.runs():
        word_counts = np.diff(chunk.offsets)
        keys = chunk.owners() * len(script_names) + script_ids[chunk.index]
        char_counts = np.bincount(
            keys, lengths[chunk.index], len(word_counts) * len(script_names)
        )
        char_counts = char_counts.reshape(len(word_counts), -1).astype(np.int64)
        script_chars = char_counts * (script_names != "Other")
        token_metrics = [
            _compute_token_metrics(chunk, e, t.is_fallback)
            for e, t in zip(encodings, tokenizers)
        ]
        n_tokens, fallback, entropy = np.mean(token_metrics, axis=0).T
        yield {
            "n_words": word_counts,
            "word_chars": char_counts.sum(axis=1),
            "n_repeat_words": [
                _count_repeated_words(hashes[index]) for index in chunk.by_text()
            ],
            "script": script_names[script_chars.argmax(axis=1)],
            "n_tokens": n_tokens,
            "fallback_share": fallback,
            "token_entropy": entropy,
        }


def _compute_token_metrics(
    chunk: Words, encoding: pa.ListArray, is_fallback: np.ndarray
) -> np.ndarray:
    """Return the token count, byte-fallback share and token entropy of each text."""
    word_tokens = encoding.take(chunk.index)
    n_texts = len(chunk.offsets) - 1
    totals = np.diff(word_tokens.offsets.to_numpy()[chunk.offsets])
    keys = (
        np.repeat(np.arange(n_texts) * len(is_fallback), totals)
        + word_tokens.values.to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_ids, token_ids = np.divmod(keys, len(is_fallback))
    probs = counts / totals[text_ids]
    fallback = np.bincount(text_ids, probs * is_fallback[token_ids], n_texts)
    return np.column_stack(
        [totals, fallback, np.bincount(text_ids, -probs * np.log2(probs), n_texts)]
    )


def _count_repeated_words(hashes: np.ndarray) -> int:
    ngrams = window_hashes(hashes, _REPEAT_WORDS)
    sorted_ngrams = np.sort(ngrams)
    repeated = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(
        repeated.take(repeated.searchsorted(ngrams), mode="clip") == ngrams
    )
    return int(np.minimum(np.diff(starts), _REPEAT_WORDS).sum()) + _REPEAT_WORDS
