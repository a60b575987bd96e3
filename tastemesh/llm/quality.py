"""A quality classifier that feeds mean-pooled random-indexing word vectors to a small network.

Random indexing assigns every word a fixed, sparse, random index vector. A word's context vector is
the sum of the index vectors of its neighbors across the corpus, so all vectors are learned in one
unsupervised pass of integer additions. See Sahlgren, *An Introduction to Random Indexing*, 2005.

Each word is represented by both its spelling and its shape, so rare words still get an informative
vector. Both are hashed to slots, which bounds the model size for any corpus. Words that hash to the
same slot share a vector. `TrainingSettings.spelling_slots` sets the number of spelling slots.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct

from tastemesh.functions.arrow import map_groups, to_list_array, to_matrix
from tastemesh.llm.batches import (
    Words,
    rebatch_by_bytes,
    set_max_batch_bytes,
    map_rows,
    to_python_strings,
)
from tastemesh.llm.learning import deterministic_sample, minimize_with_adam
from tastemesh.llm.text import text_of

MIN_QUALITY_SCORE = 0.3

_SHAPE_SLOTS = 2**12
_DIMENSIONS = 64
_NONZEROS = 4
_WINDOW = 2
_SHARDS = 64
_POOLING_BATCH_SIZE = 2**14
_CALIBRATION_FOLD = 5
_INPUT_DIMENSIONS = 2 * _DIMENSIONS + 5


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the word vectors and the network.

    Attributes:
        max_examples: Maximum number of labelled documents, sampled by hash. One fifth is held out
            for temperature calibration. Word vectors are always trained on all documents.
        hidden: Number of units in the hidden layer.
        steps: Number of full-batch optimization steps.
        decay: L2 regularization strength.
        seed: Random seed for the index vectors and the initial weights.
        spelling_slots: Number of hash slots for spellings. Must be a multiple of 64. Each slot
            takes 256 bytes in the model, and twice that in each task that trains vectors.
    """

    max_examples: int = 20_000
    hidden: int = 32
    steps: int = 200
    decay: float = 1e-3
    seed: int = 0
    spelling_slots: int = 2**15


class Network(NamedTuple):
    """A two-layer neural network with input standardization and temperature scaling."""

    center: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, settings: TrainingSettings
    ) -> "Network":
        """Train on rows that are already in random order. With no rows, every prediction is 0.5."""
        n_features = inputs.shape[1]
        n_rows = max(len(labels), 1)
        mean = inputs.sum(axis=0) / n_rows
        std = np.sqrt(((inputs - mean) ** 2).sum(axis=0) / n_rows) + 1e-3
        w1 = np.random.default_rng(settings.seed).normal(
            0, 0.3, (n_features, settings.hidden)
        )
        layers = [w1, np.zeros(settings.hidden), np.zeros(settings.hidden), np.zeros(1)]
        _, b1, w2, b2 = layers
        held_out = np.arange(len(labels)) % _CALIBRATION_FOLD == _CALIBRATION_FOLD - 1
        x_train = _standardize(inputs[~held_out], mean, std)
        y_train = labels[~held_out]

        def compute_gradients() -> list[np.ndarray]:
            hidden = np.maximum(x_train @ w1 + b1, 0)
            logit_grad = (_sigmoid(hidden @ w2 + b2) - y_train) / max(len(y_train), 1)
            hidden_grad = np.outer(logit_grad, w2) * (hidden > 0)
            return [
                x_train.T @ hidden_grad + settings.decay * w1,
                hidden_grad.sum(axis=0),
                hidden.T @ logit_grad + settings.decay * w2,
                logit_grad.sum(keepdims=True),
            ]

        minimize_with_adam(layers, compute_gradients, settings.steps, rate=0.02)
        network = cls(mean, std, layers)
        return network._replace(
            temperature=_fit_temperature(
                network.logits(inputs[held_out]), labels[held_out]
            )
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        w1, b1, w2, b2 = self.layers
        standardized = _standardize(inputs, self.center, self.spread)
        return np.maximum(standardized @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(inputs) / self.temperature)


class QualityModel(NamedTuple):
    """One unit vector per slot (9 MB by default) and the network that scores the pooled vectors."""

    vectors: np.ndarray
    network: Network


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train word vectors on all documents, and the network on a sample of the labelled ones.

    Args:
        documents: ``doc_id, text``, scanned twice. The id is only the join key for the labels.
        labels: ``doc_id`` and ``quality``. Labels other than 0 and 1 are ignored, and the rest are
            averaged per id. With no labels, every non-blank text scores 0.5.
        settings: Hyperparameters, including the sample limit, vector count and network size.
    """
    vectors = learn_word_vectors(documents, settings.seed, settings.spelling_slots)

    def pool_batches(batches: Iterator[pa.Array]):
        return (
            {"inputs": to_list_array(pool_word_vectors(texts, vectors))}
            for texts in rebatch_by_bytes(batches)
        )

    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = broadcast(deterministic_sample(doc_labels, settings.max_examples))
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    pooled = map_rows(texts, text_of(), pool_batches, "inputs array<float>")
    # Duplicate ids can fan out the join, so apply the sample limit again.
    examples = deterministic_sample(
        pooled.select("label", "inputs"), settings.max_examples
    ).toArrow()
    inputs = to_matrix(examples["inputs"]).reshape(len(examples), _INPUT_DIMENSIONS)
    return QualityModel(
        vectors,
        Network.fit(inputs.astype(float), examples["label"].to_numpy(), settings),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed only from the row's full ``text``.

    Null or blank text scores 0. No shuffle is required.

    Duplicate rows are preserved, empty input gives an empty result, and an existing ``score``
    column is replaced.
    """

    def score_batches(batches: Iterator[pa.Array]):
        for texts in rebatch_by_bytes(batches):
            inputs = pool_word_vectors(texts, model.vectors)
            scores = np.where(inputs[:, -1] > 0, model.network.probabilities(inputs), 0)
            # Round because a matrix product's low-order bits depend on a row's position in the batch.
            yield {"score": scores.round(10)}

    return map_rows(documents, text_of(), score_batches, "score double")


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    scored = score_quality(documents.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") >= threshold).select("row.*")


def learn_word_vectors(
    documents: DataFrame,
    seed: int = 0,
    spelling_slots: int = TrainingSettings.spelling_slots,
) -> np.ndarray:
    """Return a unit vector per slot, or zeros for an empty slot. Sums are exact in any order."""
    if spelling_slots < 1 or spelling_slots % _SHARDS:
        raise ValueError(
            f"The number of spelling slots must be a positive multiple of {_SHARDS}."
        )
    n_slots = spelling_slots + _SHAPE_SLOTS
    shard_size = n_slots * _DIMENSIONS // _SHARDS

    def sum_neighbor_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nonzero_dims = np.random.default_rng(seed).integers(
            _DIMENSIONS, size=(_NONZEROS, n_slots)
        )
        nonzero_dims = nonzero_dims.astype(np.uint8)
        sums = np.zeros(n_slots * _DIMENSIONS, np.int64)
        for texts in rebatch_by_bytes(batch[0] for batch in batches):
            for slots, neighbors in _neighbor_pairs(Words.of(texts), spelling_slots):
                row_offsets = slots * _DIMENSIONS
                for i, dimensions in enumerate(nonzero_dims):
                    np.add.at(sums, row_offsets + dimensions.take(neighbors), (-1) ** i)
        shards = {
            "shard": np.arange(_SHARDS),
            "sums": list(map(_pack, np.split(sums, _SHARDS))),
        }
        yield pa.RecordBatch.from_pydict(shards)

    def merge_and_normalize(_, chunks: Iterator[pa.Table]):
        sums = sum(
            _unpack(part, shard_size)
            for chunk in chunks
            for part in to_python_strings(chunk["sums"])
        )
        sums = sums.reshape(-1, _DIMENSIONS)
        unit_vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
        yield {"units": [unit_vectors.astype(np.float32).ravel()]}

    set_max_batch_bytes(documents.sparkSession)
    partial_sums = documents.select(text_of().alias("text")).mapInArrow(
        sum_neighbor_vectors, "shard bigint, sums binary"
    )
    merged = map_groups(
        partial_sums, ["shard"], merge_and_normalize, "units array<float>"
    ).toArrow()
    vectors = np.zeros((_SHARDS, shard_size), np.float32)
    if merged.num_rows:
        vectors[merged["shard"].to_numpy()] = to_matrix(merged["units"])
    return vectors.reshape(n_slots, _DIMENSIONS)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean spelling and shape vectors, word similarity and log word count.

    The similarity features detect repetition. They are the norm of each mean vector and the mean
    cosine similarity of adjacent words.
    """
    words = Words.of(texts)
    slots = np.column_stack(_hash_to_slots(words, len(vectors) - _SHAPE_SLOTS))
    word_counts = np.diff(words.offsets)
    means = np.zeros((len(texts), 2, _DIMENSIONS), np.float32)
    cosines = np.zeros((len(texts), 2), np.float32)
    for mean, cosine, word_ids in zip(means, cosines, words.by_text()):
        for start in range(0, len(word_ids), _POOLING_BATCH_SIZE):
            batch_slots = slots.take(
                word_ids[start : start + _POOLING_BATCH_SIZE + 1], axis=0
            )
            batch_vectors = vectors.take(batch_slots, axis=0)
            mean += batch_vectors[:_POOLING_BATCH_SIZE].sum(axis=0) / len(word_ids)
            cosine += np.einsum(
                "wvd,wvd->v", batch_vectors[1:], batch_vectors[:-1]
            ) / len(word_ids)
    norms = np.linalg.norm(means, axis=2)
    features = [means.reshape(len(texts), -1), norms, cosines, np.log1p(word_counts)]
    return np.column_stack(features).astype(np.float32)


def _hash_to_slots(words: Words, spelling_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling slot and shape slot of each distinct word.

    A word's shape combines its log2 length bucket with the character classes it contains.
    """
    char_classes = np.arange(256)
    for first, last in (b"az", b"AZ", b"09", b"\x80\xff"):
        char_classes[first : last + 1] = first
    class_bits = np.uint64(1) << (
        np.unique(char_classes, return_inverse=True)[1] % 64
    ).astype(np.uint64)
    lengths = pc.binary_length(words.distinct).to_numpy()
    word_bytes = pc.binary_join(to_list_array(words.distinct, [len(lengths)]), "")[
        0
    ].as_buffer()
    word_bytes = np.frombuffer(word_bytes, np.uint8)
    class_masks = np.bitwise_or.reduceat(
        class_bits[word_bytes], np.cumsum(lengths) - lengths
    )
    shapes = class_masks + np.log2(lengths).astype(np.uint64)
    for _ in range(2):
        shapes = (shapes ^ shapes >> 32) * np.uint64(0x9E3779B97F4A7C15)
    return (
        (words.hashes() % spelling_slots).astype(np.intp),
        spelling_slots + ((shapes >> 32) % _SHAPE_SLOTS).astype(np.intp),
    )


def _neighbor_pairs(
    words: Words, spelling_slots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word slots, neighbor slots) for words in the same text and context window."""
    slot_lookups = _hash_to_slots(words, spelling_slots)
    for run in words.runs():
        text_ids = run.owners()
        for distance in range(1, _WINDOW + 1):
            same_text = text_ids[distance:] == text_ids[:-distance]
            left = run.index[:-distance][same_text]
            right = run.index[distance:][same_text]
            for slots in slot_lookups:
                pair = slots.take(left), slots.take(right)
                yield from (pair, pair[::-1])


def _pack(sums: np.ndarray) -> bytes:
    """Compress mostly small integers with zigzag encoding, byte-plane splitting and zstd."""
    byte_planes = ((sums << 1) ^ (sums >> 63)).view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    byte_planes = pa.decompress(packed, 8 * size, "zstd")
    zigzag = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .ravel()
    )
    return (zigzag >> 1) ^ -(zigzag & 1)


def _standardize(inputs: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Standardize inputs, bounding each mean vector so even an outlier weighs like one feature."""
    scaled = (inputs - mean) / std
    scaled[:, : 2 * _DIMENSIONS] = (
        np.tanh(scaled[:, : 2 * _DIMENSIONS]) / _DIMENSIONS**0.5
    )
    return scaled


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples.

    Labels are smoothed as in Platt scaling, to avoid overconfidence when the fold has no errors.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    smoothed = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - smoothed * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))
