"""A small convolutional network over hashed word embeddings, based on Kim (2014)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakequay.llm.batches import (
    iter_chunks,
    hash_values,
    normalize_letters,
    run_starts,
    mix_hashes,
    split_words,
)

FILTER_WIDTHS = (1, 2, 3)

_FILTERS_PER_WIDTH = 8
_EMBEDDING_DIM = 8
_BUCKET_BITS = 19
# Each embedding uses two hashes of the word and two of its stem, which inflected forms share.
_STEM_CHARS = 5
_PADDING = 0
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_POSITIONS_PER_BATCH = 1 << 13
_QUOTES_AND_DASHES = "‘’‚“”„«»‹›¡¿…–—"


@dataclass(frozen=True)
class Tokens:
    """Texts encoded as row indices into ``buckets``. Each text is right-padded for convolution."""

    buckets: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = split_words(normalize_letters(texts))
        codes, vocab = words.encoded()
        vocab = pc.utf8_trim(vocab, _QUOTES_AND_DASHES)
        stems = pc.utf8_slice_codeunits(vocab, 0, _STEM_CHARS).dictionary_encode()
        has_suffix = pc.utf8_length(vocab).to_numpy() > _STEM_CHARS
        stem_hashes = mix_hashes(
            hash_values(stems.dictionary)[stems.indices.to_numpy()] + has_suffix
        )
        hashes32 = np.column_stack([hash_values(vocab), stem_hashes]).view(np.uint32)
        buckets = np.maximum(hashes32 >> (32 - _BUCKET_BITS), _PADDING + 1).astype(
            np.int32
        )
        padded = np.insert(
            codes, np.repeat(words.bounds[1:], _MAX_FILTER_WIDTH), len(vocab)
        )
        bounds = words.bounds + _MAX_FILTER_WIDTH * np.arange(len(words.bounds))
        return cls(
            np.pad(buckets, ((0, 1), (0, 0)), constant_values=_PADDING), padded, bounds
        )

    def text(self, row: int) -> np.ndarray:
        return self.buckets[self.codes[self.bounds[row] : self.bounds[row + 1]]]


def _sliding_windows(vectors: np.ndarray) -> np.ndarray:
    """Flatten each sliding window of ``_MAX_FILTER_WIDTH`` vectors into one row."""
    num_windows = len(vectors) - _MAX_FILTER_WIDTH + 1
    return np.hstack(
        [vectors[offset : offset + num_windows] for offset in range(_MAX_FILTER_WIDTH)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


def _filter_mask() -> np.ndarray:
    """Return a mask that limits each filter to the first ``width`` words of a window."""
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM) < widths[:, None] * _EMBEDDING_DIM
    )


@dataclass(frozen=True)
class TextCnn:
    """Embeddings, one convolutional layer with ReLU and max pooling, and a logistic output."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in buckets.T)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict each text's probability, max pooling over all positions in bounded batches."""
        tokens = Tokens.of(texts)
        vectors = self.embed(tokens.buckets)
        lengths = np.diff(tokens.bounds)
        row_indices = np.repeat(np.arange(len(texts)), lengths)
        # Pool windows that cross into the next text into a dummy row.
        row_indices[
            np.subtract.outer(tokens.bounds[1:], np.arange(1, _MAX_FILTER_WIDTH))
        ] = len(texts)
        pooled = np.full((len(texts) + 1, len(self.filters)), -np.inf, np.float32)
        for start in range(
            0, len(row_indices) - _MAX_FILTER_WIDTH + 1, _POSITIONS_PER_BATCH
        ):
            codes = tokens.codes[
                start : start + _POSITIONS_PER_BATCH + _MAX_FILTER_WIDTH - 1
            ]
            feature_maps = (
                self.filters @ _sliding_windows(vectors.take(codes, axis=0)).T
            )
            batch_rows = row_indices[start : start + feature_maps.shape[1]]
            row_starts = run_starts(batch_rows)
            np.maximum.at(
                pooled,
                batch_rows[row_starts],
                np.maximum.reduceat(feature_maps, row_starts, axis=1).T,
            )
        hidden = np.maximum(pooled[:-1] + self.filter_bias, 0)
        return _sigmoid((hidden * self.weights).sum(axis=1) + self.bias)


def _log_count_ratios(
    examples: list[tuple[Tokens, int]], labels: np.ndarray
) -> np.ndarray:
    """Return a conservative log ratio of positive to negative document frequency per bucket."""
    doc_counts = np.full((2, 1 << _BUCKET_BITS), 0.5, np.float32)
    class_totals = np.ones(2)
    for (tokens, row), label in zip(examples, labels):
        unique_buckets = np.unique(tokens.text(row))
        doc_counts[label, unique_buckets] += 1
        class_totals[label] += len(unique_buckets)
    pos_lower_bound = (
        np.maximum(doc_counts[1] - 1.5 * np.sqrt(doc_counts[1]), 1e-3) / class_totals[1]
    )
    neg_upper_bound = (doc_counts[0] + 1.5 * np.sqrt(doc_counts[0])) / class_totals[0]
    return np.maximum(np.log(pos_lower_bound / neg_upper_bound), 0)


def _init_model(
    log_ratios: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Seed one embedding dimension with log ratios; max pooling alone learns rare words slowly."""
    embeddings = np.zeros((len(log_ratios), _EMBEDDING_DIM), np.float32)
    embeddings[:, 0] = log_ratios / 4
    embeddings[_PADDING] = 0
    mask = _filter_mask()
    filters = (rng.normal(0, 0.1, mask.shape) * mask).astype(np.float32)
    filters[:, 0] += 1
    filter_bias = np.tile(
        np.linspace(0, -1.5, _FILTERS_PER_WIDTH, dtype=np.float32), len(FILTER_WIDTHS)
    )
    prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    weights = np.full(len(filters), 0.1, np.float32)
    return TextCnn(
        embeddings, filters, filter_bias, weights, np.array([prior], np.float32)
    )


def _sgd_step(
    model: TextCnn,
    buckets: np.ndarray,
    label: int,
    learning_rate: float,
    mask: np.ndarray,
) -> None:
    """Apply one gradient descent step on the logistic loss of a single text."""
    windows = _sliding_windows(model.embed(buckets))
    feature_maps = model.filters @ windows.T
    max_positions = feature_maps.argmax(axis=1)
    hidden = np.maximum(feature_maps.max(axis=1) + model.filter_bias, 0)
    output_delta = np.float32(
        learning_rate * (label - _sigmoid(hidden @ model.weights + model.bias)[0])
    )
    filter_delta = output_delta * model.weights * (hidden > 0)
    embedding_delta = (filter_delta[:, None] * model.filters).reshape(
        -1, 1, _EMBEDDING_DIM
    )
    active_buckets = buckets[
        np.add.outer(max_positions, np.arange(_MAX_FILTER_WIDTH)).ravel()
    ]
    np.add.at(
        model.embeddings,
        active_buckets,
        embedding_delta * (active_buckets != _PADDING)[:, :, None],
    )
    model.filters[:] += filter_delta[:, None] * windows[max_positions] * mask
    model.filter_bias[:] += filter_delta
    model.weights[:] += output_delta * hidden
    model.bias[:] += output_delta


def train(
    texts: pa.ChunkedArray,
    labels: np.ndarray,
    epochs: int = 6,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> TextCnn:
    """Fit the network to 0/1 labels. With no positive examples, every text scores low."""
    rng = np.random.default_rng(seed)
    mask = _filter_mask()
    token_chunks = [
        Tokens.of(chunk["text"])
        for chunk in iter_chunks(pa.table({"text": texts}).to_batches())
    ]
    examples = [
        (tokens, row)
        for tokens in token_chunks
        for row in range(len(tokens.bounds) - 1)
    ]
    model = _init_model(_log_count_ratios(examples, labels), labels, rng)
    for epoch in range(epochs):
        for index in rng.permutation(len(examples)):
            tokens, row = examples[index]
            _sgd_step(
                model,
                tokens.text(row),
                labels[index],
                learning_rate / (1 + epoch),
                mask,
            )
    return model
