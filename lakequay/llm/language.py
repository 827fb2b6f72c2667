"""Compression-based language identification using one Zstandard dictionary per language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.llm.batches import (
    byte_lengths,
    normalize_letters,
    make_text_udf,
    split_words,
)
from lakequay.llm.documents import unique_column_name, valid_text
from lakequay.llm.examples import sample_examples, text_sizes

UNDETERMINED = "und"

# Compress in chunks, or back-references within a long text would outweigh dictionary matches.
_PIECE_BYTES = 4096
_ZSTD_PARAMS = {
    "window_log": 19,
    "hash_log": 16,
    "chain_log": 15,
    "search_log": 1,
    "min_match": 7,
}
# Softmax temperature: saving this many compressed bytes makes a language e times as likely.
_BYTES_PER_NAT = 4.0


def _build_dictionary(texts: pa.Array, max_bytes: int) -> bytes:
    """Build a dictionary from the words with the highest document frequency.

    The most frequent words come last, where back-references to them are cheapest.
    """
    words = split_words(normalize_letters(texts))
    codes, vocabulary = words.encoded()
    deduplicated_codes = np.unique((words.rows << 32) | codes).astype(np.int32)
    ranked_words = vocabulary.take(
        np.argsort(-np.bincount(deduplicated_codes), kind="stable")
    )
    word_count = np.searchsorted(
        np.cumsum(byte_lengths(ranked_words) + 1), max_bytes, "right"
    )
    return "".join(
        f"{word} " for word in reversed(ranked_words[:word_count].to_pylist())
    ).encode()


def fit_dictionaries(
    docs: DataFrame,
    dictionary_bytes: int = 32 << 10,
    sample_bytes: int = 1 << 20,
    sample_texts: int = 2000,
    max_languages: int = 200,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` in ``docs``.

    Each of the ``max_languages`` most frequent languages is trained on at most ``sample_texts``
    texts totalling at most ``sample_bytes``. Rows with a null language or no letters are ignored.
    """
    labelled_sizes = text_sizes(docs, "lang").withColumnRenamed("lang", "label")
    examples = sample_examples(
        docs, labelled_sizes, max_languages, sample_texts, sample_bytes
    )
    dictionaries = {}
    for language, _ in Counter(examples["label"].to_pylist()).most_common():
        texts = examples.filter(pc.field("label") == language)["text"].combine_chunks()
        if content := _build_dictionary(texts, dictionary_bytes):
            dictionaries[language] = content
    return dictionaries


def _widen_bytes(data: bytes) -> bytes:
    """Expand each byte to two, so a dictionary match is always cheaper than encoding literals.

    Otherwise short words cost the same either way, and the correct dictionary would save little.
    """
    return (np.frombuffer(data, np.uint8).astype("<u2") * 0x0101 ^ 0x4000).tobytes()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST, **_ZSTD_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        _widen_bytes(content), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def compressed_sizes(texts: pa.Array, dictionaries: Mapping[str, bytes]) -> np.ndarray:
    """Return the compressed byte size of each normalized text (row) per dictionary (column)."""
    words = split_words(normalize_letters(texts))
    data, word_offsets = words.spaced()
    data = _widen_bytes(data)
    text_offsets = (2 * word_offsets[words.bounds]).tolist()
    row_indices, chunks = [], []
    for row in range(len(texts)):
        for start in range(text_offsets[row], text_offsets[row + 1], _PIECE_BYTES):
            row_indices.append(row)
            chunks.append(
                data[start : min(start + _PIECE_BYTES, text_offsets[row + 1])]
            )
    sizes = np.zeros((len(texts), len(dictionaries)))
    for column, content in enumerate(dictionaries.values()):
        compress = _build_compressor(content).compress
        np.add.at(
            sizes[:, column], row_indices, [len(compress(chunk)) for chunk in chunks]
        )
    return sizes


def _classify(texts: pa.Array, dictionaries: Mapping[str, bytes]) -> dict:
    languages = np.array([*dictionaries, UNDETERMINED])
    best_index = np.full(len(texts), len(dictionaries))
    score = np.zeros(len(texts))
    margin = np.zeros(len(texts))
    if dictionaries:
        rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        sizes = compressed_sizes(texts.take(rows_with_letters), dictionaries)
        size_deltas = np.sort(sizes - sizes.min(axis=1, keepdims=True))
        best_index[rows_with_letters] = sizes.argmin(axis=1)
        score[rows_with_letters] = 1 / np.exp(-size_deltas / _BYTES_PER_NAT).sum(axis=1)
        margin[rows_with_letters] = (
            size_deltas[:, 1] / sizes.min(axis=1) if len(dictionaries) > 1 else 1
        )
    return {
        "best": pa.array(languages[best_index], pa.string()),
        "score": score,
        "margin": margin,
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.03,
    output: str = "language",
) -> DataFrame:
    """Assign each text the language whose dictionary compresses it best, without a shuffle.

    The ``output`` struct holds the ``best`` language, its confidence ``score`` from 0 to 1, and the
    relative ``margin`` in compressed size to the runner-up. ``accepted`` is the best language, or
    null if the margin is below ``min_margin``. Ties go to the first language in ``dictionaries``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if there are no
    dictionaries. The prediction depends only on the row's text. Other columns pass through, and an
    empty input produces an empty result.
    """
    prediction_col = unique_column_name(docs, "choice")
    classify_udf = make_text_udf(
        lambda texts: _classify(texts, dictionaries),
        "best string, score double, margin double",
    )
    prediction = F.col(prediction_col)
    is_confident = (prediction["margin"] >= min_margin) & (prediction["score"] > 0)
    result = prediction.withField("accepted", F.when(is_confident, prediction["best"]))
    return (
        docs.withColumn(prediction_col, classify_udf(valid_text()))
        .withColumn(output, result)
        .drop(prediction_col)
    )
