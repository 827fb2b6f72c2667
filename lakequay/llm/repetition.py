"""Quality rules that flag short or repetitive texts, using a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.llm import batches as vectors
from lakequay.llm.documents import text, unique_column_name

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
    "longest_repeat",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the length and repetition rules.

    A repeat is a sequence of at least ``min_repeat_words`` words that occurs more than once in a
    text. The base rules require ``min_words`` words and cap the percentage of words in repeats. The
    additional rules cap the percentage of characters in repeats and the longest repeat, in words.
    """

    min_repeat_words: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_repeat_char_percent: int = 20
    max_longest_repeat: int = 250


def build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) with its predecessor.

    The last token must be a unique sentinel. Uses prefix doubling, sorting only the suffixes that
    are still tied in each round. LCP lengths are then computed from the per-round ranks by binary
    lifting.
    """
    suffix_array = np.arange(len(tokens))
    rank = np.zeros(len(tokens), np.int32)
    tied = suffix_array.copy()
    keys = tokens
    rank_levels = []
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied[sort_order]]
        starts = vectors.run_starts(keys[sort_order])
        sizes = np.diff(starts, append=len(tied))
        rank[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = (rank[suffix_array[tied]].astype(np.int64) << 32) | rank[
            suffix_array[tied] + (1 << len(rank_levels))
        ]
        rank_levels.append(rank.copy())

    lcp = np.zeros(len(tokens), np.int64)
    match_indices = (
        np.flatnonzero(tokens[suffix_array[1:]] == tokens[suffix_array[:-1]]) + 1
    )
    pos = suffix_array[match_indices]
    prev_pos = suffix_array[match_indices - 1]
    for level in reversed(range(len(rank_levels) - 1)):
        step = (rank_levels[level][pos] == rank_levels[level][prev_pos]).astype(
            np.int64
        ) << level
        pos, prev_pos = pos + step, prev_pos + step
    lcp[match_indices] = pos - suffix_array[match_indices]
    return suffix_array, lcp


def find_maximal_repeats(
    words: vectors.TextSegments, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each within-text repeat not contained in a longer one."""
    word_ids, vocabulary = words.encoded()
    rows = words.rows
    text_indices = np.arange(len(words.counts))
    # Give each text its own token range and a sentinel so repeats cannot cross text boundaries.
    tokens = np.insert(
        (rows << 32) | word_ids,
        words.bounds[1:],
        (text_indices << 32) | len(vocabulary),
    )
    suffix_array, lcp = build_suffix_array(tokens)

    # The deepest LCP interval containing a suffix gives the longest repeat starting there.
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    repeat_lengths = np.delete(repeat_lengths, words.bounds[1:] + text_indices)
    extends_left = np.append(0, repeat_lengths)[:-1] > repeat_lengths
    starts = np.flatnonzero((repeat_lengths >= min_words) & ~extends_left)
    return starts, repeat_lengths[starts]


def measure_repetition(texts: pa.Array, min_repeat_words: int) -> dict:
    words = vectors.split_words(texts)
    word_lengths = pc.utf8_length(words.values).to_numpy()
    starts, repeat_lengths = find_maximal_repeats(words, min_repeat_words)
    repeat_mask = vectors.span_mask(starts, starts + repeat_lengths, len(words))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat,
        np.searchsorted(words.bounds, starts, "right") - 1,
        repeat_lengths,
    )
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    symbol_positions = np.flatnonzero(is_symbol.take(vectors.concat_bytes(texts)))
    byte_offsets = vectors.counts_to_offsets(vectors.byte_lengths(texts))
    return {
        "n_words": words.counts,
        "word_chars": vectors.segment_sums(word_lengths, words.bounds),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, byte_offsets)),
        "n_dup_lines": vectors.repeated_line_counts(vectors.split_lines(texts)),
        "n_repeat_words": vectors.segment_sums(repeat_mask, words.bounds),
        "repeat_chars": vectors.segment_sums(word_lengths * repeat_mask, words.bounds),
        "longest_repeat": longest_repeat,
    }


def apply_quality_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), output: str = "rules"
) -> DataFrame:
    """Compute metrics for each text and evaluate them against ``rules``, without a shuffle.

    Words are split on ASCII whitespace. The ``output`` struct contains ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` and ``repeat_chars`` (words and code points in the union of
    all repeats, including first and overlapping occurrences), ``longest_repeat``, and the
    ``base_failed`` and ``kept`` flags. A percentage equal to its limit passes.

    Null or empty text has all-zero metrics and fails. Rows are evaluated independently, regardless
    of id. Other columns are preserved, and empty input produces empty output.
    """
    metrics_col = unique_column_name(docs, "measures")
    metrics_udf = vectors.make_text_udf(
        lambda texts: measure_repetition(texts, rules.min_repeat_words),
        ", ".join(f"{field} bigint" for field in MEASURES),
    )
    metrics = F.col(metrics_col)
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"]
        > rules.max_repeat_word_percent * metrics["n_words"]
    )
    within_limits = (metrics["longest_repeat"] <= rules.max_longest_repeat) & (
        100 * metrics["repeat_chars"]
        <= rules.max_repeat_char_percent * metrics["word_chars"]
    )
    result = metrics.withField("base_failed", base_failed)
    result = result.withField("kept", ~base_failed & within_limits)
    return (
        docs.withColumn(metrics_col, metrics_udf(text()))
        .withColumn(output, result)
        .drop(metrics_col)
    )
