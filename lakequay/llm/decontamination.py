"""Detect benchmark contamination with a prefix-filtered set similarity join in Spark SQL.

Each window of a benchmark item is a set of shingles with their offsets. A document span matches the
window if it has enough of these at the same offsets. If ``k`` may be missing, a match must include
one of the window's ``k + 1`` rarest shingles. Only those are joined to generate candidates, so a
window's cost depends on its rarest shingles, however common the others are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.llm.documents import (
    DOC_KEY,
    join_results,
    bind,
    doc_key_columns,
    normalized_word_count,
    normalized_words,
    materialize,
    repartition_by_row_count,
    text,
    unique_column_name,
)
from lakequay.operators.joins import lookup_join, salt_from_columns
from lakequay.session import checkpoint

SHINGLE_WORDS = 4

_MAX_BLOOM_CELLS = 1 << 21
_POSITION_KEY = [*DOC_KEY, "position"]


def _shingles(words: Column, width: Column) -> Column:
    """Return all shingles of ``width`` words. ``words`` must have at least ``width`` elements."""
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, width))
    )


def _word_ngrams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one n-gram (``run``) per word position and width, null-padded past the end of a text.

    Zipping shifted word arrays supports codegen, whereas a lambda would be interpreted.
    """
    tokenized = docs.select(*doc_key_columns(), normalized_words(text()).alias("words"))
    word_count = F.size("words")
    shifted = (
        F.slice("words", i + 1, word_count).alias(str(i)) for i in range(max(widths))
    )
    zipped = F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "ahead")
    ngrams = (
        F.array(*(F.col("ahead")[str(i)] for i in range(width))) for width in widths
    )
    exploded = tokenized.select(*DOC_KEY, word_count.alias("n_words"), zipped)
    return exploded.select(
        *_POSITION_KEY, "n_words", F.explode_outer(F.array(*ngrams)).alias("run")
    )


def item_windows(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    """Return distinct (item_id, window) rows for sliding windows of ``window_words`` words.

    An item shorter than ``window_words`` forms a single window.
    """
    items = benchmark.select("item_id", normalized_words(text()).alias("words"))
    width = F.least(F.size("words"), F.lit(window_words))
    windows = F.explode(_shingles(F.col("words"), width)).alias("window")
    return items.filter(F.size("words") > 0).select("item_id", windows).distinct()


def _window_shingles(
    windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Explode each distinct window into shingles with their offsets.

    ``needed`` is the number of shingles that must match, and ``spare`` how many may be missing.
    """
    words = F.split("window", " ")
    tokenized = (
        windows.select("window").distinct().select("window", words.alias("words"))
    )
    tokenized = tokenized.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_words))
    )
    shingle_count = F.size("words") - F.col("width") + 1
    min_matches = F.ceil(F.round(shingle_count * containment, 9))
    return tokenized.select(
        "window",
        "width",
        F.size("words").alias("length"),
        min_matches.alias("needed"),
        (shingle_count - min_matches).alias("spare"),
        F.posexplode(_shingles(F.col("words"), F.col("width"))).alias(
            "offset", "shingle"
        ),
    )


def _bloom_filter_shingles(ngrams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build shingle strings only for the n-grams that may be in the vocabulary.

    Broadcasts a Bloom filter of at most ``_MAX_BLOOM_CELLS`` rows, regardless of vocabulary size.
    """
    ngram_hash = F.xxhash64("run")
    cell = ngram_hash.bitwiseAND(_MAX_BLOOM_CELLS - 1).alias("cell")
    first_bit, second_bit = (
        F.shiftright(ngram_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 50)
    )
    bitmask = F.call_function("shiftleft", F.expr("1L"), first_bit)
    bitmask = bitmask.bitwiseOR(F.call_function("shiftleft", F.expr("1L"), second_bit))
    vocabulary_ngrams = vocabulary.select(F.split("shingle", " ").alias("run"))
    bloom_filter = vocabulary_ngrams.groupBy(cell).agg(
        F.bit_or(bitmask).alias("set_bits")
    )
    probed = ngrams.select("*", cell).join(F.broadcast(bloom_filter), "cell")
    candidates = probed.filter(F.col("set_bits").bitwiseAND(bitmask) == bitmask)
    return candidates.select(
        *_POSITION_KEY, "n_words", F.concat_ws(" ", "run").alias("shingle")
    )


def _find_benchmark_shingles(
    docs: DataFrame, window_shingles: DataFrame, estimated_rows: int
) -> DataFrame:
    """Find all benchmark shingle occurrences in ``docs``. No other shingle can match a window."""
    widths = [row.width for row in window_shingles.select("width").distinct().collect()]
    vocabulary = repartition_by_row_count(
        window_shingles.select("shingle").distinct(), estimated_rows
    )
    candidates = checkpoint(
        _bloom_filter_shingles(_word_ngrams(docs, widths or [1]), vocabulary)
    )
    return lookup_join(
        candidates,
        vocabulary,
        ["shingle"],
        salt_from_columns(*_POSITION_KEY),
        "left_semi",
    ).distinct()


def _build_prefix_index(
    window_shingles: DataFrame, shingle_matches: DataFrame, estimated_rows: int
) -> DataFrame:
    """Index each window by its rarest shingles in the corpus, one row per window and shingle."""
    frequencies = repartition_by_row_count(
        shingle_matches.groupBy("shingle").agg(F.count("*").alias("frequency")),
        estimated_rows,
    )
    with_frequency = lookup_join(
        window_shingles, frequencies, ["shingle"], salt_from_columns("window")
    ).fillna({"frequency": 0})
    tokens = F.sort_array(F.collect_list(F.struct("frequency", "offset", "shingle")))
    window_tokens = with_frequency.groupBy("window", "length", "needed", "spare").agg(
        tokens.alias("tokens")
    )
    prefixes = window_tokens.select(
        "*", F.inline(F.slice("tokens", 1, F.col("spare") + 1))
    )
    return repartition_by_row_count(
        prefixes.filter("frequency > 0").drop("spare", "frequency"), estimated_rows
    )


def find_window_occurrences(
    docs: DataFrame, windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return (doc, version, start, window, length) for each document span matching a window."""
    estimated_rows = windows.agg(F.sum(F.size(F.split("window", " ")))).first()[0] or 0
    window_shingles = checkpoint(
        repartition_by_row_count(
            _window_shingles(windows, shingle_words, containment), estimated_rows
        )
    )
    shingle_matches = materialize(
        _find_benchmark_shingles(docs, window_shingles, estimated_rows)
    )
    start = (F.col("position") - F.col("offset")).alias("start")
    candidates = (
        lookup_join(
            shingle_matches,
            _build_prefix_index(window_shingles, shingle_matches, estimated_rows),
            ["shingle"],
            salt_from_columns(*_POSITION_KEY),
            "inner",
        )
        .filter("length <= n_words")
        .filter(start.between(0, F.col("n_words") - F.col("length")))
        .select(*DOC_KEY, start, "window", "length", "needed", "tokens")
        .distinct()
    )
    occurrence_key = [*DOC_KEY, "start", "window", "length"]
    return (
        candidates.select(*occurrence_key, "needed", F.inline("tokens"))
        .withColumn("position", F.col("start") + F.col("offset"))
        .join(shingle_matches.hint("merge"), [*_POSITION_KEY, "shingle"], "left_semi")
        .groupBy(*occurrence_key, "needed")
        .count()
        .filter("count >= needed")
        .select(*occurrence_key)
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal half-open (start, stop) spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("stop")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 10,
    containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
    output: str = "contamination",
) -> DataFrame:
    """Flag the word spans in each document that match a window of ``benchmark`` (item_id, text).

    Texts are tokenized on ASCII punctuation and whitespace, and only A-Z are lowercased. With
    ``window_words=None`` each item is a single window. A ``containment`` of 1 requires an exact
    match; a lower value requires that fraction of a window's shingles, allowing word substitutions.

    The ``output`` struct holds ``n_words``, the matched word count ``n_hit``, the zero-based word
    ``spans``, and the sorted IDs of the matched ``items``. Null and empty texts have no words, and
    such items match nothing. An item with a null ID flags words but is not listed. Duplicate items
    and rows count once, and other columns pass through. An empty benchmark produces no matches, and
    an empty input produces an empty result.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    windows = checkpoint(item_windows(benchmark, window_words))
    occurrences = materialize(
        find_window_occurrences(docs, windows, shingle_words, containment)
    )

    span_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    positions = F.sort_array(F.array_distinct(F.flatten(F.collect_set(span_positions))))
    hits = occurrences.groupBy(*DOC_KEY).agg(positions.alias("positions"))
    matched_windows = occurrences.select(*DOC_KEY, "window").distinct()
    matched_items = (
        lookup_join(
            matched_windows, windows, ["window"], salt_from_columns(*DOC_KEY), "inner"
        )
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    doc_matches = hits.join(matched_items, DOC_KEY).withColumn(
        "found", F.struct("positions", "items")
    )

    count_col = unique_column_name(docs, "n_words")
    match_col = unique_column_name(docs, "found")
    with_counts = docs.withColumn(count_col, normalized_word_count(text()))
    positions = F.coalesce(F.col(match_col)["positions"], F.array())
    result = F.struct(
        F.col(count_col).cast("long").alias("n_words"),
        F.size(positions).cast("long").alias("n_hit"),
        bind(positions, _positions_to_spans).alias("spans"),
        F.coalesce(F.col(match_col)["items"], F.array()).alias("items"),
    )
    return (
        join_results(with_counts, materialize(doc_matches), match_col)
        .withColumn(output, result)
        .drop(count_col, match_col)
    )
