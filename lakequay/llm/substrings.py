"""Deduplicate substrings by removing passages that also occur in an earlier document.

The corpus suffix tree is far too large for one task, so it is partitioned by prefix: a prefix
shared by too many suffixes is extended one word at a time until its subtree is small. Subtrees are
hashed into groups that fit in memory, and each group is built independently (see ``suffix_tree``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.llm import batches as vectors
from lakequay.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_results,
    select_keyed_texts,
    materialize,
    text,
    unique_column_name,
)
from lakequay.llm.suffix_tree import (
    SPAN_DTYPE,
    Suffixes,
    concat_slices,
    find_repeats,
    pack_spans,
    unpack_spans,
)
from lakequay.session import task_count

ANCHOR_WORDS = 3
GROUP_SUFFIXES = 160_000

# Broadcast at most 32 MB of prefixes. Omitting the rest only makes their groups larger.
_MAX_FREQUENT_PREFIXES = 1 << 22
_SUBTREES_PER_GROUP = 8
_GROUPS_PER_TASK = 4
# Above this many groups, a chunk has too few suffixes per group to compress well. The groups are
# then built in multiple passes over the texts, so only a subset is on disk at a time.
_MAX_GROUPS_IN_ONE_PASS = 4000
_NUM_PASSES = 3
_COUNT_STEPS = 128
_WINDOWS_AT_ONCE = 100_000
_ROOT = 0
_BLOCKS_SCHEMA = pa.schema(
    {"group": pa.int32(), "stretches": pa.binary(), "words": pa.binary()}
)
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class _Windows:
    """All sliding windows in a chunk of documents. Positions are word offsets into the chunk."""

    chunk: pa.RecordBatch
    width: int
    words: vectors.TextSegments
    hashes: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch], width: int) -> Iterator[_Windows]:
        for chunk in batches:
            words = vectors.split_words(chunk["text"])
            starts = vectors.concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - width + 1, 0)
            )
            if len(starts):
                codes, vocab = words.encoded()
                hashes = vectors.hash_values(vocab)[codes]
                yield cls(
                    chunk,
                    width,
                    words,
                    hashes,
                    starts,
                    _find_anchors(hashes, width)[starts],
                )

    def prefixes(self, positions: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the prefixes at ``positions``, from 1 to ``max_length`` words."""
        prefix = np.full(len(positions), _ROOT, np.uint64)
        for offset in range(max_length):
            prefix = vectors.mix_hashes(prefix + self.hashes[positions + offset])
            yield prefix

    def stretches(
        self, first_windows: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        """Return spans of ``counts`` consecutive windows each, starting at ``first_windows``."""
        starts = self.starts[first_windows]
        row_indices = np.searchsorted(self.words.bounds, starts, "right") - 1
        spans = np.empty(len(first_windows), SPAN_DTYPE)
        for name in DOC_KEY:
            spans[name] = self.chunk[name].to_numpy()[row_indices]
        spans["start"] = starts - self.words.bounds[row_indices]
        spans["length"] = counts + self.width - 1
        spans["lead"] = self.anchors[first_windows] - starts
        return spans


def _find_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each window's anchor (minimizer): the position of its leftmost lowest-hash n-gram."""
    num_ngrams = len(hashes) - ANCHOR_WORDS + 1
    minimizers = np.zeros(num_ngrams, np.uint64)
    for offset in range(ANCHOR_WORDS):
        minimizers = vectors.mix_hashes(
            minimizers + hashes[offset : offset + num_ngrams]
        )
    minimizers = (minimizers >> 32 << 32) | np.arange(num_ngrams, dtype=np.uint64)
    covered = 1
    ngrams_per_window = width - ANCHOR_WORDS + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    return minimizers.astype(np.uint32)


def find_frequent_prefixes(
    texts: DataFrame, width: int, limit: int
) -> tuple[np.ndarray, int]:
    """Return sorted hashes of prefixes with over ``limit`` suffixes, and the total suffix count.

    Tasks stochastically round their counts to a step far below the limit. Totals stay unbiased,
    and most rare prefixes emit no row. The counts are only used for load balancing.
    """
    step = max(limit // _COUNT_STEPS, 1)

    def count_prefixes(batches):
        for windows in _Windows.read(batches, width):
            anchors = windows.anchors[vectors.run_starts(windows.anchors)]
            hashes = np.concatenate(list(windows.prefixes(anchors, ANCHOR_WORDS)))
            prefixes, counts = np.unique(hashes.view(np.int64), return_counts=True)
            noise = np.random.default_rng(hashes.sum()).integers(step, size=len(counts))
            counts = (counts + noise) // step * step
            yield pa.record_batch({"prefix": [_ROOT], "count": [len(anchors)]})
            yield pa.record_batch(
                {"prefix": prefixes[counts > 0], "count": counts[counts > 0]}
            )

    frequent = (
        vectors.map_texts(
            texts.select("text"), count_prefixes, "prefix bigint, count bigint"
        )
        .groupBy("prefix")
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") > limit) | (F.col("prefix") == _ROOT))
    )
    frequent = materialize(frequent)
    if frequent.count() > _MAX_FREQUENT_PREFIXES:
        frequent = frequent.orderBy(F.desc("count"), "prefix").limit(
            _MAX_FREQUENT_PREFIXES
        )
    table = frequent.toArrow()
    prefixes = np.sort(table["prefix"].to_numpy().view(np.uint64))
    return prefixes, int(table["count"].to_numpy().max(initial=0))


@dataclass(frozen=True)
class _PassGroups:
    """The suffix groups built in a single pass."""

    count: int
    pass_no: int
    passes: int

    def members(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Hash-partition ``keys`` into (group, key indices) for this pass's non-empty groups."""
        group_ids, pass_ids = np.divmod(
            (keys >> 16) % (self.count * self.passes), self.passes
        )
        order = np.argsort(group_ids, kind="stable")
        order = order[pass_ids[order] == self.pass_no]
        starts = vectors.run_starts(group_ids[order])
        return zip(group_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def _partition_suffixes(
    windows: _Windows, frequent_prefixes: np.ndarray, groups: _PassGroups
) -> Iterator[tuple]:
    """Yield suffix blocks by group. A block without words holds already confirmed duplicates."""
    word_bytes, byte_bounds = windows.words.spaced()

    def build_suffixes(first_windows: np.ndarray, spans: np.ndarray) -> Suffixes:
        starts = windows.starts[first_windows]
        stops = starts + spans["length"]
        return Suffixes(
            spans, concat_slices(word_bytes, byte_bounds[starts], byte_bounds[stops])
        )

    first_windows = vectors.run_starts(windows.anchors)
    counts = np.diff(first_windows, append=len(windows.anchors))
    keys = np.zeros(len(first_windows), np.uint64)
    skewed = np.arange(len(first_windows))
    for prefix in windows.prefixes(windows.anchors[first_windows], ANCHOR_WORDS):
        keys[skewed] = prefix[skewed]
        nearest = frequent_prefixes.take(
            np.searchsorted(frequent_prefixes, keys[skewed]), mode="clip"
        )
        skewed = skewed[nearest == keys[skewed]]

    # If the full anchor is still a hot key, partition by the whole window instead. Deduplicate
    # these windows locally, in batches, so only the first occurrence is shuffled to its group.
    hot_windows = vectors.concat_ranges(first_windows[skewed], counts[skewed])
    unresolved = []
    for batch in np.array_split(hot_windows, len(hot_windows) // _WINDOWS_AT_ONCE + 1):
        candidates = build_suffixes(batch, windows.stretches(batch, 1))
        duplicates, is_unresolved = find_repeats(
            candidates, windows.width, ANCHOR_WORDS
        )
        doc_hashes = vectors.mix_hashes(
            (duplicates["doc"] ^ duplicates["version"]).view(np.uint64)
        )
        for group, indices in groups.members(doc_hashes):
            yield group, pack_spans(duplicates[indices]), None
        unresolved.append(batch[is_unresolved])
    hot_windows = np.concatenate(unresolved)
    *_, window_hashes = windows.prefixes(windows.starts[hot_windows], windows.width)

    first_windows = np.concatenate([np.delete(first_windows, skewed), hot_windows])
    counts = np.concatenate([np.delete(counts, skewed), np.ones_like(hot_windows)])
    keys = np.concatenate([np.delete(keys, skewed), window_hashes])
    spans = windows.stretches(first_windows, counts)
    for group, indices in groups.members(keys):
        yield group, *build_suffixes(first_windows[indices], spans[indices]).pack()


def _find_group_repeats(
    blocks: Iterator[pa.RecordBatch], width: int, capacity: int
) -> Iterator[np.ndarray]:
    """Yield one group's duplicate spans, flushing them early if the buffer grows too large."""
    buffer, num_buffered = [], 0
    for batch in blocks:
        for block in batch.to_pylist():
            if block["words"] is None:
                yield unpack_spans(block["stretches"])
                continue
            buffer.append(Suffixes.unpack(block["stretches"], block["words"]))
            num_buffered += len(buffer[-1].stretches)
            if num_buffered > 2 * capacity:
                buffer = [Suffixes.concat(buffer)]
                duplicates, is_unresolved = find_repeats(buffer[0], width, ANCHOR_WORDS)
                buffer = [buffer[0].select(is_unresolved)]
                num_buffered = int(is_unresolved.sum())
                capacity = max(capacity, num_buffered)
                yield duplicates
    if buffer:
        buffer = [Suffixes.concat(buffer).sharing_anchor(ANCHOR_WORDS)]
        yield find_repeats(buffer[0], width, ANCHOR_WORDS)[0]


def _run_pass(
    texts: DataFrame,
    frequent_prefixes: Broadcast,
    groups: _PassGroups,
    width: int,
    capacity: int,
) -> DataFrame:
    def partition_batches(batches):
        for windows in _Windows.read(batches, width):
            if blocks := list(
                _partition_suffixes(windows, frequent_prefixes.value, groups)
            ):
                yield pa.record_batch(
                    [list(column) for column in zip(*blocks)], _BLOCKS_SCHEMA
                )

    def find_duplicates(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for duplicates in _find_group_repeats(blocks, width, capacity):
            spans = {name: duplicates[name].copy() for name in (*DOC_KEY, "start")}
            yield pa.record_batch(
                {**spans, "stop": duplicates["start"] + duplicates["length"]}
            )

    num_partitions = max(
        groups.count // _GROUPS_PER_TASK, task_count(texts.sparkSession)
    )
    return materialize(
        vectors.map_texts(
            texts, partition_batches, "group int, stretches binary, words binary"
        )
        .repartitionById(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(find_duplicates, f"{DOC_KEY_SCHEMA}, start int, stop int")
    )


def find_duplicate_spans(
    docs: DataFrame, min_words: int, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Return spans (doc, version, start, stop) of exactly the windows shared with a smaller ID."""
    if min_words < ANCHOR_WORDS:
        raise ValueError(f"a repeat must have at least {ANCHOR_WORDS} words")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    prefixes, num_suffixes = find_frequent_prefixes(
        texts, min_words, group_suffixes // _SUBTREES_PER_GROUP
    )
    frequent_prefixes = spark.sparkContext.broadcast(prefixes)
    num_passes = (
        1 if num_suffixes <= _MAX_GROUPS_IN_ONE_PASS * group_suffixes else _NUM_PASSES
    )
    num_groups = max(
        num_suffixes // (num_passes * group_suffixes) + 1, task_count(spark)
    )
    pass_results = (
        _run_pass(
            texts,
            frequent_prefixes,
            _PassGroups(num_groups, pass_no, num_passes),
            min_words,
            group_suffixes,
        )
        for pass_no in range(num_passes)
    )
    return reduce(lambda acc, df: acc.union(df), pass_results)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    """Merge each text's spans, then remove the words they cover and the whitespace after each."""
    data = vectors.concat_bytes(texts)
    byte_bounds = vectors.counts_to_offsets(vectors.byte_lengths(texts))
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[byte_bounds] = True
    word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
    bounds = np.searchsorted(word_starts, byte_bounds)
    word_rows = np.repeat(np.arange(len(texts)), np.diff(bounds))

    base_offsets = np.repeat(bounds[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, stops = (
        base_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    removed = np.flatnonzero(vectors.span_mask(starts, stops, len(word_rows)))
    runs = vectors.run_starts(removed - np.arange(len(removed)), word_rows[removed])
    starts = removed[runs]
    stops, span_rows = starts + np.diff(runs, append=len(removed)), word_rows[starts]

    byte_starts = word_starts[starts]
    byte_stops = np.minimum(
        np.append(word_starts, len(data))[stops], byte_bounds[span_rows + 1]
    )
    output_bytes = concat_slices(
        data.tobytes(), np.append(0, byte_stops), np.append(byte_starts, len(data))
    )
    span_bounds = np.searchsorted(span_rows, np.arange(len(texts) + 1))
    output_bounds = (
        byte_bounds - vectors.counts_to_offsets(byte_stops - byte_starts)[span_bounds]
    )
    merged_spans = [
        (endpoints - bounds[span_rows]).astype(np.int32)
        for endpoints in (starts, stops)
    ]
    return {
        "text": vectors.texts_from_bytes(output_bytes, output_bounds).cast(pa.string()),
        "n_words": np.diff(bounds),
        "n_removed": vectors.segment_sums(stops - starts, span_bounds),
        "spans": pa.ListArray.from_arrays(
            span_bounds.astype(np.int32),
            pa.StructArray.from_arrays(merged_spans, ["start", "stop"]),
        ),
    }


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 13,
    group_suffixes: int = GROUP_SUFFIXES,
    output: str = "substrings",
) -> DataFrame:
    """Remove each sequence of ``min_words`` words that also occurs in a document with a smaller ID.

    Words are split on ASCII whitespace and compared without normalization. All matches are found
    against the original input, and sequences repeated only within one document are kept.
    ``group_suffixes`` sets how many suffixes a task builds at once (about 1 KB each) and does not
    affect the result.

    The ``output`` struct holds the remaining ``text``, ``n_words`` before removal, ``n_removed``,
    and the maximal removed ``spans`` as zero-based word offsets with ``stop`` exclusive. A null
    text has no words and becomes empty. Rows with the same ID are not deduplicated against each
    other, and null IDs sort last. Other columns pass through, and empty input returns an empty
    result.
    """
    spans = find_duplicate_spans(docs, min_words, group_suffixes)
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("found")
    )
    spans_col = unique_column_name(docs, "spans")
    result = vectors.make_text_udf(_remove_spans, _RESULT_SCHEMA)(text(), spans_col)
    return (
        join_results(docs, materialize(spans_by_doc), spans_col)
        .withColumn(output, result)
        .drop(spans_col)
    )
