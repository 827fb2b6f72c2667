"""Build one task's subtrees of the word-level corpus suffix tree and find duplicate spans in them.

The tree is sparse: it only indexes suffixes that start at an anchor. A window's anchor is its
minimizer, the position of its lowest-hash n-gram, so identical windows have it at the same offset
and adjacent windows usually share it. A suffix stores only the words of the windows it anchors.

Two suffixes under an internal node of depth ``d`` share their first ``d`` words. If they also share
the preceding ``window - d`` words, that window is a duplicate, and every duplicate window is found
this way. Words are compared as text, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from lakequay.llm.batches import (
    CHUNK_BYTES,
    counts_to_offsets,
    run_starts,
    split_words,
    texts_from_bytes,
)

# A span of ``length`` words at word offset ``start``; its suffix begins ``lead`` words into it.
SPAN_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("lead", "<i4"),
    ]
)

_LEAF = -1
_COMPRESSION_LEVEL = 1


def pack_spans(spans: np.ndarray) -> bytes:
    """Byte-shuffle and compress spans. Byte planes compress far better than rows."""
    planes = spans.view(np.uint8).reshape(-1, SPAN_DTYPE.itemsize).T
    return zstandard.compress(planes.tobytes(), _COMPRESSION_LEVEL)


def unpack_spans(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        SPAN_DTYPE.itemsize, -1
    )
    return np.frombuffer(planes.T.tobytes(), SPAN_DTYPE)


def concat_slices(text: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    return b"".join(
        [text[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
    )


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffix spans and the words they cover, each word followed by a space."""

    stretches: np.ndarray
    words: bytes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, tokenizing in chunks to reduce memory use."""
        chunks, start = [], 0
        while start < len(self.words):
            stop = self.words.index(b" ", min(start + CHUNK_BYTES, len(self.words) - 1))
            chunk = texts_from_bytes(self.words, [start, stop]).cast(pa.string())
            chunks.append(split_words(chunk).values)
            start = stop + 1
        encoded = pa.chunked_array(chunks).dictionary_encode()
        return np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])

    def _offsets(self, word_indices: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(np.frombuffer(self.words, np.uint8) == ord(" "))
        return np.where(word_indices > 0, spaces[word_indices - 1] + 1, 0)

    def sharing_anchor(self, anchor_words: int) -> Suffixes:
        """Drop suffixes with a unique anchor n-gram (the majority), as they are already leaves."""
        anchors = (
            counts_to_offsets(self.stretches["length"])[:-1] + self.stretches["lead"]
        )
        anchor_bounds = self._offsets(np.add.outer(anchors, [0, anchor_words]).ravel())
        nodes = (
            texts_from_bytes(self.words, anchor_bounds)[::2]
            .dictionary_encode()
            .indices.to_numpy()
        )
        return self.select(np.bincount(nodes)[nodes] > 1)

    def select(self, mask: np.ndarray) -> Suffixes:
        bounds = self._offsets(counts_to_offsets(self.stretches["length"]))
        words = concat_slices(self.words, bounds[:-1][mask], bounds[1:][mask])
        return Suffixes(self.stretches[mask], words)

    def pack(self) -> tuple[bytes, bytes]:
        return pack_spans(self.stretches), zstandard.compress(
            self.words, _COMPRESSION_LEVEL
        )

    @classmethod
    def unpack(cls, packed_spans: bytes, packed_words: bytes) -> Suffixes:
        return cls(unpack_spans(packed_spans), zstandard.decompress(packed_words))

    @classmethod
    def concat(cls, parts: Sequence[Suffixes]) -> Suffixes:
        spans = np.concatenate([part.stretches for part in parts])
        return cls(spans, b"".join(part.words for part in parts))


def _descend_edges(
    nodes: np.ndarray, indices: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Advance the suffixes at ``indices`` along the labelled edges, marking singletons as leaves."""
    edges = (nodes[indices].astype(np.int64) << 32) | labels
    _, child_ids, sizes = np.unique(edges, return_inverse=True, return_counts=True)
    children = np.full(len(nodes), _LEAF, np.int32)
    children[indices] = np.where(sizes[child_ids] > 1, child_ids, _LEAF)
    return children


def _build_tree(
    roots: np.ndarray,
    codes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> list[np.ndarray]:
    """Build a tree level by level, returning each suffix's internal node at every depth from 0.

    Each suffix reads ``lengths`` words from its offset in ``starts``, in the direction ``step``.
    """
    levels = [roots]
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero((levels[-1] != _LEAF) & (lengths > depth))
        levels.append(
            _descend_edges(levels[-1], active, codes[starts[active] + step * depth])
        )
    return levels


def find_repeats(
    suffixes: Suffixes, window: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spans shared with a smaller document ID, and a mask of suffixes not fully duplicated.

    Only suffixes in the mask can affect later ones, so a large set can be processed incrementally.
    """
    spans = suffixes.stretches
    if not len(spans):
        return spans, np.empty(0, bool)
    codes = suffixes.codes()
    doc_ids = spans["doc"]
    lead = spans["lead"]
    bounds = counts_to_offsets(spans["length"])
    anchors = bounds[:-1] + lead

    forward_tree = _build_tree(
        np.zeros(len(doc_ids), np.int32), codes, anchors, spans["length"] - lead, 1
    )
    backward_tree = _build_tree(
        forward_tree[anchor_words], codes, anchors - 1, lead, -1
    )
    is_duplicate_start = np.zeros(len(codes), bool)
    for depth in range(window - len(backward_tree) + 1, len(forward_tree)):
        nodes = forward_tree[depth]
        left_context = backward_tree[window - depth]
        active = np.flatnonzero((nodes != _LEAF) & (left_context != _LEAF))
        window_ids = _descend_edges(nodes, active, left_context[active])
        active = np.flatnonzero(window_ids != _LEAF)
        min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids[active], doc_ids[active])
        duplicate_indices = active[doc_ids[active] > min_doc_ids[window_ids[active]]]
        is_duplicate_start[anchors[duplicate_indices] + depth - window] = True

    starts = np.flatnonzero(is_duplicate_start)
    runs = run_starts(starts - np.arange(len(starts)))
    span_indices = np.searchsorted(bounds, starts[runs], "right") - 1
    duplicates = spans[span_indices]
    duplicates["start"] += starts[runs] - bounds[span_indices]
    duplicates["length"] = np.diff(runs, append=len(starts)) + window - 1

    is_unresolved = np.ones(len(doc_ids), bool)
    is_unresolved[
        span_indices[duplicates["length"] == spans["length"][span_indices]]
    ] = False
    return duplicates, is_unresolved
