"""Build and sort a task's suffixes, and find duplicate spans from the sorted order.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer position: the offset whose
following bytes have the lowest hash. Equal windows have the same anchor offset, and adjacent windows usually share
an anchor. Sorting only anchored suffixes therefore groups all equal windows, with about one suffix per 40 bytes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from starshelf.llm.batches import concatenated_ranges
from starshelf.llm.suffix_dedup.merge import merge_runs

# Windows per block when selecting anchors, sized so that an offset within a block fits in 16 bits.
_BLOCK_SIZE = 2**16 - 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Suffixes(NamedTuple):
    """A batch of suffixes as parallel arrays. Each represents every window between its left context and its end."""

    doc: np.ndarray
    position: np.ndarray
    left_length: np.ndarray
    right_length: np.ndarray
    # Zero-padded to the window length: the bytes before the position (reversed), and the bytes starting at it.
    left: np.ndarray
    right: np.ndarray

    @property
    def window(self) -> int:
        return self.right.shape[1]

    def take(self, rows: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(column[rows] for column in self))

    def route(self) -> np.ndarray:
        """Hash the seed prefix into a routing key, which is equal for all suffixes that share a window."""
        return _hash_rows(self.right[:, : _seed_length(self.window)])

    def whole_spans(self) -> np.ndarray:
        """Return the ``doc, start, end`` byte span covered by all windows of each suffix."""
        return np.column_stack(
            [
                self.doc,
                self.position - self.left_length,
                self.position + self.right_length,
            ]
        )


def iter_anchored_suffixes(
    doc_ids: np.ndarray, texts: Sequence[bytes], window: int, batch_size: int
) -> Iterator[Suffixes]:
    """Yield suffixes that represent every window of the texts exactly once, in batches of about ``batch_size``."""
    lengths = np.array([len(text) for text in texts], np.int64)
    padding = bytes(window + 8)
    data = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
    starts = len(padding) + np.cumsum(lengths) - lengths
    stops = starts + np.maximum(lengths - window + 1, 0)
    boundaries = np.column_stack([starts, stops]).ravel()
    forward_windows = sliding_window_view(data, window)
    reversed_windows = sliding_window_view(data[::-1].copy(), window)

    def build_suffixes(
        first: np.ndarray, last: np.ndarray, anchor: np.ndarray
    ) -> Suffixes:
        text_idx = np.searchsorted(starts, first, "right") - 1
        in_bounds = first < stops[text_idx]
        text_idx = text_idx[in_bounds]
        first = first[in_bounds]
        last = last[in_bounds]
        anchor = anchor[in_bounds]
        left_length = (anchor - first).astype(np.uint8)
        right_length = (last + window - anchor).astype(np.uint8)
        left = reversed_windows[len(data) - anchor] * _prefix_mask(left_length, window)
        right = forward_windows[anchor] * _prefix_mask(right_length, window)
        return Suffixes(
            doc_ids[text_idx],
            anchor - starts[text_idx],
            left_length,
            right_length,
            left,
            right,
        )

    pending, end = [], int(stops.max(initial=0))
    for block_start in range(len(padding), end, _BLOCK_SIZE):
        block_end = min(block_start + _BLOCK_SIZE, end)
        anchors = _find_anchors(data, block_start, block_end - block_start, window)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [block_start, block_end]))]
            - block_start
        ] = True
        first = np.flatnonzero(is_run_start)
        pending.append(
            block_start
            + np.stack(
                [
                    first,
                    np.append(first[1:], block_end - block_start) - 1,
                    anchors[first],
                ]
            )
        )
        if block_end == end or sum(block.shape[1] for block in pending) >= batch_size:
            yield build_suffixes(*np.concatenate(pending, axis=1))
            pending = []


def iter_single_window_suffixes(
    suffixes: Suffixes, batch_size: int
) -> Iterator[tuple[Suffixes, np.ndarray]]:
    """Yield one suffix per window, with its full hash as the routing key, in batches of at most ``batch_size``."""
    window = suffixes.window
    step = max(1, batch_size // window)
    for start in range(0, len(suffixes.doc), step):
        batch = suffixes.take(slice(start, start + step))
        min_offset = window - batch.right_length.astype(np.int64)
        counts = batch.left_length - min_offset + 1
        suffix_idx = np.repeat(np.arange(len(counts)), counts)
        offset = concatenated_ranges(min_offset, counts)
        windows = sliding_window_view(
            np.hstack([batch.left[:, ::-1], batch.right]), window, axis=1
        )
        right = windows[suffix_idx, window - offset]
        left_length = np.zeros(len(suffix_idx), np.uint8)
        right_length = np.full(len(suffix_idx), window, np.uint8)
        expanded = Suffixes(
            batch.doc[suffix_idx],
            batch.position[suffix_idx] - offset,
            left_length,
            right_length,
            np.zeros_like(right),
            right,
        )
        yield expanded, _hash_rows(right)


def deduplicate_suffixes(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate on suffix and left context. Return the indices of first occurrences and the spans of duplicates."""
    position_order = np.lexsort((suffixes.position, suffixes.doc))
    hashes = _hash_rows(suffixes.left) * 3 + _hash_rows(suffixes.right)
    earliest = position_order[_find_first_occurrences(hashes[position_order])]
    # Hashes can collide, so verify each candidate duplicate byte by byte.
    duplicates = position_order[earliest != position_order]
    originals = earliest[earliest != position_order]
    for column in (
        suffixes.left_length[:, None],
        suffixes.right_length[:, None],
        suffixes.left,
        suffixes.right,
    ):
        is_equal = (column[duplicates] == column[originals]).all(axis=1)
        duplicates = duplicates[is_equal]
        originals = originals[is_equal]
    spans = suffixes.whole_spans()
    return (
        np.delete(np.arange(len(spans)), duplicates),
        spans[duplicates][(spans[duplicates] != spans[originals]).any(axis=1)],
    )


def argsort_strings(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices that sort zero-padded strings, breaking ties by length, shortest first."""
    length_order = np.argsort(lengths, kind="stable")
    return length_order[
        np.argsort(rows[length_order].view(f"S{rows.shape[1]}").ravel(), kind="stable")
    ]


def encode_run(suffixes: Suffixes, destination: np.ndarray) -> bytes:
    """Serialise sorted suffixes and their routing destinations with front coding and compression."""
    lcp = _compute_lcp_array(suffixes.right, suffixes.right_length)
    tails = suffixes.right[
        _prefix_mask(suffixes.right_length, suffixes.window)
        & ~_prefix_mask(lcp, suffixes.window)
    ]
    contexts = suffixes.left[_prefix_mask(suffixes.left_length, suffixes.window)][::-1]
    metadata_bytes = (
        np.column_stack([suffixes.doc, suffixes.position, destination])
        .astype("<i8")
        .view(np.uint8)
    )
    # Split the integers into byte planes so that their high bytes form long constant runs.
    byte_planes = np.vstack(
        [metadata_bytes.T, suffixes.left_length, suffixes.right_length, lcp]
    )
    header = zstandard.compress(byte_planes.tobytes(), 1)
    return (
        len(header).to_bytes(4, "little")
        + header
        + zstandard.compress(tails.tobytes() + contexts.tobytes(), 3)
    )


def merge_encoded_runs(
    runs: Sequence[bytes], window: int
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Decode and merge runs into sorted suffixes, their destinations and their longest common prefix (LCP) array."""
    headers, streams, contexts, n_rows = [], [], [], 0
    for run in runs:
        header_end = 4 + int.from_bytes(run[:4], "little")
        byte_planes = np.frombuffer(
            zstandard.decompress(run[4:header_end]), np.uint8
        ).reshape(3 * 8 + 3, -1)
        body = zstandard.decompress(run[header_end:])
        right_length, lcp = byte_planes[-2:]
        tail_ends = np.cumsum(right_length - lcp, dtype=np.int64).tolist()
        tails = map(body.__getitem__, map(slice, [0, *tail_ends], tail_ends))
        streams.append(zip(lcp.tolist(), tails, range(n_rows, n_rows + len(tail_ends))))
        headers.append(byte_planes)
        contexts.append(body[tail_ends[-1] :][::-1])
        n_rows += len(tail_ends)

    records = np.fromiter(
        merge_runs(streams),
        [("common", "u1"), ("string", f"S{window}"), ("row", "i8")],
        n_rows,
    )
    streams.clear()
    order = records["row"]
    byte_planes = np.hstack(headers)
    left = np.zeros((n_rows, window), np.uint8)
    left[_prefix_mask(byte_planes[-3], window)] = np.frombuffer(
        b"".join(contexts), np.uint8
    )
    right = records["string"].copy().view(np.uint8).reshape(n_rows, window)
    doc, position, destination = (
        np.ascontiguousarray(byte_planes[:-3].T[order]).view("<i8").T
    )
    merged = Suffixes(
        doc,
        position,
        byte_planes[-3][order],
        byte_planes[-2][order],
        left[order],
        right,
    )
    return merged, destination, records["common"].copy()


def find_duplicate_spans(suffixes: Suffixes, lcp: np.ndarray) -> np.ndarray:
    """Return ``doc, start, end`` spans of windows that also occur earlier, given sorted suffixes and their LCP array.

    Two windows that start ``offset`` bytes before their anchors are equal if the suffixes share the rest of the
    window and the left contexts share ``offset`` bytes. Each condition splits a sort order into equivalence classes.
    """
    window = suffixes.window
    max_lcp = np.maximum(lcp, np.append(lcp[1:], np.uint8(0)))
    has_seed_match = max_lcp >= _seed_length(window)
    suffixes = suffixes.take(has_seed_match)
    lcp = lcp[has_seed_match]
    max_lcp = max_lcp[has_seed_match]

    context_order = argsort_strings(suffixes.left, suffixes.left_length)
    context_lcp = _compute_lcp_array(
        suffixes.left[context_order], suffixes.left_length[context_order]
    )
    position_order = np.lexsort((suffixes.position, suffixes.doc))
    context_rank = np.argsort(context_order)[position_order]
    max_lcp = max_lcp[position_order]
    doc = suffixes.doc[position_order]
    position = suffixes.position[position_order]
    left_length = suffixes.left_length[position_order]

    min_offset = np.full(len(doc), window)
    max_offset = np.full(len(doc), -1)
    for offset in range(int(left_length.max(initial=0)) + 1):
        rows = np.flatnonzero((max_lcp >= window - offset) & (left_length >= offset))
        right_class = np.cumsum(lcp < window - offset)[position_order[rows]]
        left_class = np.cumsum(context_lcp < offset)[context_rank[rows]]
        earliest = rows[
            _find_first_occurrences(right_class * (len(doc) + 1) + left_class)
        ]
        duplicates = rows[
            (doc[rows] != doc[earliest]) | (position[rows] != position[earliest])
        ]
        min_offset[duplicates], max_offset[duplicates] = (
            np.minimum(min_offset[duplicates], offset),
            offset,
        )
    # All windows of a suffix contain its anchor, so its duplicate windows form one contiguous span.
    return np.column_stack(
        [doc, position - max_offset, position - min_offset + window]
    )[max_offset >= 0]


def merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Sort ``doc, start, end`` spans and merge those that are adjacent or overlapping."""
    if not len(spans):
        return spans
    doc, start, _ = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    end = spans[np.lexsort((spans[:, 2], spans[:, 0])), 2]
    has_gap = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    is_span_start = np.append(True, has_gap)
    is_span_end = np.append(has_gap, True)
    return np.column_stack([doc[is_span_start], start[is_span_start], end[is_span_end]])


def _seed_length(window: int) -> int:
    """Return the minimum bytes from an anchor to its window's end. Longer seeds reduce skew but yield more suffixes."""
    return max(1, window // 4)


def _find_anchors(
    data: np.ndarray, start: int, n_windows: int, window: int
) -> np.ndarray:
    """Return the leftmost minimum-hash position of each of ``n_windows`` windows, as an offset from ``start``."""
    seed_length = _seed_length(window)
    n_candidates = window - seed_length + 1
    words = np.ndarray(n_windows + n_candidates - 1, "<u8", data, start, (1,))
    hashes = (
        words << np.uint64(8 * max(0, 8 - seed_length))
    ) * _HASH_MULTIPLIER >> np.uint64(48)
    packed_minima = hashes.astype(np.uint32) << 16 | np.arange(
        len(words), dtype=np.uint32
    )
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        n_covered += step
    return packed_minima & 0xFFFF


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask that selects the first ``lengths[i]`` columns of row ``i``."""
    return np.arange(width, dtype=np.uint8) < lengths[:, None]


def _compute_lcp_array(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in bytes, of each zero-padded string and its predecessor."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    ).astype(np.uint8)


def _find_first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    codes, _ = pd.factorize(values)
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a non-negative 63-bit hash of each row of bytes."""
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, 8 + -rows.shape[1] % 8))).view("<u8").T:
        hashes = (hashes ^ word) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return (hashes >> np.uint64(1)).astype(np.int64)
