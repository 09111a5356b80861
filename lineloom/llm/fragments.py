"""Split texts into fragments so that identical windows always fall in fragments with the same anchor.

A window's anchor (its minimizer) is the substring that starts with the lowest-hashing eight bytes,
taking the leftmost on a tie. It depends only on the window's content. A fragment covers
consecutive windows with the same anchor, so every window belongs to exactly one fragment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lineloom.llm.batches import STRETCH, differs_from_previous
from lineloom.llm.run_length_index import sliding_uint64_view

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)

# Periodic text keeps the same anchor indefinitely, so its fragments are capped at about this many windows.
_MAX_WINDOWS = 128


class Fragments(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    anchor_count: np.ndarray


def cut(texts: list[bytes], window_size: int, anchor_size: int) -> Iterator[Fragments]:
    """Yield the fragments of all texts in batches of bounded size; `Fragments.text` indexes into `texts`."""
    chunks, origins, buffered_bytes = [], [], 0
    for text_index, text in enumerate(texts):
        for start in range(0, len(text) - window_size + 1, STRETCH):
            chunks.append(text[start : start + STRETCH + window_size - 1])
            origins.append((text_index, start))
            buffered_bytes += len(chunks[-1])
            if buffered_bytes >= STRETCH // 8:
                yield _split_into_fragments(
                    chunks, np.array(origins), window_size, anchor_size
                )
                chunks, origins, buffered_bytes = [], [], 0
    if chunks:
        yield _split_into_fragments(chunks, np.array(origins), window_size, anchor_size)


def _split_into_fragments(
    chunks: list[bytes], origins: np.ndarray, window_size: int, anchor_size: int
) -> Fragments:
    words = sliding_uint64_view(b"".join(chunks))
    chunk_sizes = np.array([len(chunk) for chunk in chunks])
    chunk_starts = np.cumsum(chunk_sizes) - chunk_sizes
    window_ends = chunk_starts + chunk_sizes - window_size + 1
    sort_keys = (words * _HASH_MULTIPLIER) & ~_LOW_32_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    minimizers = _sliding_minimum(sort_keys, window_size - anchor_size + 1)

    # A run is a sequence of consecutive windows whose anchor is at the same position.
    is_boundary = np.append(differs_from_previous(minimizers[: window_ends[-1]]), True)
    is_boundary[chunk_starts] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_ids = np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[chunk_ids]
    run_starts = boundaries[:-1][in_bounds]
    run_ends = boundaries[1:][in_bounds]
    chunk_ids = chunk_ids[in_bounds]
    anchors = _compute_hashes(
        words, (minimizers[run_starts] & _LOW_32_MASK).astype(np.int64), anchor_size
    )

    is_first_run = differs_from_previous(anchors) | differs_from_previous(chunk_ids)
    is_first_run |= differs_from_previous(
        (run_starts - np.maximum.accumulate(run_starts * is_first_run)) // _MAX_WINDOWS
    )
    first_runs = np.flatnonzero(is_first_run)
    run_counts = np.diff(first_runs, append=len(run_starts))
    chunk_ids = chunk_ids[first_runs]
    return Fragments(
        text=origins[chunk_ids, 0],
        start=(
            run_starts[first_runs] - chunk_starts[chunk_ids] + origins[chunk_ids, 1]
        ).astype(np.int32),
        size=(
            run_ends[first_runs + run_counts - 1]
            - run_starts[first_runs]
            + window_size
            - 1
        ).astype(np.int32),
        anchor=anchors[first_runs].view(np.int64),
        anchor_count=run_counts,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _compute_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, size - 8, 8), size - 8):
        hashes = (hashes ^ words[starts + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
