"""A run-length compressed Burrows-Wheeler transform (BWT) index for one size-bounded shard of byte strings.

The suffix array is sampled only at run boundaries, as in the r-index of Gagie, Navarro and
Prezza (2018). Matching statistics are computed in a backward streaming pass, and the text
is compared only at those samples, as in Boucher et al., "PHONI" (2021).
"""

import numpy as np

from lineloom.llm.batches import concat_ranges, differs_from_previous

# A symbol is a byte value plus one, or 0 for the string terminator. Seven symbols fit in a 64-bit sort key.
_SYMBOL_BITS = 9
_KEY_SYMBOLS = 7

_INCLUSIVE_BIT_MASKS = np.array([(2 << bit) - 1 for bit in range(64)], np.uint64)


class RunLengthIndex:
    """An index over a multiset of `strings`, with occurrence counts given by `copies`.

    Copies only lengthen the runs, and those beyond the second do not affect matches. Positions refer to
    the concatenation of `strings`, where each starts at its entry in `offsets` and is followed by a terminator.
    """

    def __init__(self, strings: list[bytes], copies: np.ndarray):
        self.lengths = np.array([len(string) for string in strings])
        copies = np.minimum(copies, 2)
        self.offsets = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.end_mark_row = np.cumsum(copies) - copies
        text = b"\0".join([*strings, bytes(8)])
        suffix_lengths = np.repeat(self.lengths, self.lengths + 1) - concat_ranges(
            self.lengths + 1
        )
        self.size = len(suffix_lengths)
        symbols = (np.frombuffer(text, np.uint8, self.size) + np.uint16(1)) * (
            suffix_lengths > 0
        )
        suffixes = _suffix_array(symbols, suffix_lengths)
        bwt = symbols[suffixes - 1]

        run_heads = np.flatnonzero(differs_from_previous(bwt))
        run_lengths = np.add.reduceat(
            np.repeat(copies, self.lengths + 1)[suffixes], run_heads
        )
        first_sample = suffixes[run_heads] - 1
        last_sample = suffixes[np.append(run_heads[1:], self.size) - 1] - 1
        self.last_row = np.cumsum(run_lengths) - 1
        self.first_row = self.last_row - run_lengths + 1
        is_run_head = np.zeros((self.last_row[-1] // 64 + 1) * 64, bool)
        is_run_head[self.first_row] = True
        self.head_bits = np.packbits(is_run_head, bitorder="little").view("<u8")
        self.run_before = np.cumsum(np.append(-1, np.bitwise_count(self.head_bits)))
        # LF mapping (one backward step) places the runs contiguously, ordered by symbol.
        order = np.argsort(bwt[run_heads], kind="stable")
        self.shift, self.match_above, self.match_below = np.zeros(
            (3, len(run_heads)), np.int64
        )
        self.shift[order] = np.cumsum(run_lengths[order]) - 1 - self.last_row[order]
        boundary_lcp = _common_prefix_lengths(
            text, suffix_lengths, last_sample[order[:-1]], first_sample[order[1:]]
        )
        self.match_above[order[1:]], self.match_below[order[:-1]] = (
            boundary_lcp,
            boundary_lcp,
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        This is the longest common prefix (LCP) with either adjacent suffix. Within a run, suffixes stay
        adjacent and their LCP grows by one; at a run boundary, the sample gives the new LCP.
        The first copies of all strings are traversed together, backwards from their ends.
        """
        longest_first = np.argsort(-self.lengths, kind="stable")
        rows = self.end_mark_row[longest_first]
        ends = (self.offsets + self.lengths)[longest_first]
        lcp_above = np.zeros_like(rows)
        lcp_below = np.zeros_like(rows)
        match_lengths = np.zeros(self.size, np.int64)
        active_counts = np.searchsorted(
            -self.lengths[longest_first], -np.arange(self.lengths.max())
        )
        for step, count in enumerate(active_counts.tolist(), 1):
            rows = rows[:count]
            runs = self._runs_of(rows)
            lcp_above = np.where(
                rows == self.first_row[runs],
                self.match_above[runs],
                lcp_above[:count] + 1,
            )
            lcp_below = np.where(
                rows == self.last_row[runs],
                self.match_below[runs],
                lcp_below[:count] + 1,
            )
            rows = rows + self.shift[runs]
            match_lengths[ends[:count] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        return self.run_before[word_indices] + np.bitwise_count(
            self.head_bits[word_indices] & _INCLUSIVE_BIT_MASKS[rows & 63]
        )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _suffix_array(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling over tied suffixes. Equal suffixes are ordered by position."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _KEY_SYMBOLS))
    keys = np.zeros(size, np.int64)
    for offset in range(_KEY_SYMBOLS):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    short_suffixes = np.flatnonzero(suffix_lengths < _KEY_SYMBOLS)
    keys[short_suffixes] &= -1 << _SYMBOL_BITS * (
        _KEY_SYMBOLS - suffix_lengths[short_suffixes]
    )

    tied, rows = np.argsort(keys), np.arange(size)
    keys = keys[tied]
    ranks = np.empty(size, np.int32)
    depth = _KEY_SYMBOLS
    while len(tied):
        is_group_start = differs_from_previous(keys)
        groups = np.maximum.accumulate(rows * is_group_start)
        ranks[tied] = groups
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied, rows = tied[unresolved], rows[unresolved]
        secondary_keys = np.where(
            suffix_lengths[tied] < depth, tied, ranks.take(tied + depth, mode="clip")
        )
        keys = groups[unresolved] * size + secondary_keys
        order = np.argsort(keys, kind="stable")
        tied = tied[order]
        keys = keys[order]
        depth = 2 * depth
    suffixes = np.empty(size, np.int64)
    suffixes[ranks] = np.arange(size)
    return suffixes


def _common_prefix_lengths(
    text: bytes, suffix_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the byte length of the longest common prefix of the suffixes at `left[i]` and `right[i]`."""
    words = sliding_uint64_view(text)
    limits = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lcp = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits)
    depth = 0
    while len(active):
        diff_bits = words[left[active] + depth] ^ words[right[active] + depth]
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        depth += 8
        active = active[(diff_bits == 0) & (limits[active] > depth)]
    return np.minimum(lcp, limits)
