"""An FM-index (Ferragina and Manzini 2000) over the integer symbols of one shard.

All queries are vectorised, so thousands of phrases can be searched at once.
"""

import numpy as np

from airseries.llm.words import lengths_to_bounds, expand_ranges

# Suffix array sampling interval, in text positions. Other positions are recovered by LF mapping.
_SAMPLE_RATE = 16


class FMIndex:
    """A phrase search index over a sequence of positive symbols. The sequence is not stored."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        self._preceding = _WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % _SAMPLE_RATE == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase id and position of every match of the phrases delimited by `bounds`.

        A negative symbol represents one that is absent from the indexed sequence.
        """
        lengths = np.diff(bounds)
        ranges = np.zeros((2, len(lengths)), np.int64)
        active = np.flatnonzero(
            (np.diff(lengths_to_bounds(symbols < 0)[bounds]) == 0) & (lengths > 0)
        )
        ranges[1, active] = self._size
        match_length = 0
        while len(active):
            match_length += 1
            prev_symbols = symbols[bounds[active + 1] - match_length]
            ranges[:, active] = self._preceding.sorted_rank(
                prev_symbols, ranges[:, active]
            )
            active = active[
                (ranges[0, active] < ranges[1, active])
                & (lengths[active] > match_length)
            ]
        counts = ranges[1] - ranges[0]
        phrase_ids = np.repeat(np.arange(len(lengths)), counts)
        return phrase_ids, self._locate(expand_ranges(ranges[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_RATE):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix in sorted order. The last symbol must be the only 0.

    Uses prefix doubling: each pass sorts only the tied suffixes, on a prefix twice as long.
    """
    ranks = text.astype(np.int64)
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_length = 1
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_length, mode="clip")
        order = np.argsort(keys)
        starts, keys = starts[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length = 2 * prefix_length
    return suffixes


class _RankBitVector:
    """A packed bit vector with constant-time rank (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class _WaveletTree:
    """A wavelet tree in wavelet matrix layout, with one bit vector per level.

    The levels split on the least significant bit first, so the leaves are in symbol order, and the
    final position of a traversal already includes the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position."""
        for bit, level in enumerate(self._levels):
            ranks = level.rank(positions)
            positions = np.where(
                symbols >> bit & 1, level.zeros + ranks, positions - ranks
            )
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the `sorted_rank` of the symbol at each position (the LF mapping)."""
        for level in self._levels:
            ranks = level.rank(positions)
            positions = np.where(
                level.get(positions), level.zeros + ranks, positions - ranks
            )
        return positions
