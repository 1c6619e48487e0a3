"""Vectorized BPE merging over an array of words, within a single task."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from flowscope.llm.batches import binary_to_numpy, get_value_lengths, lengths_to_offsets

BYTES_PER_CHUNK = 2**17

_NO_TOKEN = np.iinfo(np.int32).max


class MergeTable:
    """An array-backed BPE vocabulary, built from token ranks and the merge ranks of id pairs."""

    def __init__(
        self, ranks: Mapping[bytes, int], merges: Mapping[tuple[int, int], int]
    ):
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        # Append a sentinel that sorts after all pairs, so binary search results stay in bounds.
        entries = [*sorted(merges.items()), ((_NO_TOKEN, _NO_TOKEN), _NO_TOKEN)]
        self._pairs = np.array(
            [left << 32 | right for (left, right), _ in entries], np.int64
        )
        self._ranks = np.array([rank for _, rank in entries], np.int32)
        bigrams = {
            left << 8 | right
            for token in ranks
            for left, right in zip(token, token[1:])
        }
        self._is_inner = np.zeros(2**16, bool)
        self._is_inner[list(bigrams)] = True

    def encode(
        self, words: pa.Array, bytes_per_step: int = BYTES_PER_CHUNK
    ) -> pa.ListArray:
        """Return the token ids of each word. ``bytes_per_step`` only affects memory usage.

        Words are split between bytes that are never adjacent in any token. No merge can cross such
        a boundary, so encoding the segments gives the same tokens as encoding the whole word.
        """
        data = binary_to_numpy(words)
        word_bounds = lengths_to_offsets(get_value_lengths(words))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_inner[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[word_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_bounds = np.unique(
            np.searchsorted(
                boundaries, np.r_[0 : len(data) : bytes_per_step, len(data)]
            )
        )

        ids = self._byte_ids[data]
        for first, last in zip(chunk_bounds, chunk_bounds[1:]):
            self._merge(
                ids[boundaries[first] : boundaries[last]],
                np.diff(boundaries[first : last + 1]),
            )
        token_starts = np.flatnonzero(ids != _NO_TOKEN)
        offsets = np.searchsorted(token_starts, word_bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids[token_starts])

    def _merge(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Apply merges in place within contiguous segments, leaving ids only at token starts.

        Each pass merges the lowest-ranked pairs in every segment and drops finished segments from
        the working set.
        """
        positions = np.arange(len(ids))
        is_last = np.zeros(len(ids), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = np.empty(len(ids), np.int32)
        changed = positions
        while len(lengths):
            ranks[changed] = _NO_TOKEN
            changed = changed[~is_last[changed]]
            ranks[changed] = self._ranks_of(
                ids[positions[changed]], ids[positions[changed + 1]]
            )

            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_TOKEN
            left_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[positions[left_idx]], ids[positions[left_idx + 1]] = (
                ranks[left_idx],
                _NO_TOKEN,
            )
            is_active[left_idx + 1], is_last[left_idx] = False, is_last[left_idx + 1]

            is_changed = np.zeros(len(positions), bool)
            is_changed[left_idx] = is_changed[left_idx - 1] = True
            lengths = np.add.reduceat(is_active, starts)
            active_idx = np.flatnonzero(is_active)
            lengths = lengths[lengths > 0]
            changed = np.flatnonzero(is_changed[active_idx])
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            is_last = is_last[active_idx]

    def _ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[idx] == pairs, self._ranks[idx], _NO_TOKEN)


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
    )
    return left_idx[(left_idx - run_starts) % 2 == 0]
