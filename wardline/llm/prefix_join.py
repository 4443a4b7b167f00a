"""Task-local part of the Jaccard join: prefix-based candidate generation, filtering and verification.

The filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (WWW 2008). Each uses an upper bound on the overlap, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    segment_ids,
    segment_sums,
)

# The suffix filter splits both suffixes into this many parts, using the same pivot shingles.
_SUFFIX_PARTS = 8


class Tile:
    """A group of candidate shingle sets in which `probe` members are compared against `indexed` members.

    Each member has `n_shingles`, its total shingle count; `shared`, the shingles that also occur in other
    documents, rarest first; and `positions`, the indices in `shared` of the prefix shingles this tile joins on.
    """

    def __init__(self, members: pa.Table, threshold: Fraction) -> None:
        shared = [
            np.frombuffer(shingles, np.uint64)
            for shingles in members["shared"].to_pylist()
        ]
        lengths = np.array([len(shingles) for shingles in shared])
        self._threshold = threshold
        self._sizes = members["n_shingles"].to_numpy()
        self._probes = members["probe"].to_numpy()
        self._indexed = members["indexed"].to_numpy()

        # Flat positions (`*_pos`) index the concatenated shingles of all members. Ranks preserve rarest-first order.
        unique_shingles, self._rank_at = np.unique(
            np.concatenate(shared), return_inverse=True
        )
        self._member_at = segment_ids(lengths)
        self._offsets = lengths_to_offsets(lengths)
        self._by_member_and_rank = self._member_at << 32 | self._rank_at
        self._held = np.zeros(len(unique_shingles), bool)

        positions = members["positions"].combine_chunks()
        prefix_lengths = pc.list_value_length(positions).to_numpy()
        prefix_pos = np.sort(
            positions.flatten().to_numpy()
            + np.repeat(self._offsets[:-1], prefix_lengths)
        )
        self._prefixes = np.split(prefix_pos, lengths_to_offsets(prefix_lengths)[1:-1])
        postings = prefix_pos[self._indexed[self._member_at[prefix_pos]]]
        self._postings = postings[np.argsort(self._rank_at[postings])]
        self._posting_ranks = self._rank_at[self._postings]

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (probe row index, matching row indices, overlap sizes) for each probe member that has matches."""
        num, denom = self._threshold.as_integer_ratio()
        for probe in np.flatnonzero(self._probes):
            probe_pos, cand_pos = self._first_meetings(probe)
            probe_size = self._sizes[probe]
            cand_sizes = self._sizes[self._member_at[cand_pos]]
            min_overlap = -(-num * (probe_size + cand_sizes) // (num + denom))

            length_mask = denom * np.minimum(
                probe_size, cand_sizes
            ) >= num * np.maximum(probe_size, cand_sizes)
            position_mask = (
                np.minimum(self._left_from(probe_pos), self._left_from(cand_pos))
                >= min_overlap
            )
            probe_pos, cand_pos, min_overlap = _apply_mask(
                length_mask & position_mask, probe_pos, cand_pos, min_overlap
            )
            cand_pos, min_overlap = _apply_mask(
                self._suffix_bound(probe_pos, cand_pos) >= min_overlap,
                cand_pos,
                min_overlap,
            )
            if len(cand_pos):
                matches, overlaps = self._verify(probe, cand_pos, min_overlap)
                if len(matches):
                    yield probe, matches, overlaps

    def _first_meetings(self, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and candidate positions of each pair's rarest shared prefix shingle in this tile."""
        prefix_pos = self._prefixes[probe]
        starts = self._posting_ranks.searchsorted(self._rank_at[prefix_pos])
        counts = (
            self._posting_ranks.searchsorted(self._rank_at[prefix_pos], "right")
            - starts
        )
        cand_pos = self._postings[concat_ranges(starts, counts)]
        candidates, first_match = np.unique(
            self._member_at[cand_pos], return_index=True
        )
        if self._indexed[probe]:
            first_match = first_match[candidates > probe]
        return np.repeat(prefix_pos, counts)[first_match], cand_pos[first_match]

    def _left_from(self, start_pos: np.ndarray) -> np.ndarray:
        return self._offsets[self._member_at[start_pos] + 1] - start_pos

    def _suffix_bound(self, probe_pos: np.ndarray, cand_pos: np.ndarray) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the same pivots and summing each pair's shorter length."""
        splits = (
            probe_pos[:, None]
            + self._left_from(probe_pos)[:, None]
            * np.arange(_SUFFIX_PARTS + 1)
            // _SUFFIX_PARTS
        )
        pivots = self._member_at[cand_pos, None] << 32 | self._rank_at[splits[:, :-1]]
        cand_splits = np.column_stack(
            [
                self._by_member_and_rank.searchsorted(pivots),
                cand_pos + self._left_from(cand_pos),
            ]
        )
        return np.minimum(np.diff(splits), np.diff(cand_splits)).sum(axis=1)

    def _verify(
        self, probe: int, cand_pos: np.ndarray, min_overlap: np.ndarray
    ) -> list[np.ndarray]:
        """Verify exact overlaps. Pairs that share a rarer shingle are handled by the tile that joins on it."""
        ranks = self._rank_at[self._offsets[probe] : self._offsets[probe + 1]]
        self._held[ranks] = True
        starts = self._offsets[self._member_at[cand_pos]]
        cand_pos, min_overlap = _apply_mask(
            self._count_held(starts, cand_pos - starts) == 0, cand_pos, min_overlap
        )
        overlaps = self._count_held(cand_pos, self._left_from(cand_pos))
        self._held[ranks] = False
        return _apply_mask(overlaps >= min_overlap, self._member_at[cand_pos], overlaps)

    def _count_held(self, start_pos: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return segment_sums(
            self._held[self._rank_at[concat_ranges(start_pos, lengths)]], lengths
        )


def _apply_mask(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [array[mask] for array in arrays]
