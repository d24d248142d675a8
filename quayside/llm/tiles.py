"""Link the near duplicates within a tile: a bounded set of candidates that one task holds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import lengths_to_offsets, concat_ranges, get_utf8_buffers
from quayside.llm.hyperminhash import (
    N_BUCKETS,
    SimilarityConfig,
    estimate_jaccard,
    compute_shingle_sets,
)

LINKS_SCHEMA = "high bigint, low bigint"


def link_tile(members: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges that merge the connected components of similar members.

    There is at most one edge per component, with the same connectivity as linking every similar
    pair. A tile holds one block of texts, or two if any member has ``side`` 1. With two blocks,
    only cross-block pairs are compared.
    """
    tile = _Tile(members.sort_by("side").combine_chunks().to_batches()[0], similarity)
    initial_components = tile.components.copy()
    for member in range(tile.n_left):
        tile.link(member)
    edges = np.unique(
        np.stack([initial_components, tile.components])[
            :, initial_components != tile.components
        ],
        axis=1,
    )
    return pa.table({"high": edges[0], "low": edges[1]})


class _Tile:
    def __init__(self, members: pa.RecordBatch, similarity: SimilarityConfig):
        self._similarity = similarity
        self.components = members["component"].to_numpy().copy()
        self.n_left = np.count_nonzero(members["side"].to_numpy() == 0)
        self._bands = members["bands"].flatten().to_numpy().reshape(len(members), -1)
        self._registers = (
            get_utf8_buffers(members["sketch"])[0]
            .view(np.uint16)
            .reshape(-1, N_BUCKETS)
        )
        hashes, self._bounds = compute_shingle_sets(
            members["text"], similarity.shingle_words
        )
        self._sizes = np.diff(self._bounds)
        encoded_shingles = pa.array(hashes).dictionary_encode()
        self._shingles = encoded_shingles.indices.to_numpy()
        self._marked = np.zeros(len(encoded_shingles.dictionary), bool)

    def link(self, member: int) -> None:
        """Merge the member's component with those of its near-duplicates.

        The best candidate is verified first: if it matches, the rest of its component is skipped.
        """
        candidates = self._likely_partners(member)
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[self.components[batch] != self.components[member]]
            if len(batch):
                sizes = self._sizes[member], self._sizes[batch]
                matches = batch[
                    self._similarity.links(self._n_shared(member, batch), *sizes)
                ]
                merged_components = self.components[np.append(matches, member)]
                self.components[np.isin(self.components, merged_components)] = (
                    merged_components.min()
                )

    def _likely_partners(self, member: int) -> np.ndarray:
        """Return candidates from other components, by descending estimated Jaccard similarity.

        Candidates must pass the size filter, share an LSH band and reach the minimum estimate.
        """
        start = self.n_left if self.n_left < len(self.components) else member + 1
        size = self._sizes[member]
        sizes = self._sizes[start:]
        passes_size_filter = self._similarity.links(
            np.minimum(size, sizes), size, sizes
        )
        in_other_component = self.components[start:] != self.components[member]
        candidates = start + np.flatnonzero(passes_size_filter & in_other_component)
        candidates = candidates[
            (self._bands[candidates] == self._bands[member]).any(axis=1)
        ]
        if not len(candidates):
            return candidates
        estimates = estimate_jaccard(
            self._registers[member],
            size,
            self._registers[candidates],
            self._sizes[candidates],
        )
        n_above_threshold = np.count_nonzero(estimates >= self._similarity.min_estimate)
        return candidates[np.argsort(-estimates)[:n_above_threshold]]

    def _n_shared(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact number of shingles each candidate shares with the member."""
        member_shingles = self._shingles[
            self._bounds[member] : self._bounds[member + 1]
        ]
        self._marked[member_shingles] = True
        is_shared = self._marked[
            self._shingles[
                concat_ranges(self._bounds[candidates], self._sizes[candidates])
            ]
        ]
        self._marked[member_shingles] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
