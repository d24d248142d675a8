"""Word-level suffix trees, truncated at a fixed depth and partitioned by variable-length prefix.

Shuffling the first fifty words of every suffix would move fifty times the corpus size. Instead,
a suffix is encoded as fingerprints: four 16-bit symbols for increasingly long prefixes, packed
into one ``path``, and a 64-bit ``label`` hashing all its words up to the full depth. A collision
between two symbols only delays the split of their branches by one level.

Partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction
for Very Long Strings" (2011): a prefix with too many suffixes for one task is extended.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import RollingHash, is_run_start, mix64
from quayside.llm.blocks import get_shard_ids

N_SYMBOLS = 4
SYMBOL_BITS = 16


def encode_suffixes(
    rolling_hash: RollingHash, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's path and label. At depth 50 the symbols cover 1, 3, 7 and 19 words."""
    paths = np.zeros(len(starts), np.uint64)
    for level in range(N_SYMBOLS):
        symbols = rolling_hash.of(starts, round(depth ** (level / N_SYMBOLS))) >> (
            64 - SYMBOL_BITS
        )
        paths = paths << SYMBOL_BITS | symbols
    return paths, rolling_hash.of(starts, depth)


def get_prefixes(paths: np.ndarray, n_symbols: int) -> np.ndarray:
    return paths >> (SYMBOL_BITS * (N_SYMBOLS - n_symbols))


@dataclass(frozen=True)
class SubtreePartitioner:
    """Assigns whole subtrees to groups.

    ``crowded[k]`` holds the oversized prefixes of k + 1 symbols, which are split further.
    """

    n_groups: int
    crowded: Sequence[np.ndarray] = ()

    def unsettled(self, paths: np.ndarray) -> np.ndarray:
        """Return the paths that still fall under an oversized prefix."""
        if not self.crowded:
            return paths
        return paths[np.isin(get_prefixes(paths, len(self.crowded)), self.crowded[-1])]

    def groups(self, paths: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each suffix's group id by hashing its shortest prefix that is not oversized."""
        partition_keys = labels
        for n_symbols in range(N_SYMBOLS, 0, -1):
            prefixes = get_prefixes(paths, n_symbols)
            oversized_prefixes = (
                self.crowded[n_symbols - 1]
                if n_symbols <= len(self.crowded)
                else prefixes[:0]
            )
            partition_keys = np.where(
                np.isin(prefixes, oversized_prefixes), partition_keys, prefixes
            )
        return get_shard_ids(mix64(partition_keys), self.n_groups)


def find_shared_suffixes(
    paths: np.ndarray,
    labels: np.ndarray,
    first_doc_ids: np.ndarray,
    last_doc_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and earliest doc ids of suffixes shared across documents at full depth.

    Each suffix represents all its occurrences in one chunk, from ``first_doc_ids`` to
    ``last_doc_ids``. The tree is expanded breadth-first, with each node's suffixes in a contiguous
    run. Branches with only one document cannot contain a repeat and are pruned.
    """
    active_indices = np.lexsort((labels, paths))
    node_ids = np.zeros(len(active_indices), np.int64)
    earliest_doc_ids = first_doc_ids[active_indices]
    for edges in [
        *(get_prefixes(paths, level + 1) for level in range(N_SYMBOLS)),
        labels,
    ]:
        is_new_child = is_run_start(node_ids, edges[active_indices])
        run_starts = np.flatnonzero(is_new_child)
        node_ids = np.cumsum(is_new_child) - 1
        earliest_doc_ids = np.minimum.reduceat(
            first_doc_ids[active_indices], run_starts
        )[node_ids]
        is_shared = (
            earliest_doc_ids
            < np.maximum.reduceat(last_doc_ids[active_indices], run_starts)[node_ids]
        )
        active_indices = active_indices[is_shared]
        node_ids = node_ids[is_shared]
        earliest_doc_ids = earliest_doc_ids[is_shared]
    return active_indices, earliest_doc_ids
