"""Helpers for processing many small groups per Arrow batch and clustering duplicates from an edge list."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmart.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal `keys`, which must be non-null integer columns."""
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.append(0, np.flatnonzero(key_changed) + 1)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans batches. The caller must bound the group size."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_group_starts(batch, keys)[-1]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


class UnionFind:
    """Union-find that incrementally compacts edges so each node points to the smallest node in its component."""

    def __init__(self) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._unreduced = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add an edge between `a[i]` and `b[i]` for each index `i`."""
        self._links.append(np.stack([a, b]))
        self._unreduced += len(a)
        if self._unreduced > max(1 << 16, self._links[0].shape[1]):
            self._reduce()

    def to_batch(self) -> pa.RecordBatch:
        """Return compacted edges (`a`, `b`) with the same connectivity as the added edges."""
        self._reduce()
        return pa.record_batch(list(self._links[0]), ["a", "b"])

    def _reduce(self) -> None:
        nodes, endpoints = np.unique(np.hstack(self._links), return_inverse=True)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent[parent], parent):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        root_edges = np.stack([nodes, nodes[parent]])
        self._links, self._unreduced = [
            np.ascontiguousarray(root_edges[:, root_edges[0] != root_edges[1]])
        ], 0


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    union_find = UnionFind()
    for batch in batches:
        union_find.add(batch["a"].to_numpy(), batch["b"].to_numpy())
    yield union_find.to_batch()


def find_duplicate_groups(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` should be materialized, with long columns `a` and `b`. Duplicate clusters are dense, so each
    task first contracts its partition to a forest. The distributed passes then only merge the forests.
    """
    coalesced_edges = edges.select("a", "b").coalesce(
        edges.count() // links_per_task + 1
    )
    return connected_components(
        coalesced_edges.mapInArrow(_contract_edges, "a long, b long")
    )
