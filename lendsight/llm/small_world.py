"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over one shard.

Queries traverse the graph in batches, so each step is a vectorized NumPy operation.
"""

import io
from dataclasses import dataclass
from typing import Self

import numpy as np

DEGREE = 16
BUILD_BEAM_WIDTH = 32
QUERY_BATCH_SIZE = 256

_NO_NODE = -1


@dataclass(frozen=True)
class HnswIndex:
    """A range search index for unit ``vectors`` within a cosine ``threshold`` of a query.

    The vectors must be in random order, since each layer (stored top first) holds the first
    sixteenth of the layer below. A vector that meets the threshold with an earlier one is not
    inserted as a node; ``host`` maps it to that representative instead. This prevents
    near-duplicates from filling the beam and stalling the search.
    """

    vectors: np.ndarray
    threshold: float
    host: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, threshold: float) -> Self:
        index = cls(vectors, threshold, np.arange(len(vectors), dtype=np.int32), [])
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > 2 * DEGREE:
            layer_sizes.insert(0, layer_sizes[0] // DEGREE)
        for size in layer_sizes:
            index.layers.append(index._new_layer(size))
        return index

    @classmethod
    def from_bytes(
        cls, vectors: np.ndarray, threshold: float, serialized: bytes
    ) -> Self:
        host, *layers = np.load(io.BytesIO(serialized)).values()
        return cls(vectors, threshold, host, layers)

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), self.host, *self.layers)
        return buffer.getvalue()

    def links(
        self, queries: np.ndarray, beam: int, starts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a query-by-vector mask of the matches found at or above the threshold.

        Matches are verified in double precision. Search starts at the top layer unless ``starts``
        gives a nearby entry point for each query. A beam as wide as the shard triggers a full scan.
        A query also falls back to a full scan if even its farthest candidate could represent a
        matching near-duplicate, since any number of such nodes may lie outside the beam.
        """
        matches = np.zeros((len(queries), len(self.vectors)), bool)
        vectors_f32 = self.vectors.astype(np.float32)
        # A matching near-duplicate's representative is within twice the threshold angle of the query.
        min_cosine = np.cos(min(2 * np.arccos(self.threshold), np.pi)) - 1e-4
        for offset in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[offset:][:QUERY_BATCH_SIZE]
            result = matches[offset:][:QUERY_BATCH_SIZE]
            if beam >= len(vectors_f32):
                result[:] = batch @ self.vectors.T >= self.threshold
                continue
            batch_f32 = batch.astype(np.float32)
            if starts is None:
                entry_points = _find_entry_points(
                    vectors_f32, self.layers[:-1], batch_f32
                )
            else:
                entry_points = starts[offset:][:QUERY_BATCH_SIZE]
            candidates, cosines = _search_layer(
                vectors_f32, self.layers[-1], batch_f32, entry_points, beam
            )
            in_range = np.zeros((len(batch), len(vectors_f32) + 1), bool)
            np.put_along_axis(in_range, candidates, cosines >= min_cosine, axis=1)
            columns = np.flatnonzero(in_range.any(axis=0)[self.host])
            is_match = batch @ self.vectors[columns].T >= self.threshold
            result[:, columns] = is_match & in_range[:, self.host[columns]]
            if (needs_full_scan := cosines[:, -1] >= min_cosine).any():
                result[needs_full_scan] = self.links(
                    batch[needs_full_scan], len(vectors_f32)
                )
        return matches

    def _new_layer(self, size: int) -> np.ndarray:
        """Build a layer by inserting the first ``size`` vectors in batches of increasing size.

        Each node stores its selected neighbours plus reverse links to its most similar in-neighbours.
        """
        vectors_f32 = self.vectors[:size].astype(np.float32)
        links = np.full((size, 2 * DEGREE), _NO_NODE, np.int32)
        reverse_weights = np.full((size, DEGREE), -np.inf, np.float32)
        upper_size = len(self.layers[-1]) if self.layers else 1
        n_inserted = 1
        while n_inserted < size:
            batch = np.arange(
                n_inserted, min(size, n_inserted + min(n_inserted, QUERY_BATCH_SIZE))
            )
            entry_points = _find_entry_points(
                vectors_f32,
                self.layers if n_inserted >= upper_size else [],
                vectors_f32[batch],
            )
            candidates, cosines = _search_layer(
                vectors_f32, links, vectors_f32[batch], entry_points, BUILD_BEAM_WIDTH
            )
            is_earlier = np.tri(len(batch), k=-1, dtype=bool)
            batch_cosines = np.where(
                is_earlier, vectors_f32[batch] @ vectors_f32[batch].T, -np.inf
            )
            cosines = np.hstack([cosines, batch_cosines])
            candidates = np.hstack([candidates, np.tile(batch, (len(batch), 1))])

            for row in np.flatnonzero(
                (batch >= upper_size) & (cosines.max(axis=1) >= self.threshold)
            ):
                duplicates = candidates[row, cosines[row] >= self.threshold]
                self.host[batch[row]] = next(
                    iter(duplicates[self.host[duplicates] == duplicates]), batch[row]
                )
            cosines[self.host[candidates] != candidates] = -np.inf
            cosines[self.host[batch] != batch] = -np.inf

            neighbours, cosines = _select_diverse_neighbours(
                vectors_f32, *_select_top_k(candidates, cosines, BUILD_BEAM_WIDTH)
            )
            links[batch, :DEGREE] = neighbours
            _add_reverse_links(
                links[:, DEGREE:], reverse_weights, batch, neighbours, cosines
            )
            n_inserted += len(batch)
        return links


def _find_entry_points(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray
) -> np.ndarray:
    entry_points = np.zeros(len(queries), np.int32)
    for links in layers:
        entry_points = _search_layer(vectors, links, queries, entry_points, beam=1)[0][
            :, 0
        ]
    return entry_points


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search one layer best-first and return each query's ``beam`` nearest nodes and their cosines."""
    nearest = np.full((len(queries), beam), _NO_NODE, np.int32)
    cosines = np.full(nearest.shape, -np.inf, np.float32)
    nearest[:, 0], cosines[:, 0] = entry_points, np.einsum(
        "ij,ij->i", vectors[entry_points], queries
    )
    # The extra last column is indexed by the _NO_NODE sentinel.
    is_visited, is_expanded = np.zeros((2, len(queries), len(links) + 1), bool)
    active = np.arange(len(queries))
    is_visited[:, _NO_NODE] = is_expanded[:, _NO_NODE] = is_visited[
        active, entry_points
    ] = True
    current = entry_points
    while len(active):
        rows, neighbours = active[:, None], links[current]
        new_cosines = (vectors[neighbours] @ queries[active, :, None])[..., 0]
        new_cosines[is_visited[rows, neighbours]] = -np.inf
        is_visited[rows, neighbours] = is_expanded[active, current] = True
        nodes, cosines[active] = _select_top_k(
            np.hstack([nearest[active], neighbours]),
            np.hstack([cosines[active], new_cosines]),
            beam,
        )
        nearest[active] = nodes
        is_open = ~is_expanded[rows, nodes]
        has_open = is_open.any(axis=1)
        active = active[has_open]
        current = nodes[has_open, is_open[has_open].argmax(axis=1)]
    return nearest, cosines


def _select_top_k(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    return _gather_candidates(nodes, cosines, np.argsort(-cosines, axis=1)[:, :k])


def _gather_candidates(
    nodes: np.ndarray, cosines: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nodes, cosines = (
        np.take_along_axis(values, indices, axis=1) for values in (nodes, cosines)
    )
    return np.where(cosines > -np.inf, nodes, _NO_NODE), cosines


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``DEGREE`` neighbours from candidates sorted by descending similarity.

    Prefers candidates that are closer to the new node than to any already selected neighbour.
    """
    node_vectors = vectors[nodes]
    dominates = np.triu(
        node_vectors @ node_vectors.transpose(0, 2, 1) > cosines[:, None, :], k=1
    )
    is_dominated = nodes == _NO_NODE
    for rank in range(nodes.shape[1]):
        is_dominated |= dominates[:, rank] & ~is_dominated[:, rank, None]
    return _gather_candidates(
        nodes, cosines, np.argsort(is_dominated, axis=1, kind="stable")[:, :DEGREE]
    )


def _add_reverse_links(
    links: np.ndarray,
    weights: np.ndarray,
    batch: np.ndarray,
    neighbours: np.ndarray,
    cosines: np.ndarray,
) -> None:
    """Replace each neighbour's lowest-weight reverse link if the new node is more similar."""
    rows, columns = np.nonzero(neighbours != _NO_NODE)
    sources = batch[rows]
    targets = neighbours[rows, columns]
    cosines = cosines[rows, columns]
    while len(targets):
        unique_targets, edge_indices = np.unique(targets, return_index=True)
        min_slots = weights[unique_targets].argmin(axis=1)
        is_closer = cosines[edge_indices] > weights[unique_targets, min_slots]
        slots = unique_targets[is_closer], min_slots[is_closer]
        links[slots], weights[slots] = (
            sources[edge_indices[is_closer]],
            cosines[edge_indices[is_closer]],
        )
        pending = np.delete(np.arange(len(targets)), edge_indices)
        sources = sources[pending]
        targets = targets[pending]
        cosines = cosines[pending]
