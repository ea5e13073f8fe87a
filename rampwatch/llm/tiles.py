"""Exact candidate verification for a similarity join.

Each pair of cells forms a tile, in which a matrix product compares every set in one cell with every set in the other.
``cells`` has columns ``cell`` and ``members``; ``pairs`` has columns ``cell`` and ``other``, which may be equal.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rampwatch.llm.common.arrays import bounds_to_segment_ids
from rampwatch.operators.frames import select_columns

_MATRIX_ENTRIES = 1 << 22


def find_similar_pairs(
    cells: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per pair that meets the threshold: ``node``, ``other`` and their ``jaccard`` similarity."""
    return _verify_candidates(
        cells, pairs, partial(_emit_similar_pairs, threshold), "jaccard double"
    )


def spanning_links(
    cells: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each linked ``node`` per tile, with its component representative (``other``) and number of ``links``."""
    return _verify_candidates(
        cells, pairs, partial(_emit_spanning_edges, threshold), "links long"
    )


def _verify_candidates(
    cells: DataFrame, pairs: DataFrame, emit_edges: Callable, extra_field: str
) -> DataFrame:
    node_type = (
        cells.schema["members"].dataType.elementType["node"].dataType.simpleString()
    )
    joined = pairs.join(cells, "cell").join(
        cells.toDF("other", "other_members"), "other"
    )
    tiles = select_columns(
        joined, "members", "other_members", is_diagonal="cell = other"
    )
    return tiles.mapInArrow(
        emit_edges, f"node {node_type}, other {node_type}, {extra_field}"
    )


class _TileBatch:
    """A batch of tiles, with the members of all cells indexed consecutively."""

    def __init__(self, batch: pa.RecordBatch):
        cells = pa.concat_arrays([batch["members"], batch["other_members"]])
        self.nodes, copies, sizes, shingles = cells.values.flatten()
        self.copies = copies.to_numpy()
        self.sizes = sizes.to_numpy()
        self._cell_bounds = cells.offsets.to_numpy()
        self._shingles = shingles.values.to_numpy()
        self._set_bounds = shingles.offsets.to_numpy()
        self._is_diagonal = batch["is_diagonal"].to_pylist()

    def links(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (left member indices, right member indices, Jaccard similarities) for each tile with similar pairs."""
        for tile, is_diagonal in enumerate(self._is_diagonal):
            other_cell = tile if is_diagonal else tile + len(self._is_diagonal)
            left, right = (
                np.arange(*self._cell_bounds[cell : cell + 2])
                for cell in (tile, other_cell)
            )
            intersections = self._intersections(left, right)
            unions = self.sizes[left, None] + self.sizes[right] - intersections
            is_similar = (
                intersections * threshold.denominator >= unions * threshold.numerator
            )
            rows, columns = np.nonzero(
                np.triu(is_similar, 1) if is_diagonal else is_similar
            )
            if len(rows):
                yield left[rows], right[columns], intersections[rows, columns] / unions[
                    rows, columns
                ]

    def edges(
        self, left: np.ndarray, right: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build a record batch of edges from pairs of member indices, with additional ``columns``."""
        return pa.record_batch(
            {"node": self.nodes.take(left), "other": self.nodes.take(right), **columns}
        )

    def _intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        bounds = [
            self._set_bounds[members[0] : members[-1] + 2] for members in (left, right)
        ]
        common_shingles = np.intersect1d(
            *(self._shingles[set_bounds[0] : set_bounds[-1]] for set_bounds in bounds)
        )
        counts = np.zeros((len(left), len(right)), dtype=np.int64)
        step = _MATRIX_ENTRIES // max(len(left), len(right))
        for start in range(0, len(common_shingles), step):
            left_matrix, right_matrix = (
                self._incidence(set_bounds, common_shingles[start : start + step])
                for set_bounds in bounds
            )
            counts += (left_matrix @ right_matrix.T).astype(np.int64)
        return counts

    def _incidence(self, bounds: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
        shingles = self._shingles[bounds[0] : bounds[-1]]
        columns = np.searchsorted(vocabulary, shingles)
        in_vocabulary = vocabulary.take(columns, mode="clip") == shingles
        matrix = np.zeros((len(bounds) - 1, len(vocabulary)), dtype=np.float32)
        matrix[bounds_to_segment_ids(bounds)[in_vocabulary], columns[in_vocabulary]] = 1
        return matrix


def _emit_similar_pairs(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in map(_TileBatch, batches):
        for left, right, jaccard in tiles.links(threshold):
            yield tiles.edges(left, right, jaccard=jaccard)


def _emit_spanning_edges(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each linked member to its component's first member in the tile, with its linked row count."""
    for tiles in map(_TileBatch, batches):
        if components := [
            _label_components(left, right, tiles.copies)
            for left, right, _ in tiles.links(threshold)
        ]:
            members, representatives, link_counts = np.concatenate(components, axis=1)
            yield tiles.edges(members, representatives, links=link_counts)


def _label_components(
    left: np.ndarray, right: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    members, src = np.unique(np.concatenate([left, right]), return_inverse=True)
    dst = np.roll(src, len(left))
    link_counts = np.zeros(len(members), dtype=np.int64)
    labels = np.arange(len(members))
    np.add.at(link_counts, src, copies[members[dst]])
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return np.stack([members, members[labels], link_counts])
