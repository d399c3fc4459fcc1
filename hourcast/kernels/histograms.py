"""Per-task row routing and histogram aggregation for training a tree on binned features."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "lots binary, residuals binary, bins binary"
BIN_COUNTS_SCHEMA = "node long, feature long, bin long, n long, total long"
RESIDUAL_COUNTS_SCHEMA = "node long, residual long, n long"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Small enough for a batch to stay in the CPU cache during tree traversal.
_ROUTING_BATCH_ROWS = 8192


class Tree(NamedTuple):
    """Binary decision tree in heap layout, with the root at node 1.

    Node `n` routes a row to `2n + 1` if the feature's bin exceeds the threshold, and to `2n`
    otherwise. `leaves` holds the quantised values of the nodes below the last split.
    """

    features: list[int]
    thresholds: list[int]
    leaves: list[int]


class Examples(NamedTuple):
    """Columnar training rows. `lots` holds sampling keys; `bins` is indexed by (feature, row)."""

    lots: np.ndarray
    residuals: np.ndarray
    bins: np.ndarray

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> "Examples":
        bins = (
            batch["bins"]
            .flatten()
            .cast(pa.int16())
            .to_numpy()
            .reshape(len(batch), -1)
            .T
        )
        return cls(batch["lot"].to_numpy(), batch["residual"].to_numpy(), bins)

    @classmethod
    def of_packed(cls, packed: pa.RecordBatch) -> "Examples":
        sampling_keys, residuals, bins = (
            [np.frombuffer(value.as_buffer(), dtype) for value in packed[name]]
            for name, dtype in zip(cls._fields, (np.uint64, np.int32, np.int16))
        )
        bin_matrices = [
            chunk.reshape(-1, len(keys)) for chunk, keys in zip(bins, sampling_keys)
        ]
        return cls(*map(np.hstack, (sampling_keys, residuals, bin_matrices)))

    def packed(self) -> pa.RecordBatch:
        """Serialise all examples into a single `PACKED_SCHEMA` row."""
        return pa.record_batch([[column.tobytes()] for column in self], self._fields)

    def drawn(self, fraction: float, seed: int) -> "Examples":
        """Sample about `fraction` of the rows by key hash, independently of row position."""
        if fraction == 1:
            return self
        hashes = (self.lots ^ np.uint64(seed)) * _HASH_MULTIPLIER
        is_sampled = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 40 < fraction * 2**24
        return Examples(*(column[..., is_sampled] for column in self))

    def after(self, tree: Tree) -> "Examples":
        """Return the examples with the predictions of `tree` subtracted from their residuals."""
        predictions = np.array(tree.leaves, np.int32)[
            self._leaf_nodes(tree) - len(tree.leaves)
        ]
        return self._replace(residuals=self.residuals - predictions)

    def bin_counts(
        self, tree: Tree, level: int, features: Sequence[int], gradients: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the row count and gradient sum of each non-empty bin of each node at `level`.

        Produces one `BIN_COUNTS_SCHEMA` batch per feature.
        """
        node_indices = self._nodes(tree, level) - 2**level
        weights = gradients.astype(float)
        flat_indices = np.empty_like(node_indices)
        for feature in features:
            min_bin = int(self.bins[feature].min())
            max_bin = int(self.bins[feature].max())
            n_bins = max_bin - min_bin + 1
            np.multiply(node_indices, n_bins, out=flat_indices)
            flat_indices += self.bins[feature]
            flat_indices -= min_bin
            counts = np.bincount(flat_indices)
            totals = np.bincount(flat_indices, weights).astype(np.int64)
            nonempty = np.flatnonzero(counts)
            node_offset, bin_offset = np.divmod(nonempty, n_bins)
            keys = {
                "node": node_offset + 2**level,
                "feature": np.full_like(node_offset, feature),
            }
            aggregates = {"n": counts[nonempty], "total": totals[nonempty]}
            yield pa.record_batch({**keys, "bin": bin_offset + min_bin, **aggregates})

    def residual_counts(self, tree: Tree) -> pa.RecordBatch:
        """Count rows by leaf and residual, returning a `RESIDUAL_COUNTS_SCHEMA` batch."""
        keys = (self._leaf_nodes(tree) << 32) + self.residuals + 2**31
        keys, counts = np.unique(keys, return_counts=True)
        nodes, shifted = np.divmod(keys, 2**32)
        return pa.record_batch(
            {"node": nodes, "residual": shifted - 2**31, "n": counts}
        )

    def _leaf_nodes(self, tree: Tree) -> np.ndarray:
        return self._nodes(tree, len(tree.leaves).bit_length() - 1)

    def _nodes(self, tree: Tree, level: int) -> np.ndarray:
        n_rows, bins = len(self.lots), self.bins.ravel()
        offsets = n_rows * np.array(tree.features)
        thresholds = np.array(tree.thresholds)
        nodes = np.ones(n_rows, np.int64)
        for start in range(0, n_rows, _ROUTING_BATCH_ROWS):
            batch = nodes[start : start + _ROUTING_BATCH_ROWS]
            rows = np.arange(start, start + len(batch))
            for _ in range(level):
                batch += batch + (
                    bins.take(offsets.take(batch) + rows) > thresholds.take(batch)
                )
        return nodes
