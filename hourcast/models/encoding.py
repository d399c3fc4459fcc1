"""Arrow serialization of models and matrices. Models are stored as plain columns, never pickled."""

import numpy as np
import pyarrow as pa

from hourcast.kernels.boosting import Model

# Splits are stored in tree order. Most leaves of a deep tree are empty, so `leaf_values` holds
# little-endian float32 vectors only for the leaves set in `leaf_bitmap`.
MODEL_SCHEMA = pa.schema(
    {
        "tree_depth": pa.int32(),
        "iterations": pa.int32(),
        "base": pa.list_(pa.float64()),
        "scale": pa.float64(),
        "split_features": pa.list_(pa.int32()),
        "split_thresholds": pa.list_(pa.float64()),
        "leaf_bitmap": pa.binary(),
        "leaf_values": pa.binary(),
    }
)


def model_to_row(model: Model) -> dict:
    iterations, depth = model.split_features.shape
    bitmap = np.zeros(-(-iterations * 2**depth // 8), np.uint8)
    np.add.at(
        bitmap,
        model.leaf_numbers >> 3,
        (128 >> model.leaf_numbers % 8).astype(np.uint8),
    )
    return {
        "tree_depth": depth,
        "iterations": iterations,
        "base": model.base,
        "scale": model.scale,
        "split_features": model.split_features.ravel(),
        "split_thresholds": model.split_thresholds.ravel(),
        "leaf_bitmap": bitmap.tobytes(),
        "leaf_values": model.leaves.astype("<f4").tobytes(),
    }


def model_from_row(row: dict) -> Model:
    iterations = row["iterations"]
    depth = row["tree_depth"]
    n_horizons = len(row["base"])
    bitmap = np.frombuffer(row["leaf_bitmap"], np.uint8)
    nonzero_offsets = np.flatnonzero(bitmap)
    byte_indices, bit_indices = np.divmod(
        np.flatnonzero(np.unpackbits(bitmap[nonzero_offsets])), 8
    )
    return Model(
        np.array(row["base"]),
        row["scale"],
        np.reshape(row["split_features"], (iterations, depth)),
        np.reshape(row["split_thresholds"], (iterations, depth)),
        8 * nonzero_offsets[byte_indices] + bit_indices,
        np.frombuffer(row["leaf_values"], "<f4").reshape(-1, n_horizons),
    )


def as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to matrix rows. Nulls become NaN, which fails every split test."""
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
