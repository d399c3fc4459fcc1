"""Multi-output gradient boosting with one value per horizon in each leaf (Friedman, 2001).

Trees are symmetric (oblivious): all nodes at a level share one split, which regularises well on the
few hundred days available per process. Each tree draws one random candidate threshold per feature
(Geurts et al., 2006) and scores the candidates on a one-dimensional gradient sketch (Iosipoi and
Vakhrushev, 2022), so the cost of the split search is independent of the number of horizons. Each
tree is fitted to the residuals of the previous trees, and its leaf values step towards the loss
minimiser for their rows. Only non-empty leaves are stored, so model size scales with the row count
rather than the depth.

With so few rows, NumPy call overhead dominates the arithmetic. Multiple series are therefore
trained as a batch, using disjoint bins of shared histograms. Each model is identical to the one
produced by training its series separately.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import islice
from typing import NamedTuple

import numpy as np

from hourcast.settings import MAX_DEPTH, BoostingParams

# Limits per prediction batch: the number of (tree, row) pairs and of possible leaves.
PREDICTION_CELLS = 4_000
PREDICTION_LEAVES = 1 << 20

# Smaller leaf values are zeroed so that leaf sums are exact and independent of summation order.
MIN_LEAF_VALUE = 2.0**-26

# Beyond this depth most nodes are empty, so only non-empty nodes are indexed.
_DENSE_LEVELS = 8


class ModelFitError(ValueError):
    """Raised when a model cannot be fitted with the given targets or settings."""


class Model(NamedTuple):
    """Tree ensemble that predicts `base` plus `scale` times the sum of one leaf per tree.

    Level `i` of a tree sets bit `i` of the leaf number if its feature exceeds its threshold, and
    the higher bits hold the tree index. `leaves` holds the values for the sorted `leaf_numbers`;
    all other leaves are zero.
    """

    base: np.ndarray
    scale: float
    split_features: np.ndarray
    split_thresholds: np.ndarray
    leaf_numbers: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray, stages: Sequence[int] = ()) -> np.ndarray:
        """Return predictions indexed by (stage, row, horizon).

        Each stage is a tree count. By default there is a single stage that uses all trees.
        """
        n_trees, depth = self.split_features.shape
        columns = np.ascontiguousarray(features.T)
        leaves = np.insert(self.leaves, 0, 0, axis=0)
        batch_size = max(
            min(PREDICTION_CELLS // len(features), PREDICTION_LEAVES >> depth), 1
        )
        stage_ends = stages or [n_trees]
        totals = np.zeros((len(stage_ends), len(features), len(self.base)))
        for total, stage_start, stage_end in zip(totals, [0, *stage_ends], stage_ends):
            for start in range(stage_start, stage_end, batch_size):
                leaf_indices = self._reached(
                    columns, start, min(start + batch_size, stage_end)
                )
                total += leaves.take(leaf_indices, axis=0).sum(axis=0, dtype=float)
        return self.base + self.scale * totals.cumsum(axis=0)

    def first(self, n_trees: int) -> "Model":
        """Return the model truncated to its first `n_trees` trees."""
        mask = self.leaf_numbers < n_trees << self.split_features.shape[1]
        splits = self.split_features[:n_trees], self.split_thresholds[:n_trees]
        return Model(
            self.base, self.scale, *splits, self.leaf_numbers[mask], self.leaves[mask]
        )

    def _reached(self, columns: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the 1-based index into `leaves` for each (tree, row), or 0 for an empty leaf."""
        depth = self.split_features.shape[1]
        trees = slice(start, stop)
        goes_right = (
            columns[self.split_features[trees]] > self.split_thresholds[trees, :, None]
        )
        bits = 1 << np.arange(depth, dtype=np.uint16)[:, None]
        leaf_numbers = (goes_right * bits).sum(axis=1, dtype=np.uint16)
        low, high = self.leaf_numbers.searchsorted([start << depth, stop << depth])
        lookup = np.zeros(stop - start << depth, np.intp)
        lookup[self.leaf_numbers[low:high] - (start << depth)] = np.arange(
            low + 1, high + 1
        )
        return lookup[leaf_numbers + (np.arange(stop - start) << depth)[:, None]]


class Examples(NamedTuple):
    """Training rows for one series, where the targets equal `base + scale * residuals`."""

    features: np.ndarray
    residuals: np.ndarray
    base: np.ndarray
    scale: float

    @classmethod
    def of(
        cls, features: np.ndarray, targets: np.ndarray, params: BoostingParams
    ) -> "Examples":
        offsets = targets - targets[0]
        level = params.level
        if not (np.isfinite(offsets).all() and 1 <= params.tree_depth <= MAX_DEPTH):
            raise ModelFitError(
                f"targets must be finite and the depth between 1 and {MAX_DEPTH}"
            )
        base = targets[0] + (
            offsets.mean(0) if level is None else np.quantile(offsets, level, 0)
        )
        scale = float(np.abs(targets - base).max())
        if not np.isfinite(scale):
            raise ModelFitError("the targets are too far apart")
        return cls(features, (targets - base) / (scale or 1.0), base, scale)


def boost(
    features: np.ndarray,
    targets: np.ndarray,
    params: BoostingParams,
    stages: Sequence[int] = (),
) -> Iterator[Model]:
    """Yield the final model, or one model for each tree count in the ascending `stages`."""
    stages = [max(stage, 0) for stage in stages or [params.iterations]]
    final_params = replace(params, iterations=stages[-1])
    (model,) = boost_together([Examples.of(features, targets, params)], final_params)
    yield from map(model.first, stages)


def boost_together(
    series: Sequence[Examples], params: BoostingParams
) -> Iterator[Model]:
    """Yield one model per series, each bit-identical to training that series separately."""
    if params.row_share < 1 and len(series) > 1:
        # Row sampling advances the RNG according to series length, so the RNG cannot be shared.
        for examples in series:
            yield from boost_together([examples], params)
        return
    n_trees = max(params.iterations, 0)
    depth = params.tree_depth
    split_features, thresholds, leaf_numbers, leaves = zip(
        *islice(_grow_trees(series, params), max(n_trees, 1))
    )
    tree_ids = np.arange(len(leaf_numbers)).repeat(list(map(len, leaf_numbers)))
    series_ids, leaf_numbers = np.divmod(np.concatenate(leaf_numbers), 1 << depth)
    leaf_numbers = leaf_numbers + (tree_ids << depth)
    leaves = np.concatenate(leaves)
    splits_by_series = zip(
        np.stack(split_features, axis=1), np.stack(thresholds, axis=1)
    )
    for series_id, (examples, splits) in enumerate(zip(series, splits_by_series)):
        indices = np.flatnonzero(series_ids == series_id)
        values = leaves.take(indices, axis=0)
        values *= np.abs(values) >= MIN_LEAF_VALUE
        nonzero = values.any(axis=1)
        yield Model(
            examples.base,
            examples.scale,
            *splits,
            leaf_numbers[indices[nonzero]],
            values[nonzero],
        ).first(n_trees)


def _grow_trees(series: Sequence[Examples], params: BoostingParams) -> Iterator[tuple]:
    """Yield each round's split features, thresholds, leaf numbers and leaf values for all series.

    The bits of a leaf number above the tree depth hold the series index.
    """
    features = np.concatenate([examples.features for examples in series])
    residuals = np.concatenate([examples.residuals for examples in series])
    (n_rows, n_features), n_horizons, level = (
        features.shape,
        residuals.shape[1],
        params.level,
    )
    lengths = np.array([len(examples.features) for examples in series])
    unique_ids = np.arange(len(series))
    starts = lengths.cumsum() - lengths
    series_ids = unique_ids.repeat(lengths)
    spans = list(map(slice, starts.tolist(), lengths.cumsum().tolist()))

    columns = np.arange(n_features)
    rng = np.random.default_rng(params.seed)
    sorted_features = np.concatenate(
        [np.sort(examples.features, axis=0) for examples in series]
    )
    is_below_max = sorted_features < sorted_features[starts + lengths - 1][series_ids]
    n_below_max = np.maximum([is_below_max[span].sum(axis=0) for span in spans], 1)
    n_candidates = math.ceil(params.feature_share * n_features)
    root_bins = series_ids[:, None] * n_candidates + np.arange(n_candidates)
    leaf_bins = np.arange(
        n_horizons * max(n_rows, len(series) << _DENSE_LEVELS)
    ).reshape(-1, n_horizons)
    # Avoid division by zero for empty nodes.
    shrinkage = max(params.leaf_shrinkage, 1e-9)
    while True:
        ranks = (rng.random(n_features) * n_below_max).astype(int)
        thresholds = sorted_features[starts[:, None] + ranks, columns]
        rows = _sample_indices(rng, n_rows, params.row_share)
        candidates = _sample_indices(rng, n_features, params.feature_share)
        goes_right = features > thresholds.repeat(lengths, axis=0)
        sample = residuals[rows]
        gradients = (
            sample
            if level is None
            else (sample > 0) * level - (sample < 0) * (1 - level)
        )
        weights = _weights(
            [gradients[span] for span in spans], rng.standard_normal(n_horizons)
        )
        candidate_outcomes = np.ascontiguousarray(goes_right[rows][:, candidates])
        splits = _choose_splits(
            candidate_outcomes, weights, root_bins[rows], params.tree_depth, shrinkage
        )
        split_features = columns[candidates][splits]
        leaf_numbers, leaf_indices = _assign_leaves(
            goes_right, split_features, series_ids
        )

        counts = np.bincount(leaf_indices[rows], minlength=len(leaf_numbers))
        if level is None:
            row_bins = leaf_bins.take(leaf_indices[rows], axis=0).ravel()
            sums = np.bincount(
                row_bins, sample.ravel(), len(counts) * n_horizons
            ).reshape(-1, n_horizons)
        else:
            sums = (
                _leaf_quantiles(sample, leaf_indices[rows], counts, level)
                * counts[:, None]
            )
        step_sizes = (
            params.learning_rate
            * (counts >= params.min_leaf_rows)
            / (counts + shrinkage)
        )
        leaves = sums * step_sizes[:, None]
        active = np.flatnonzero(step_sizes)
        residuals -= leaves.take(leaf_indices, axis=0)
        leaves = leaves.take(active, axis=0).astype(np.float32)
        yield split_features, thresholds[
            unique_ids[:, None], split_features
        ], leaf_numbers[active], leaves


def _sample_indices(
    rng: np.random.Generator, total: int, fraction: float
) -> np.ndarray | slice:
    return (
        slice(None)
        if fraction == 1
        else rng.permutation(total)[: math.ceil(fraction * total)]
    )


def _weights(gradients: Sequence[np.ndarray], direction: np.ndarray) -> np.ndarray:
    """Return 1 plus each row's gradient sketch, scaled to an L1 norm below 0.5 per series.

    A single histogram then encodes both a child's row count (the nearest integer) and its sketch
    sum (the remainder).
    """
    sketches = [grad.dot(grad.dot(direction).dot(grad)) for grad in gradients]
    return 1 + np.concatenate(
        [s / (4 * np.add.reduce(np.abs(s)) or 1) for s in sketches]
    )


def _choose_splits(
    goes_right: np.ndarray,
    weights: np.ndarray,
    root_bins: np.ndarray,
    depth: int,
    shrinkage: float,
) -> np.ndarray:
    """Greedily select the splits for each series, using one histogram per level.

    The histogram is indexed by (child, series, feature). `root_bins` holds each row's bins in
    child 0.
    """
    n_features = goes_right.shape[1]
    width = int(root_bins[-1, -1]) + 1
    series_ids = root_bins[:, 0] // n_features
    row_starts = np.arange(0, goes_right.size, n_features)
    weights = weights.repeat(n_features)
    child_bins = root_bins + goes_right * np.min_scalar_type(width).type(width)
    splits, n_bins = [], 2 * width
    while True:
        gains = np.bincount(child_bins.ravel(), weights, n_bins)
        counts = np.rint(gains)
        gains -= counts
        gains *= gains
        counts += shrinkage
        gains /= counts
        splits.append(
            np.add.reduce(gains.reshape(-1, width)).reshape(-1, n_features).argmax(1)
        )
        if len(splits) == depth:
            return np.array(splits).T
        if len(splits) <= _DENSE_LEVELS:
            child_bins += (
                goes_right.take(row_starts + splits[-1].take(series_ids)) * n_bins
            )[:, None]
            n_bins *= 2
        else:
            nodes, node_indices = _assign_leaves(
                goes_right, np.array(splits).T, series_ids
            )
            node_indices -= nodes.searchsorted(series_ids << len(splits))
            child_bins = child_bins % (2 * width) + 2 * width * node_indices[:, None]
            n_bins = 2 * width * (node_indices.max() + 1)


def _assign_leaves(
    goes_right: np.ndarray, splits: np.ndarray, series_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted leaf numbers covering all non-empty leaves, and each row's index into them."""
    n_series, depth = splits.shape
    outcomes = goes_right.take(
        splits.T.take(series_ids, 1)
        + np.arange(0, goes_right.size, goes_right.shape[1])
    )
    bits = 1 << np.arange(depth, dtype=np.uint16)[:, None]
    leaf_numbers = (series_ids << depth) + np.add.reduce(
        outcomes * bits, dtype=np.uint16
    )
    if depth > _DENSE_LEVELS:
        return np.unique(leaf_numbers, return_inverse=True)
    return np.arange(n_series << depth), leaf_numbers


def _leaf_quantiles(
    residuals: np.ndarray, leaf_indices: np.ndarray, counts: np.ndarray, level: float
) -> np.ndarray:
    """Return the residual that minimises the quantile loss for each (leaf, horizon).

    Values for empty leaves are arbitrary.
    """
    by_value = residuals.argsort(axis=0)
    by_leaf = leaf_indices.astype(np.uint16)[by_value].argsort(axis=0, kind="stable")
    ranks = counts.cumsum() - counts + np.ceil(level * counts).astype(int) - 1
    return np.take_along_axis(
        residuals, np.take_along_axis(by_value, by_leaf[ranks], 0), 0
    )
