"""Histogram-based gradient-boosted trees, trained with Spark aggregations on any number of rows.

Every bin boundary is a candidate split, so the candidates are fixed by the binning and need no row
sampling. Each tree level takes one aggregation: tasks build histograms by node, feature and bin,
Spark merges them and scores every split, and only the best splits are collected to the driver.
Rows are packed into a columnar layout once, since every level scans all of them. Residuals are
fixed-point integers, so all sums are exact and the model does not depend on how the rows are
partitioned.
"""

import json
import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.kernels.histograms import (
    BIN_COUNTS_SCHEMA,
    PACKED_SCHEMA,
    RESIDUAL_COUNTS_SCHEMA,
    Examples,
    Tree,
)
from hourcast.session import materialize
from hourcast.settings import MAX_DEPTH, BoostingParams

UNITS_PER_LABEL = 1 << 12

_NO_SPLIT_THRESHOLD = 2**31 - 1
_TREES_SCHEMA = (
    "array<struct<features: array<int>, thresholds: array<int>, leaves: array<int>>>"
)


@dataclass(frozen=True)
class BinnedTrees:
    """A fitted tree ensemble. Its size depends only on its `settings`."""

    settings: BoostingParams
    trees: Sequence[Tree]

    @classmethod
    def fit(cls, examples: DataFrame, params: BoostingParams) -> "BinnedTrees":
        """Fit `label` from `bins`, an array of small integers. `lot` is a hash of the row key, used
        to subsample `row_share` of the rows per tree. The first tree uses a learning rate of 1.
        """
        if not 1 <= params.tree_depth <= MAX_DEPTH:
            raise ValueError(f"the depth must be between 1 and {MAX_DEPTH}")
        packed = materialize(_pack_examples(examples))
        trees = []
        (n_features,) = packed.selectExpr(
            "2 * length(bins) div length(residuals)"
        ).first()
        for iteration in range(params.iterations):
            if trees:
                packed = materialize(_update_residuals(packed, trees[-1]))
            trees.append(_grow_tree(packed, n_features, params, iteration))
        return cls(params, trees)

    def predict(self, bins: Column) -> Column:
        trees = _trees_literal(self.trees)
        depth = self.settings.tree_depth
        zero = F.lit(0).cast("long")

        def sum_leaf_values(row_bins: Column) -> Column:
            return F.aggregate(
                trees, zero, lambda acc, tree: acc + _leaf_value(tree, row_bins, depth)
            )

        # Bind the bins to a lambda argument so they are evaluated once, not per tree and level.
        return F.transform(F.array(bins), sum_leaf_values)[0] / UNITS_PER_LABEL

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its settings as one Parquet row. `path` must not already exist."""
        trees = [tree._asdict() for tree in self.trees]
        table = pa.table(
            {"settings": [json.dumps(asdict(self.settings))], "trees": [trees]}
        )
        spark.createDataFrame(
            table, f"settings string, trees {_TREES_SCHEMA}"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinnedTrees":
        params_json, trees = spark.read.parquet(path).first()
        return cls(
            BoostingParams(**json.loads(params_json)), [Tree(*tree) for tree in trees]
        )


def _pack_examples(examples: DataFrame) -> DataFrame:
    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (Examples.of_rows(batch).packed() for batch in batches if len(batch))

    residual = F.rint(UNITS_PER_LABEL * F.col("label")).cast("int").alias("residual")
    return examples.select(F.col("lot").cast("long"), "bins", residual).mapInArrow(
        pack_batches, PACKED_SCHEMA
    )


def _map_packed(
    packed: DataFrame, func: Callable[[Examples], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from func(Examples.of_packed(batch))

    return packed.mapInArrow(map_partition, schema)


def _update_residuals(packed: DataFrame, tree: Tree) -> DataFrame:
    return _map_packed(
        packed, lambda examples: [examples.after(tree).packed()], PACKED_SCHEMA
    )


def _grow_tree(
    packed: DataFrame, n_features: int, params: BoostingParams, iteration: int
) -> Tree:
    def count_bins(level: int, examples: Examples) -> Iterator[pa.RecordBatch]:
        subsample = examples.drawn(params.row_share, seed)
        if len(subsample.lots):
            yield from subsample.bin_counts(
                tree,
                level,
                sampled_features,
                _negative_gradients(subsample.residuals, params.level),
            )

    def count_residuals(examples: Examples) -> Iterator[pa.RecordBatch]:
        yield examples.drawn(params.row_share, seed).residual_counts(tree)

    rng = random.Random(f"{params.seed} {iteration}")
    n_leaves = 2**params.tree_depth
    sampled_features = rng.sample(
        range(n_features), math.ceil(params.feature_share * n_features)
    )
    seed = rng.getrandbits(64)
    tree = Tree([0] * n_leaves, [_NO_SPLIT_THRESHOLD] * n_leaves, [0] * n_leaves)
    for level in range(params.tree_depth):
        histograms = _map_packed(packed, partial(count_bins, level), BIN_COUNTS_SCHEMA)
        splits = _find_best_splits(histograms, params)
        if not splits:
            break
        for node, (feature, threshold) in splits.items():
            tree.features[node], tree.thresholds[node] = feature, threshold

    quantile, n_rows = params.level, F.sum("n")
    total = F.sum(F.col("residual") * F.col("n"))
    if quantile is not None:
        total = n_rows * F.percentile("residual", quantile, F.col("n"))
    leaf_value = (
        (params.learning_rate if iteration else 1)
        * total
        / (n_rows + params.leaf_shrinkage)
    )
    leaves = (
        _map_packed(packed, count_residuals, RESIDUAL_COUNTS_SCHEMA)
        .groupBy("node")
        .agg(leaf_value)
    )
    for node, value in leaves.collect():
        tree.leaves[node - n_leaves] = round(value)
    return tree


def _negative_gradients(residuals: np.ndarray, quantile: float | None) -> np.ndarray:
    if quantile is None:
        return residuals
    scaled_quantile = round(UNITS_PER_LABEL * quantile)
    return np.select(
        [residuals > 0, residuals < 0],
        [scaled_quantile, scaled_quantile - UNITS_PER_LABEL],
    )


def _find_best_splits(
    histograms: DataFrame, params: BoostingParams
) -> dict[int, tuple[int, int]]:
    """Return the best (feature, threshold) for each node with positive gain, using one shuffle."""

    def score_sql(gradient_sum: str, n_rows: str) -> str:
        return f"try_divide(pow({gradient_sum}, 2), {n_rows} + {float(params.leaf_shrinkage)}D)"

    full_window = "PARTITION BY node, feature"
    left_window = "PARTITION BY node, feature ORDER BY bin"
    split_score = f"{score_sql('sum_left', 'n_left')} + {score_sql('sum_all - sum_left', 'n_all - n_left')}"
    best_by_feature = (
        histograms.repartition("node", "feature")
        .groupBy("node", "feature", "bin")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .selectExpr(
            "*",
            *(
                f"sum(n) OVER ({full_window}) AS n_all",
                f"sum(total) OVER ({full_window}) AS sum_all",
            ),
            *(
                f"sum(n) OVER ({left_window}) AS n_left",
                f"sum(total) OVER ({left_window}) AS sum_left",
            ),
        )
        .withColumn("gain", F.expr(f"{split_score} - {score_sql('sum_all', 'n_all')}"))
        .filter(f"gain > 0 AND least(n_left, n_all - n_left) >= {params.min_leaf_rows}")
        .groupBy("node", "feature")
        .agg(F.max(F.struct("gain", "bin")).alias("best"))
        .select("best.gain", "feature", "best.bin", "node")
    )
    sorted_by_gain = sorted(best_by_feature.collect())
    return {
        node: (feature, threshold) for _, feature, threshold, node in sorted_by_gain
    }


def _leaf_value(tree: Column, bins: Column, depth: int) -> Column:
    def select_child(node: Column, _: Column) -> Column:
        return 2 * node + (bins[tree.features[node]] > tree.thresholds[node]).cast(
            "int"
        )

    return tree.leaves[
        F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(1), select_child) - 2**depth
    ]


def _trees_literal(trees: Sequence[Tree]) -> Column:
    """Encode the trees as one JSON literal, since plain `lit` builds an expression per number."""
    return F.from_json(
        F.lit(json.dumps([tree._asdict() for tree in trees])), _TREES_SCHEMA
    )
