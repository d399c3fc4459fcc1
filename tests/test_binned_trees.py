from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.models.binned_trees import UNITS_PER_LABEL, BinnedTrees
from hourcast.settings import BoostingParams
from tests.support import temporary_conf, create_df, to_sorted_pandas

SETTINGS = BoostingParams(
    tree_depth=3, iterations=3, learning_rate=0.5, min_leaf_rows=5
)

_RANDOM = np.random.default_rng(0)
BINS = _RANDOM.integers(-4, 5, (600, 4))
LABELS = (
    (BINS[:, 0] > 1) * BINS[:, 1] + 0.3 * BINS[:, 2] + _RANDOM.exponential(size=600)
)


def create_training_df(spark, num_partitions=2):
    data = zip(range(len(BINS)), BINS.tolist(), LABELS)
    return create_df(
        spark, "lot BIGINT, bins ARRAY<INT>, label DOUBLE", data
    ).repartition(num_partitions)


def collect_predictions(spark, model):
    predictions = create_training_df(spark).withColumn(
        "fitted", model.predict(F.col("bins"))
    )
    return to_sorted_pandas(predictions, "lot").fitted.to_numpy()


def reference_leaves(row_indices, gradients, depth):
    """Return each leaf's row indices, using an exhaustive split search on the raw rows."""
    if not depth:
        return [row_indices]

    def score_node(indices):
        return gradients[indices].sum() ** 2 / (len(indices) + 1)

    masks = (
        BINS[row_indices, feature] > threshold
        for feature in range(4)
        for threshold in range(-4, 5)
    )
    splits = [(row_indices[~mask], row_indices[mask]) for mask in masks]
    candidates = [
        (row_indices,),
        *(split for split in reversed(splits) if min(map(len, split)) >= 5),
    ]
    best_split = max(candidates, key=lambda split: sum(map(score_node, split)))
    return [
        leaf
        for child in best_split
        for leaf in reference_leaves(child, gradients, depth - 1)
    ]


@pytest.mark.parametrize(
    "settings", [SETTINGS, replace(SETTINGS, loss="quantile", quantile=0.75)]
)
def test_trees_match_exhaustive_split_search(spark, settings):
    fitted = np.zeros(len(BINS))
    level = settings.level
    for learning_rate in (1, 0.5, 0.5):
        residuals = np.rint(LABELS * UNITS_PER_LABEL) - fitted
        gradients = (
            (residuals > 0) * level - (residuals < 0) * (1 - level)
            if level
            else residuals
        )
        for leaf in reference_leaves(np.arange(len(BINS)), gradients, 3):
            total = (
                len(leaf) * np.quantile(residuals[leaf], level)
                if level
                else residuals[leaf].sum()
            )
            fitted[leaf] += round(learning_rate * total / (len(leaf) + 1))
    model = BinnedTrees.fit(create_training_df(spark), settings)
    np.testing.assert_array_equal(
        collect_predictions(spark, model), fitted / UNITS_PER_LABEL
    )


def test_rare_bin_is_a_split_candidate(spark):
    train_df = spark.range(400_000).selectExpr(
        "id AS lot",
        "array(int(IF(id < 5, 200, id % 200))) AS bins",
        "IF(id < 5, 6D, 0) AS label",
    )
    (tree,) = BinnedTrees.fit(
        train_df, replace(SETTINGS, tree_depth=1, iterations=1)
    ).trees
    assert (tree.thresholds[1], tree.leaves) == (199, [0, 5 * UNITS_PER_LABEL])


def test_saved_model_depends_on_seed_but_not_partitioning(spark, tmp_path):
    settings = replace(
        SETTINGS, tree_depth=2, iterations=2, row_share=0.5, feature_share=0.5
    )
    BinnedTrees.fit(create_training_df(spark, 1), settings).save(
        spark, str(tmp_path / "model")
    )
    loaded = BinnedTrees.load(spark, str(tmp_path / "model"))
    assert loaded == BinnedTrees.fit(create_training_df(spark, 5), settings)
    assert (
        loaded.trees
        != BinnedTrees.fit(create_training_df(spark), replace(settings, seed=1)).trees
    )


def test_model_is_independent_of_arrow_batch_size(spark):
    settings = replace(SETTINGS, tree_depth=2, iterations=2, row_share=0.1)
    with temporary_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        small_batch_model = BinnedTrees.fit(create_training_df(spark), settings)
    assert small_batch_model == BinnedTrees.fit(create_training_df(spark), settings)


def test_constant_labels_produce_single_leaf(spark):
    train_df = create_training_df(spark).withColumn("label", F.lit(-2.0))
    model = BinnedTrees.fit(train_df, replace(SETTINGS, iterations=1, leaf_shrinkage=0))
    assert model.trees[0].leaves == [-2 * UNITS_PER_LABEL] + [0] * 7
