"""Train many small models in one job: Spark groups origins by series and each task fits its groups.

A training matrix has one row per series and day, regardless of the raw data volume, so the work
scales with the number of series, versions and trials. Each model is fitted once on all origins of
its series. Even ten years of hourly origins take only about 40 MB.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from hourcast.kernels.boosting import Model
from hourcast.models.encoding import (
    MODEL_SCHEMA,
    as_lists,
    as_matrix,
    model_from_row,
    model_to_row,
)
from hourcast.models.files import ModelFiles
from hourcast.models.teams import (
    PER_SERIES_SETTINGS,
    TEAM_SERIES,
    iter_series,
    fit_in_batches,
)
from hourcast.operators.features import feature_vector
from hourcast.session import get_task_count
from hourcast.settings import BY_SERIES, BoostingParams, ForecastSpec

_FITTED_SCHEMA = pa.schema(
    [("n_origins", pa.int64()), ("fit_seconds", pa.int32()), *MODEL_SCHEMA]
)
_PREDICTIONS_SCHEMA = pa.schema(
    {"predictions": pa.list_(pa.float64()), "iterations": pa.int32()}
)
_TRAINING_COLUMNS = ("origin", *PER_SERIES_SETTINGS, "features", "targets")

# Fit times vary, so schedule several tasks per core to balance the load.
_FITTING_TASKS_PER_CORE = 3

# Each task sorts its models before writing. This many take about 70 MB with default parameters.
MODELS_PER_TASK = 256


def fit_models(
    matrix: DataFrame,
    spec: ForecastSpec,
    boosting: BoostingParams,
    keep: Sequence[str] = (),
    keys: Sequence[str] = BY_SERIES,
    attached: DataFrame | None = None,
) -> DataFrame:
    """Fit a model for each series on all its rows in `matrix` and return one row per series.

    `keep` lists pass-through columns that are constant within a series. `attached` holds one row of
    metadata per series, which is appended to the model row. The `tree_depth` and `iterations`
    columns, if present, override `boosting` per series. A series that cannot be fitted is logged
    and skipped.

    Partitioning is aligned with the storage buckets, so models can be written without a shuffle.
    The partition count scales with the row count of `attached` so each task's models fit in memory.
    """
    passthrough_cols = [*keys, *keep]
    n_series = 0 if attached is None else attached.count()
    n_partitions = _partition_count(
        matrix, _FITTING_TASKS_PER_CORE, math.ceil(n_series / MODELS_PER_TASK)
    )
    df = _select_unique_columns(
        _with_settings(matrix, spec, boosting), *passthrough_cols, *_TRAINING_COLUMNS
    )
    df, sort_cols = _repartition_by_id(df, keys, n_partitions), [
        *PER_SERIES_SETTINGS,
        *keys,
    ]
    schema = _extend_schema(df.select(*passthrough_cols), _FITTED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, model, n_origins, seconds in fit_in_batches(
            iter_series(batches, keys), keys, boosting
        ):
            (row,) = group.select(passthrough_cols).slice(0, 1).to_pylist()
            row.update(
                model_to_row(model), n_origins=n_origins, fit_seconds=int(seconds)
            )
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    if attached is None:
        return df.sortWithinPartitions(*sort_cols).mapInArrow(fit, schema)
    metadata_schema = attached.drop(*keys).schema.toNullable()
    metadata_fields = to_arrow_schema(metadata_schema)

    def fit_with_metadata(training_table: pa.Table, metadata: pa.Table) -> pa.Table:
        batches = training_table.sort_by(
            [(name, "ascending") for name in sort_cols]
        ).to_batches()
        models = pa.Table.from_batches(fit(batches), arrow_schema)
        index_by_key = {key: index for index, key in enumerate(_values(metadata, keys))}
        metadata = metadata.take(
            pa.array(map(index_by_key.get, _values(models, keys)), pa.int32())
        )
        for field in metadata_fields:
            models = models.append_column(field, metadata[field.name].cast(field.type))
        return models

    # Cogroup because a join after fitting would shuffle the much larger trees. `toDF` assigns new
    # column IDs, which avoids ambiguity when both sides derive from the same table.
    metadata_df = _repartition_by_id(
        attached.toDF(*attached.columns), keys, n_partitions
    )
    batch_id = _hash_bucket(
        keys, n_partitions * max(math.ceil(n_series / n_partitions / TEAM_SERIES), 1)
    )
    left, right = (
        side.withColumn("team", batch_id).groupBy("lane", "team")
        for side in (df, metadata_df)
    )
    return left.cogroup(right).applyInArrow(
        fit_with_metadata, StructType([*schema, *metadata_schema])
    )


def predict(
    matrix: DataFrame,
    models: DataFrame | ModelFiles,
    spec: ForecastSpec,
    keys: Sequence[str] = BY_SERIES,
) -> DataFrame:
    """Add raw `predictions` to each row, dropping series that have no model in `models`.

    A DataFrame of models is shuffled and cogrouped with the rows. Model files are read directly by
    the prediction tasks.
    """
    matrix = matrix.drop(*_PREDICTIONS_SCHEMA.names)
    passthrough_cols = matrix.columns
    schema = _extend_schema(matrix, _PREDICTIONS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def predict_group(group: pa.Table, model_table: pa.Table) -> pa.Table:
        if not len(group) or not len(model_table):
            return arrow_schema.empty_table()
        (row,) = model_table.to_pylist()
        return _predict_stages(group, passthrough_cols, model_from_row(row)).cast(
            arrow_schema
        )

    def load_and_predict(group: pa.Table) -> pa.Table:
        return predict_group(
            group,
            models.find(group["bucket"][0].as_py(), group["series_id"][0].as_py()),
        )

    df = matrix.withColumn("features", feature_vector(spec))
    if isinstance(models, ModelFiles):
        # If buckets span several files, use one task per file so each task reads only that file.
        n_files = sum(map(len, models.uris.values()))
        bucket = _hash_bucket(BY_SERIES, models.n_buckets)
        n_partitions = _partition_count(
            df, at_least=n_files if n_files > models.n_buckets else 1
        )
        df = _repartition_by_id(df, BY_SERIES, n_partitions).withColumn(
            "bucket", bucket
        )
        return df.groupBy("lane", "bucket", *keys).applyInArrow(
            load_and_predict, schema
        )
    grouped_models = _repartition_and_group(
        _select_unique_columns(models, *keys, *MODEL_SCHEMA.names), keys
    )
    return (
        _repartition_and_group(df, keys)
        .cogroup(grouped_models)
        .applyInArrow(predict_group, schema)
    )


def fit_and_predict(
    matrix: DataFrame,
    spec: ForecastSpec,
    boosting: BoostingParams,
    keep: Sequence[str],
    keys: Sequence[str] = BY_SERIES,
    stages: Sequence[int] = (),
    test_only: bool = False,
) -> DataFrame:
    """Fit on rows whose `split` is not `test`, then predict all rows, or test rows if `test_only`.

    Fitting and prediction run in the same task, so the trees are never shuffled. Returns `keys`,
    `keep`, `predictions`, `iterations`, `fit_seconds` and `n_fitted`, the training row count. A
    model with fewer iterations is a prefix of one with more, so a single fit covers every iteration
    count in `stages`. Series with only `train` rows or only `test` rows are skipped.
    """
    passthrough_cols, stages = [*keys, *keep], sorted(set(stages))
    df = _select_unique_columns(
        _with_settings(matrix, spec, boosting),
        *passthrough_cols,
        "split",
        *_TRAINING_COLUMNS
    )
    fit_stats_fields = [("fit_seconds", pa.int32()), ("n_fitted", pa.int64())]
    schema = _extend_schema(
        df.select(*passthrough_cols),
        pa.schema([*_PREDICTIONS_SCHEMA, *fit_stats_fields]),
    )
    arrow_schema = to_arrow_schema(schema)

    def filter_training_rows(group: pa.Table) -> pa.Table:
        splits = group["split"].to_numpy()
        return group.filter((splits != "test") & (splits != "train").any())

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series = iter_series(batches, keys)
        for group, model, n_fitted, seconds in fit_in_batches(
            series, keys, boosting, filter_training_rows
        ):
            rows_to_predict = (
                group.filter(group["split"].to_numpy() == "test")
                if test_only
                else group
            )
            predictions = _predict_stages(
                rows_to_predict, passthrough_cols, model, stages
            )
            stage_fractions = np.maximum(stages or [1], 0) / max([1, *stages])
            fit_seconds = (
                (seconds * stage_fractions).astype(int).repeat(len(rows_to_predict))
            )
            yield from (
                predictions.append_column("fit_seconds", pa.array(fit_seconds))
                .append_column("n_fitted", pa.repeat(n_fitted, len(predictions)))
                .combine_chunks()
                .cast(arrow_schema)
                .to_batches()
            )

    if stages:
        df = df.withColumn("iterations", F.lit(stages[-1]))
    partitioned = df.repartition(
        get_task_count(df.sparkSession, _FITTING_TASKS_PER_CORE), *keys
    )
    return partitioned.sortWithinPartitions(*PER_SERIES_SETTINGS, *keys).mapInArrow(
        evaluate, schema
    )


def _with_settings(
    matrix: DataFrame, spec: ForecastSpec, boosting: BoostingParams
) -> DataFrame:
    defaults = {"tree_depth": boosting.tree_depth, "iterations": boosting.iterations}
    missing_cols = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in matrix.columns
    }
    return matrix.withColumns({**missing_cols, "features": feature_vector(spec)})


def _select_unique_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*dict.fromkeys(columns))


def _repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.repartition(get_task_count(df.sparkSession), *keys).groupBy(*keys)


def _repartition_by_id(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Hash-partition by `keys`, storing the partition ID in `lane`. Partition and bucket counts are
    both powers of two, so a partition holds either whole buckets or part of a single bucket.
    """
    return df.withColumn("lane", _hash_bucket(keys, n_partitions)).repartitionById(
        n_partitions, F.col("lane")
    )


def _partition_count(df: DataFrame, tasks_per_core: int = 1, at_least: int = 1) -> int:
    return (
        1
        << (
            max(get_task_count(df.sparkSession, tasks_per_core), at_least) - 1
        ).bit_length()
    )


def _values(table: pa.Table, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def _hash_bucket(keys: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def _extend_schema(df: DataFrame, extra_schema: pa.Schema) -> StructType:
    """Append `extra_schema` to the schema of `df`. A setting that is also a key appears once."""
    return StructType(
        [*df.drop(*extra_schema.names).schema, *from_arrow_schema(extra_schema)]
    ).toNullable()


def _predict_stages(
    table: pa.Table,
    passthrough_cols: Sequence[str],
    model: Model,
    stages: Sequence[int] = (),
) -> pa.Table:
    """Return `passthrough_cols` and the model's predictions, one row per input row and stage."""
    stages = stages or [len(model.split_features)]
    staged_predictions = model.predict(as_matrix(table["features"]), stages)
    return (
        pa.concat_tables([table.select(passthrough_cols)] * len(staged_predictions))
        .append_column("predictions", as_lists(np.concatenate(staged_predictions)))
        .append_column("iterations", pa.array(np.repeat(stages, len(table))))
    )
