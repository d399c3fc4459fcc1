"""Fit a task's series in small batches, growing the trees of each batch in lockstep."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hourcast.kernels.boosting import Examples, Model, ModelFitError, boost_together
from hourcast.models.encoding import as_matrix
from hourcast.settings import BoostingParams

# Maximum series and rows per training batch. Larger batches are no faster and hold more trees in
# memory. A series that exceeds the row limit is fitted alone.
TEAM_SERIES, TEAM_ROWS = 16, 2_000

PER_SERIES_SETTINGS = ("tree_depth", "iterations")


class FittedSeries(NamedTuple):
    """All `rows` of a series, its model, and its share of the batch's training time."""

    rows: pa.Table
    model: Model
    n_fitted: int
    seconds: float


def iter_series(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per series, sorted by origin. Each series' input rows must be contiguous."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[list, pa.RecordBatch]]:
        codes = [
            batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys
        ]
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        for start, end in pairwise([*starts, len(batch)]):
            yield [batch[key][start].as_py() for key in keys], batch[start:end]

    for _, chunks in groupby(
        (chunk for batch in batches for chunk in split_by_key(batch)), itemgetter(0)
    ):
        yield pa.Table.from_batches([rows for _, rows in chunks]).sort_by("origin")


def fit_in_batches(
    series: Iterable[pa.Table],
    keys: Sequence[str],
    boosting: BoostingParams,
    filter_training_rows: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> Iterator[FittedSeries]:
    """Fit each series that has training rows, batching consecutive series with the same settings.

    A series with invalid settings or values is logged and skipped so that it cannot fail the job.
    """
    batch, batch_settings = [], boosting
    for table in series:
        training_table = filter_training_rows(table)
        if not len(training_table):
            continue
        settings = replace(
            boosting,
            **{name: training_table[name][0].as_py() for name in PER_SERIES_SETTINGS},
        )
        features = as_matrix(training_table["features"])
        targets = as_matrix(training_table["targets"])
        try:
            examples = Examples.of(features, targets, settings)
        except ModelFitError as error:
            (series_key,) = table.select(keys).slice(0, 1).to_pylist()
            logging.getLogger("hourcast").warning(
                "no model for %s: %s", series_key, error
            )
            continue
        n_rows = len(features) + sum(len(dataset.features) for _, dataset in batch)
        if (
            settings != batch_settings
            or len(batch) == TEAM_SERIES
            or n_rows > TEAM_ROWS
        ):
            yield from _fit_batch(batch, batch_settings)
            batch, batch_settings = [], settings
        batch.append((table, examples))
    yield from _fit_batch(batch, batch_settings)


def _fit_batch(
    batch: Sequence[tuple[pa.Table, Examples]], settings: BoostingParams
) -> Iterator[FittedSeries]:
    if not batch:
        return
    start_time, (tables, datasets) = time.monotonic(), zip(*batch)
    models = list(boost_together(datasets, settings))
    row_counts = [len(d.features) for d in datasets]
    seconds_per_row = (time.monotonic() - start_time) / sum(row_counts)
    for table, model, n_rows in zip(tables, models, row_counts):
        yield FittedSeries(table, model, n_rows, seconds_per_row * n_rows)
