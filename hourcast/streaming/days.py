"""Stateful aggregation of hourly rows into complete days, regardless of arrival order."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hourcast.functions.clock import to_epoch_hours, from_epoch_hours

_BLOCK_HOURS = 128 * 24


def aggregate_complete_days(
    hourly_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Emit each day once all 24 hours arrive: midnight as `origin`, `value_columns` as arrays.

    Hours with a null value are dropped, and a day is emitted again if all its hours are replayed.
    State is keyed by process and 128-day block, and buffers only the hours of incomplete days. It
    has no timeout, because an hour may arrive arbitrarily late and must still complete its day.
    """
    columns = ["hour", *value_columns]

    def emit_complete_days(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        buffered_rows = (
            [np.reshape(state.get[0], (-1, len(columns)))] if state.exists else []
        )
        rows = np.vstack(
            [*(batch[columns].to_numpy(float) for batch in batches), *buffered_rows]
        )
        rows = rows[np.unique(rows[:, 0], return_index=True)[1]]
        _, day_indices, hour_counts = np.unique(
            rows[:, 0] // 24, return_inverse=True, return_counts=True
        )
        is_complete = hour_counts[day_indices] == 24
        if is_complete.all():
            state.remove()
        else:
            state.update((rows[~is_complete].ravel().tolist(),))
        days = rows[is_complete].reshape(-1, 24, len(columns))
        if len(days):
            arrays = {
                name: list(days[:, :, index])
                for index, name in enumerate(value_columns, start=1)
            }
            origin_hours = days[:, 0, 0].astype("int32")
            yield pd.DataFrame({"series_id": key[0], "origin": origin_hours, **arrays})

    return (
        hourly_df.dropna(subset=list(value_columns))
        .select("series_id", to_epoch_hours().alias("hour"), *value_columns)
        .withColumn("block", F.expr(f"floor(hour / {_BLOCK_HOURS})"))
        .groupBy("series_id", "block")
        .applyInPandasWithState(
            emit_complete_days,
            ", ".join(
                [
                    "series_id STRING",
                    "origin INT",
                    *(f"{name} ARRAY<DOUBLE>" for name in value_columns),
                ]
            ),
            "waiting ARRAY<DOUBLE>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("origin", from_epoch_hours("origin"))
    )
