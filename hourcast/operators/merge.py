"""Join-based upserts for table formats that do not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], insert: bool = True
) -> DataFrame:
    """Return `target` with `updates` upserted. `updates` must have at most one row per key.

    For matched rows, columns present in `updates` are overwritten, even with nulls, and the rest
    are preserved. Unmatched updates are inserted, or ignored when `insert` is false.
    """
    update_cols = _get_update_columns(target, updates, keys)
    incoming = updates.select(*keys, F.struct(*update_cols).alias("incoming"))
    return target.join(incoming, list(keys), "full" if insert else "left").selectExpr(
        *(
            (
                f"IF(incoming IS NULL, {col}, incoming.{col}) AS {col}"
                if col in update_cols
                else col
            )
            for col in target.columns
        )
    )


def preview_merge(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], insert: bool = True
) -> DataFrame:
    """Return the rows `merge_rows` would change, with `action`, `old_*` and `new_*` columns."""
    update_cols = _get_update_columns(target, updates, keys)
    cast_cols = [
        F.col(col).cast(target.schema[col].dataType).alias(col) for col in update_cols
    ]
    # Force a sort-merge join: hourly rows compress so well that Spark would broadcast millions.
    old = target.select(*keys, F.struct(*update_cols).alias("old")).hint("merge")
    new = updates.select(*keys, F.struct(*cast_cols).alias("new"))
    return (
        new.join(old, list(keys), "left" if insert else "inner")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *keys,
            "IF(old IS NULL, 'insert', 'update') AS action",
            *(
                f"{side}.{col} AS {side}_{col}"
                for col in update_cols
                for side in ("old", "new")
            ),
        )
    )


def replace_groups(
    target: DataFrame, group_keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Drop `target` rows that match `group_keys` on all its columns, then append `new_rows`."""
    return target.join(group_keys, group_keys.columns, "left_anti").unionByName(
        new_rows
    )


def _get_update_columns(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> list[str]:
    return [col for col in target.columns if col in updates.columns and col not in keys]
