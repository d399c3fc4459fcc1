"""The schema, key and partitioning of each table in the store."""

from typing import NamedTuple

from hourcast.sources.inputs import SCHEMAS
from hourcast.sources.table import UNPARTITIONED


class TableLayout(NamedTuple):
    schema: str
    key: tuple[str, ...] = ()
    partition: str = UNPARTITIONED
    order: tuple[str, ...] = ()


# Hourly tables need only a schema: `HourlyTable` defines their key and partitioning.

HOURLY_SERIES_SCHEMA = SCHEMAS["hourly_series"]
HOURLY_COUNTS_SCHEMA = "series_id STRING, ts TIMESTAMP_NTZ, fact BIGINT"
STREAMED_SUMS_SCHEMA = f"{HOURLY_COUNTS_SCHEMA}, n_samples BIGINT, batch_id BIGINT"
STREAMED_FORECASTS_SCHEMA = """series_id STRING, ts TIMESTAMP_NTZ, origin TIMESTAMP_NTZ,
    fact_day_before DOUBLE, predict DOUBLE"""
VERDICTS_SCHEMA = (
    "series_id STRING, ts TIMESTAMP_NTZ, fact DOUBLE, verdict STRING, fact_clean DOUBLE"
)

# Archived deduplication keys, partitioned by day and run. Sorting by hour enables data skipping.

DEDUP_KEY_SCHEMA = "series_id STRING, ts TIMESTAMP_NTZ, event_id BIGINT, hour INT"
RETIRED_KEYS = TableLayout(
    f"{DEDUP_KEY_SCHEMA}, run BIGINT",
    partition="string(date_from_unix_date(int(floor(hour / 24)))) || '_' || string(run)",
    order=("hour", "series_id", "ts"),
)

# Partitioned by month: a month of daily rows is about the size of a day of hourly rows.

DAILY_SCORES = TableLayout(
    "series_id STRING, origin TIMESTAMP_NTZ, mae DOUBLE, mse DOUBLE, mape DOUBLE, r2 DOUBLE",
    ("series_id", "origin"),
    "left(CAST(origin AS STRING), 7)",
)

# Trials and scores. A placeholder trial has only its key, so parse the version from the model name.

_MODEL_VERSION_PARTITION = (
    "coalesce(regexp_substr(model_name, '[0-9]{8}$'), 'unversioned')"
)

MODEL_TRIALS = TableLayout(
    SCHEMAS["model_trials"],
    ("model_name", "tree_depth", "iterations"),
    _MODEL_VERSION_PARTITION,
)
BEST_TRIALS = TableLayout(
    SCHEMAS["model_trials"], ("model_name",), _MODEL_VERSION_PARTITION
)


def _scores_layout(columns: str) -> TableLayout:
    schema = f"model_name STRING, series_id STRING, {columns}"
    return TableLayout(schema, ("model_name", "horizon"), _MODEL_VERSION_PARTITION)


HOLDOUT_SCORES = _scores_layout(
    """date_start_train TIMESTAMP_NTZ, date_end_train TIMESTAMP_NTZ,
    date_start_test TIMESTAMP_NTZ, date_end_test TIMESTAMP_NTZ,
    tree_depth INT, iterations INT, horizon INT, n_train BIGINT, n_test BIGINT,
    n_unscored_train BIGINT, n_unscored_test BIGINT,
    rmse_train DOUBLE, mae_train DOUBLE, mape_train DOUBLE, r2_train DOUBLE,
    rmse_test DOUBLE, mae_test DOUBLE, mape_test DOUBLE, r2_test DOUBLE"""
)
FULL_FIT_SCORES = _scores_layout(
    """date_start TIMESTAMP_NTZ, date_end TIMESTAMP_NTZ,
    date_start_plan TIMESTAMP_NTZ, date_end_plan TIMESTAMP_NTZ, tree_depth INT, iterations INT,
    horizon INT, n BIGINT, n_unscored BIGINT, rmse DOUBLE, mae DOUBLE, mape DOUBLE, r2 DOUBLE"""
)
LIVE_SCORES = _scores_layout(
    """date_start_plan TIMESTAMP_NTZ, date_end_plan TIMESTAMP_NTZ,
    horizon INT, n BIGINT, rmse DOUBLE, mae DOUBLE, mape DOUBLE, r2 DOUBLE"""
)

# Fitted state, partitioned by version. Calendar fields that a recipe does not use are null.

_CALENDAR_SCHEMA = (
    "weekend INT, year INT, quarter INT, month INT, week INT, weekday INT, hour INT"
)
_BOXCOX_SCHEMA = "const DOUBLE, best_lambda DOUBLE, unit DOUBLE"
_TREES_SCHEMA = """recipe STRING, tree_depth INT, iterations INT, n_origins BIGINT,
    base ARRAY<DOUBLE>, scale DOUBLE, split_features ARRAY<INT>, split_thresholds ARRAY<DOUBLE>,
    leaf_bitmap BINARY, leaf_values BINARY"""
_PROFILE_GROUP_SCHEMA = f"""{_CALENDAR_SCHEMA}, fact_count BIGINT, fact_mean DOUBLE, fact_median DOUBLE,
    fact_q25 DOUBLE, fact_q75 DOUBLE, fact_q2 DOUBLE, fact_q98 DOUBLE,
    fact_q1 DOUBLE, fact_q99 DOUBLE"""


def _versioned_layout(columns: str) -> TableLayout:
    return TableLayout(
        f"version DATE, series_id STRING, {columns}", (), "CAST(version AS STRING)"
    )


# Each version's models are hash-bucketed by process, so republishing a model rewrites only its
# bucket. Stored versions depend on the bucket count, which is a power of two.
MODEL_BUCKETS = 64

MODELS = TableLayout(
    _versioned_layout(
        f"{_BOXCOX_SCHEMA}, {_TREES_SCHEMA}, profile ARRAY<STRUCT<{_PROFILE_GROUP_SCHEMA}>>"
    ).schema,
    ("version", "series_id"),
    f"string(version) || '_' || string(pmod(xxhash64(series_id), {MODEL_BUCKETS}))",
    order=("series_id",),
)
PROFILES = _versioned_layout(_PROFILE_GROUP_SCHEMA)
RAW_MODELS = TableLayout(f"series_id STRING, {_TREES_SCHEMA}", ("series_id",))
BAND_MODELS = TableLayout(
    f"series_id STRING, level DOUBLE, {_TREES_SCHEMA}", ("series_id", "level")
)
TRAINING_PARAMETERS = _versioned_layout(_BOXCOX_SCHEMA)
TRAINING_SETS = _versioned_layout(
    f"""origin TIMESTAMP_NTZ, split STRING, {_CALENDAR_SCHEMA}, rolling_mean DOUBLE, rolling_std DOUBLE,
    {_BOXCOX_SCHEMA}, lags ARRAY<DOUBLE>, targets ARRAY<DOUBLE>, actuals ARRAY<DOUBLE>"""
)

# Tickets. Those updated together have nearby IDs, so each range of 10,000 IDs shares a
# partition and a micro-batch rewrites only a few partitions.

_TICKET_PREFIX_PARTITION = (
    "CAST(pmod(xxhash64(left(ticket_id, length(ticket_id) - 4)), 256) AS STRING)"
)
_TICKET_SCHEMA = """service STRING,
    started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"""

TICKETS = TableLayout(
    f"ticket_id STRING, {_TICKET_SCHEMA}", ("ticket_id",), _TICKET_PREFIX_PARTITION
)
PROCESS_INCIDENTS = TableLayout(
    f"ticket_id STRING, series_id STRING, {_TICKET_SCHEMA}",
    ("ticket_id", "series_id"),
    _TICKET_PREFIX_PARTITION,
)

# Records accepted or rejected during ingestion, and the status of each job run.

REJECTED_OPERATIONS = TableLayout(f"{SCHEMAS['operations']}, outcome STRING")
WORKBOOK_ROWS = TableLayout(
    "file_name STRING, series_id STRING, row_no INT, ts TIMESTAMP_NTZ, fact DOUBLE"
)
WORKBOOK_REJECTS = TableLayout(
    "file_name STRING, series_id STRING, row_no INT, problem STRING"
)
JOB_STATUS = TableLayout(
    "job STRING, run STRING, subject STRING, status STRING, detail STRING",
    ("job", "run", "subject"),
    "job || '-' || run",
)
