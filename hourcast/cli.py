"""Command-line interface: `python -m hourcast JOB --inputs FOLDER --store FOLDER [options]`."""

import argparse
import json
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourcast.functions.clock import ALL_TIME, Period, floor_hour, midnight, month_start
from hourcast.models.pooled import POOLED_BOOSTING
from hourcast.operators.incidents import get_recent_incidents, compute_volume_impact
from hourcast.operators.series import filter_by_processes, get_recorded_facts
from hourcast.plans import (
    artifacts,
    bands,
    cycle,
    facts,
    forecasting,
    ingestion,
    training,
    tuning,
)
from hourcast.plans.backtest import run_monthly_backtest
from hourcast.plans.diagnostics import run_diagnostics
from hourcast.plans.experiments import forecast_pooled
from hourcast.plans.export import export_changed_hours
from hourcast.plans.release import release, retrain
from hourcast.plans.scoring import update_live_scores
from hourcast.queries.catalog import QUERIES, run_query
from hourcast.session import build_session
from hourcast.settings import (
    LOOKBACK_HOURS,
    BoostingParams,
    CountingRule,
    Recipe,
    SearchGrid,
)
from hourcast.sources.database import Database, merge_into, read_table
from hourcast.sources.inputs import RULE_OVERRIDES_SCHEMA, InputTables, read_stream
from hourcast.sources.store import Store
from hourcast.sources.table import HourlyTable, Table
from hourcast.sources.templates import read_templates
from hourcast.sources.workbooks import read_workbooks
from hourcast.streaming import monitoring, volumes
from hourcast.streaming.incidents import stream_incidents
from hourcast.streaming.rolling import run_with_daily_state_eviction


class Run:
    """Context for one job run: the parsed options and the inputs and store they configure."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark, self.options = spark, options
        self.inputs = InputTables(
            spark,
            options.inputs,
            counting=CountingRule(tuple(options.codes), options.category),
            own_rules=options.rules
            and spark.read.json(options.rules, RULE_OVERRIDES_SCHEMA, mode="FAILFAST"),
            templates=(
                read_templates(spark, options.templates) if options.templates else ()
            ),
            databases=options.sources,
            calendar_path=options.calendar,
            calendar_database=options.calendar_database,
        )
        self.store = Store(spark, options.store)
        self.as_of = options.as_of
        self.version = options.version or month_start(self.as_of)

    def series(self) -> DataFrame:
        return self.store.hourly_series.read()

    def history(self) -> DataFrame:
        period = Period(self.options.history_from, midnight(self.version))
        return self.store.hourly_series.read_period(period)

    def split(self) -> date:
        return self.options.split or month_start(self.version, -1)

    def grid(self) -> SearchGrid:
        return SearchGrid(tuple(self.options.depths), tuple(self.options.iterations))

    def chosen_table[T](self, tables: dict[str, T]) -> T:
        if self.options.table not in tables:
            raise SystemExit(f"choose a table from {', '.join(tables)}")
        return tables[self.options.table]

    def keyed_table(self) -> Table:
        return self.chosen_table(
            {name: t for name, t in self.store.tables().items() if t.key}
        )

    def period(self, default: Period) -> Period:
        return Period(
            self.options.start or default.start, self.options.end or default.end
        )

    def workbook_rows(self) -> DataFrame:
        catalog = self.options.catalog and self.spark.read.parquet(self.options.catalog)
        return read_workbooks(self.spark, self.options.folder, catalog)

    def feed(self, table_name: str) -> DataFrame:
        return read_stream(
            self.spark, table_name, self.options.feed, self.options.files_per_batch
        )

    def count_operations(self, stream_fn: Callable[..., StreamingQuery]) -> None:
        """Run a streaming operation count with daily state eviction.

        The current date is `as_of` plus elapsed time, so it can differ from the system date.
        """

        def start_query(evict_before: date) -> StreamingQuery:
            stream_inputs = self.feed("operations"), self.inputs.operation_context()
            return stream_fn(
                *stream_inputs,
                self.store,
                options.every,
                options.lookback_hours,
                evict_before,
            )

        def get_current_date() -> date:
            return (
                self.as_of + timedelta(seconds=time.monotonic() - start_time)
            ).date()

        options = self.options
        start_time = time.monotonic()
        run_with_daily_state_eviction(start_query, options.state_days, get_current_date)

    def boosting(self) -> BoostingParams:
        option_values = vars(self.options)
        return BoostingParams(
            **{
                name: option_values[name]
                for name in _LEARNER_FLAGS
                if name in option_values
            }
        )

    def require_version_in_service(self) -> None:
        if self.version != month_start(self.as_of):
            raise SystemExit(
                "a day is forecast by its own month's version; set --as-of instead"
            )

    def require_published(self, *tables: Table) -> None:
        """Exit unless at least one of `tables` contains the model version.

        A stream started before publication would consume its input without producing output.
        """
        if all(
            artifacts.find_missing_versions(table, [self.version]) for table in tables
        ):
            raise SystemExit(f"version {self.version} has not been published")

    def started_from(self) -> datetime:
        return self.options.started_from or midnight(date(self.as_of.year, 1, 1))


Job = Callable[[Run], DataFrame | None]
Option = tuple[str, dict]

JOBS: dict[str, tuple[Job, Sequence[Option]]] = {}


def option(flag: str, text: str, **settings) -> Option:
    return flag, {"help": text, **settings}


def job(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job_fn: Job) -> Job:
        JOBS[name] = job_fn, options
        return job_fn

    return register


def learner_options(
    defaults: BoostingParams, without: Sequence[str] = ()
) -> list[Option]:
    """Build a CLI option for each boosting hyperparameter not listed in `without`."""
    return [
        option(*_LEARNER_FLAGS[name], dest=name, type=type(value), default=value)
        for name, value in asdict(defaults).items()
        if name not in without
    ]


def _load_recipe(path: str) -> Recipe:
    return Recipe.from_json(Path(path).read_text())


def _load_database_config(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text()))


def _load_source_configs(path: str) -> dict[str, Database]:
    return {
        name: Database(**config)
        for name, config in json.loads(Path(path).read_text()).items()
    }


def _parse_month(text: str) -> date:
    return month_start(date.fromisoformat(text))


_TIME_KWARGS = {"type": datetime.fromisoformat, "metavar": "TIME"}
_DATE_KWARGS = {"type": date.fromisoformat, "metavar": "DATE"}
_DATABASE_KWARGS = {"type": _load_database_config, "metavar": "FILE"}
_LEARNER_FLAGS = {
    "tree_depth": ("--depth", "depth of the trees"),
    "iterations": ("--iterations", "number of trees"),
    "learning_rate": ("--learning-rate", "step size"),
    "seed": ("--seed", "seed of the learner"),
    "loss": ("--loss", "squared, absolute or quantile"),
    "quantile": ("--quantile", "level of the quantile loss"),
    "leaf_shrinkage": ("--leaf-shrinkage", "rows without error added to each leaf"),
    "min_leaf_rows": ("--min-leaf-rows", "fewest rows on which a leaf takes a step"),
    "row_share": ("--row-share", "share of the rows that each tree sees"),
    "feature_share": ("--feature-share", "share of the features that each tree sees"),
}

COMMON_OPTIONS = (
    option("--inputs", "folder of input tables", required=True),
    option("--store", "folder in which jobs keep their tables", required=True),
    option("--as-of", "local time to run for; default: now", **_TIME_KWARGS),
    option(
        "--version",
        "any day of the model's month; default: that of --as-of",
        type=_parse_month,
    ),
    option(
        "--calendar",
        "non-working dates as .xlsx, .csv or Parquet, if not among the inputs",
    ),
    option(
        "--calendar-database",
        "connection settings, if --calendar is a table",
        **_DATABASE_KWARGS,
    ),
    option(
        "--codes", "codes that count", type=int, nargs="+", default=CountingRule.codes
    ),
    option(
        "--category",
        "product category that counts",
        type=int,
        default=CountingRule.category,
    ),
    option(
        "--rules",
        "JSON lines of series_id, codes and category, for processes that differ",
    ),
    option(
        "--templates",
        "folder of SQL files that define processes, and their processes.json",
    ),
    option(
        "--sources",
        "JSON file of the templates' databases",
        type=_load_source_configs,
        default={},
    ),
    option(
        "--output", "write the result to this new Parquet folder instead of showing it"
    ),
)
RECIPE_OPTION = option(
    "--recipe", "JSON file of model settings", type=_load_recipe, default=Recipe()
)
HISTORY_OPTION = option(
    "--history-from", "train only on facts from this time on", **_TIME_KWARGS
)
SPLIT_OPTION = option(
    "--split", "first day of the test period; default: a month back", **_DATE_KWARGS
)
LOOKBACK_OPTION = option(
    "--lookback-hours", "hours still revised", type=int, default=LOOKBACK_HOURS
)
STATE_DAYS_OPTION = option(
    "--state-days", "retire older days from the state", type=int, default=2
)
HOLDOUT_OPTION = option(
    "--holdout-months", "length of the test period", type=int, default=1
)
STARTED_FROM_OPTION = option(
    "--started-from", "oldest outage to list; default: this year", **_TIME_KWARGS
)
DRY_RUN_OPTION = option(
    "--dry-run", "show the changes instead of making them", action="store_true"
)
SCORES_OPTION = option(
    "--scores", "show scores per model, not hours", action="store_true"
)
PERIOD_OPTIONS = (
    option("--start", "first local time", **_TIME_KWARGS),
    option("--end", "end, excluded", **_TIME_KWARGS),
)
GRID_OPTIONS = (
    option(
        "--depths",
        "tree depths to try",
        type=int,
        nargs="+",
        default=SearchGrid.tree_depths,
    ),
    option(
        "--iterations",
        "lengths to try",
        type=int,
        nargs="+",
        default=SearchGrid.iterations,
    ),
)
WORKBOOK_OPTIONS = (
    option("--folder", "folder of .xlsx files", required=True),
    option("--catalog", "Parquet table of file_name, series_id and modified_at"),
)
STREAM_OPTIONS = (
    option("--feed", "folder into which Parquet files are delivered", required=True),
    option(
        "--every",
        "time between batches, such as '5 minutes'; default: catch up and stop",
    ),
    option("--files-per-batch", "most files to take at once", type=int),
)
DATABASE_OPTIONS = (
    option(
        "--database",
        "JSON file of connection settings",
        required=True,
        **_DATABASE_KWARGS,
    ),
    option("--database-table", "table in that database", required=True),
)


@job("init")
def _init(run: Run) -> None:
    """Copy existing history and trials from the inputs into a new store."""
    cycle.initialize_store(run.inputs, run.store)


@job("refresh", LOOKBACK_OPTION)
def _refresh(run: Run) -> DataFrame:
    """Hourly: recompute the latest facts from raw records."""
    return facts.refresh_facts(
        run.inputs, run.store, run.as_of, run.options.lookback_hours
    )


@job("forecast")
def _forecast(run: Run) -> DataFrame:
    """Daily: forecast every process with the month's published models."""
    run.require_version_in_service()
    inputs = run.inputs
    return forecasting.forecast_next_day(
        inputs.config(), inputs.calendar(), run.store, run.as_of
    )


@job("tune", RECIPE_OPTION, HISTORY_OPTION, HOLDOUT_OPTION, *GRID_OPTIONS)
def _tune(run: Run) -> DataFrame:
    """Monthly: run a grid search and save the best hyperparameters for each process."""
    return tuning.tune(
        run.history(),
        run.inputs.config(),
        run.inputs.calendar(),
        run.store,
        run.version,
        run.grid(),
        run.options.recipe,
        run.options.holdout_months,
    )


@job("release", RECIPE_OPTION, HISTORY_OPTION, HOLDOUT_OPTION)
def _release(run: Run) -> DataFrame:
    """Monthly: evaluate the best hyperparameters, refit on all history and publish."""
    return release(
        run.history(),
        run.inputs.config(),
        run.inputs.calendar(),
        run.store,
        run.version,
        run.options.recipe,
        run.options.holdout_months,
    )


@job("cycle", RECIPE_OPTION, *GRID_OPTIONS)
def _cycle(run: Run) -> DataFrame:
    """Refresh, tune, release and forecast, skipping completed steps."""
    run.require_version_in_service()
    return cycle.run_cycle(
        run.inputs, run.store, run.as_of, run.grid(), run.options.recipe
    )


@job("publish", RECIPE_OPTION, HISTORY_OPTION)
def _publish(run: Run) -> None:
    """Publish a model version with the recipe's hyperparameters, without tuning."""
    history = filter_by_processes(run.history(), run.inputs.config())
    calendar = run.inputs.calendar()
    artifacts.publish_models(
        history, calendar, run.store, run.version, run.options.recipe
    )


@job(
    "retrain",
    option("processes", "names of the processes", nargs="+"),
    RECIPE_OPTION,
    HISTORY_OPTION,
)
def _retrain(run: Run) -> DataFrame:
    """Retrain and republish selected processes in a version, leaving the others unchanged."""
    series_ids_df = run.spark.sql(
        "SELECT explode(?) AS series_id", [run.options.processes]
    )
    calendar = run.inputs.calendar()
    recipe = run.options.recipe
    return retrain(
        run.history(), series_ids_df, calendar, run.store, run.version, recipe
    )


@job("naive-forecast", DRY_RUN_OPTION)
def _naive_forecast(run: Run) -> DataFrame | None:
    """Store a naive fallback forecast that repeats the previous day."""
    if run.options.dry_run:
        return forecasting.preview_naive_forecasts(run.store)
    return forecasting.store_naive_forecasts(run.store)


@job(
    "catch-up",
    option("--start", "first local time", required=True, **_TIME_KWARGS),
    PERIOD_OPTIONS[1],
)
def _catch_up(run: Run) -> DataFrame:
    """Backfill missing facts after an outage."""
    period = run.period(Period(end=floor_hour(run.as_of)))
    return facts.catch_up_facts(run.inputs, run.store, period)


@job("preview-facts", *PERIOD_OPTIONS)
def _preview_facts(run: Run) -> DataFrame:
    """Show which facts a recomputation would change, without writing them."""
    period = run.period(Period(end=floor_hour(run.as_of)))
    stored_df = run.store.hourly_series.read_period(period)
    return facts.preview_fact_changes(run.inputs, stored_df, period)


@job("update-sums", *PERIOD_OPTIONS)
def _update_sums(run: Run) -> None:
    """Update existing facts for sum-aggregated processes without inserting rows."""
    facts.update_summed_facts(run.inputs, run.store, run.period(Period()))


@job(
    "backfill",
    option("--first-day", "first day", **_DATE_KWARGS),
    option("--last-day", "last", **_DATE_KWARGS),
)
def _backfill(run: Run) -> DataFrame:
    """Rebuild the gap-filled hourly counts table, optionally for a date range."""
    return facts.backfill_counts(
        run.inputs, run.store, run.options.first_day, run.options.last_day
    )


@job("extract", *PERIOD_OPTIONS)
def _extract(run: Run) -> DataFrame:
    """List operations matching the counting rules, newest first (default: last 24 hours)."""
    period = run.period(Period.trailing(run.as_of, LOOKBACK_HOURS))
    return facts.extract_operations(run.inputs, period)


@job("audit")
def _audit(run: Run) -> DataFrame:
    """Audit all raw operations and quarantine rejected records."""
    return facts.audit_operations(run.inputs, run.store)


@job("templates", DRY_RUN_OPTION, *PERIOD_OPTIONS)
def _templates(run: Run) -> DataFrame:
    """Recompute a period's facts for only the processes defined in --templates."""
    options = run.options
    period = run.period(Period.trailing(run.as_of, LOOKBACK_HOURS))
    hourly_df = ingestion.template_facts(
        run.store, run.inputs.templates, run.inputs.sources(), period
    )
    if options.dry_run:
        return run.store.hourly_series.preview(hourly_df)
    run.store.hourly_series.merge(hourly_df)
    return hourly_df


@job(
    "database-facts",
    option("--query", "file with a two-column query", type=Path, required=True),
    option(
        "--mode", "how records make a volume", choices=("count", "sum"), default="count"
    ),
    option(
        "--source", "database to query, if not the one written to", **_DATABASE_KWARGS
    ),
    *DATABASE_OPTIONS,
)
def _database_facts(run: Run) -> DataFrame:
    """Aggregate a database query's results into a database table of hourly facts."""
    options = run.options
    source = options.source or options.database
    query = options.query.read_text()
    return ingestion.database_facts(
        run.spark, source, query, options.database, options.database_table, options.mode
    )


@job("ingest-workbooks", *WORKBOOK_OPTIONS)
def _ingest_workbooks(run: Run) -> DataFrame:
    """Load spreadsheets into a table, quarantining unreadable files and rows."""
    return ingestion.ingest_workbooks(run.store, run.workbook_rows())


@job("merge-workbooks", *WORKBOOK_OPTIONS)
def _merge_workbooks(run: Run) -> DataFrame:
    """Merge spreadsheet history into the stored facts; the newest file takes precedence."""
    return ingestion.merge_workbooks(run.store, run.workbook_rows(), run.as_of)


@job("train-workbooks", *WORKBOOK_OPTIONS, RECIPE_OPTION, SPLIT_OPTION)
def _train_workbooks(run: Run) -> DataFrame:
    """Train and evaluate a forecaster on each spreadsheet."""
    return training.train_from_workbooks(
        run.workbook_rows(),
        run.inputs.calendar(),
        run.store,
        run.split(),
        run.options.recipe,
    )


@job(
    "evaluate",
    RECIPE_OPTION,
    HISTORY_OPTION,
    SPLIT_OPTION,
    option(
        "--strict",
        "fit nothing on the test period; score recorded facts",
        action="store_true",
    ),
    option("--by-horizon", "score each horizon separately", action="store_true"),
)
def _evaluate(run: Run) -> DataFrame:
    """Train one forecaster per process and evaluate it on a holdout set."""
    options = run.options
    calendar = run.inputs.calendar()
    scores = training.train_and_evaluate(
        run.history(),
        calendar,
        run.version,
        options.split,
        options.recipe,
        options.strict,
    )
    return scores.by_horizon if options.by_horizon else scores.overall


@job("prepare", RECIPE_OPTION, HISTORY_OPTION, SPLIT_OPTION)
def _prepare(run: Run) -> DataFrame:
    """Store a version's cleaned, transformed and split training table for experiments."""
    calendar = run.inputs.calendar()
    recipe = run.options.recipe
    return training.prepare_training_set(
        run.history(), calendar, run.store, run.version, run.split(), recipe
    )


@job(
    "train-pooled",
    SPLIT_OPTION,
    option("--model", "new folder to save the model in", required=True),
    *learner_options(POOLED_BOOSTING),
)
def _train_pooled(run: Run) -> DataFrame:
    """Train one model for all processes and forecast the test period, including new processes."""
    options = run.options
    history = get_recorded_facts(run.series())
    calendar = run.inputs.calendar()
    return forecast_pooled(
        history, calendar, run.store, run.split(), options.model, run.boosting()
    )


@job(
    "train-bands",
    SPLIT_OPTION,
    SCORES_OPTION,
    option(
        "--levels", "quantiles to forecast", type=float, nargs="+", default=bands.LEVELS
    ),
    *learner_options(bands.BAND_BOOSTING, without=("loss", "quantile")),
)
def _train_bands(run: Run) -> DataFrame:
    """Train and store quantile models per process, and forecast hourly prediction intervals."""
    history = get_recorded_facts(run.series())
    calendar = run.inputs.calendar()
    quantiles = run.options.levels
    forecast_df = bands.forecast_bands(
        history, calendar, run.store, run.split(), quantiles, run.boosting()
    )
    return (
        bands.score_bands(forecast_df, quantiles) if run.options.scores else forecast_df
    )


@job("forecast-bands")
def _forecast_bands(run: Run) -> DataFrame:
    """Daily: forecast each process's prediction intervals with the models from train-bands."""
    return bands.forecast_next_bands(
        run.series(), run.inputs.calendar(), run.store, run.as_of
    )


@job("backcast", SCORES_OPTION, *PERIOD_OPTIONS)
def _backcast(run: Run) -> DataFrame:
    """Generate historical forecasts with a published version (default: the version's month)."""
    period = run.period(Period.month(run.version))
    calendar = run.inputs.calendar()
    replay = forecasting.backcast(
        run.series(), calendar, run.store, run.version, period
    )
    return replay.scores if run.options.scores else replay.hours


@job("rebuild-forecasts", SCORES_OPTION, *PERIOD_OPTIONS)
def _rebuild_forecasts(run: Run) -> DataFrame:
    """Recompute and store forecasts with each month's model version (default: current month)."""
    period = run.period(Period.month(run.version))
    inputs = run.inputs
    replay = forecasting.rebuild_forecasts(
        inputs.config(), inputs.calendar(), run.store, period
    )
    return replay.scores if run.options.scores else replay.hours


@job("backtest", RECIPE_OPTION)
def _backtest(run: Run) -> DataFrame:
    """Backtest over all history with monthly retraining."""
    return run_monthly_backtest(run.series(), run.inputs.calendar(), run.options.recipe)


@job("score", *PERIOD_OPTIONS)
def _score(run: Run) -> DataFrame:
    """Update the scores of stored forecasts (default: current month)."""
    update_live_scores(run.series(), run.store, run.period(Period.since(run.version)))
    return run.store.live_scores.read()


@job("diagnose", option("--folder", "where to write the tables", required=True))
def _diagnose(run: Run) -> DataFrame:
    """Write trend, seasonality, distribution and stationarity tables."""
    return run_diagnostics(get_recorded_facts(run.series()), run.options.folder)


@job("incidents", STARTED_FROM_OPTION)
def _incidents(run: Run) -> DataFrame:
    """List incidents updated in the last 24 hours and the processes they affect."""
    incidents, dependencies = map(run.inputs.table, ("incidents", "service_processes"))
    return get_recent_incidents(incidents, dependencies, run.as_of, run.started_from())


@job("incident-impact")
def _incident_impact(run: Run) -> DataFrame:
    """Estimate the volume lost to each incident."""
    incidents, dependencies = map(run.inputs.table, ("incidents", "service_processes"))
    return compute_volume_impact(incidents, dependencies, run.series(), run.as_of)


@job("stream-facts", *STREAM_OPTIONS, LOOKBACK_OPTION, STATE_DAYS_OPTION)
def _stream_facts(run: Run) -> None:
    """Stream hourly operation counts into the fact table."""
    run.count_operations(volumes.stream_facts)


@job("stream-counts", *STREAM_OPTIONS, LOOKBACK_OPTION, STATE_DAYS_OPTION)
def _stream_counts(run: Run) -> None:
    """Stream hourly operation counts into a separate table."""
    run.count_operations(volumes.stream_counts)


@job("stream-sums", *STREAM_OPTIONS)
def _stream_sums(run: Run) -> None:
    """Sum streaming metric samples by hour."""
    stream_df = run.feed("metric_samples")
    volumes.stream_sums(
        stream_df, run.inputs.config(), run.store, run.options.every
    ).awaitTermination()


@job("stream-incidents", *STREAM_OPTIONS, STARTED_FROM_OPTION)
def _stream_incidents(run: Run) -> None:
    """Maintain each process's current incidents from a stream of ticket updates."""
    stream_df = run.feed("incidents")
    dependencies = run.inputs.table("service_processes")
    query = stream_incidents(
        stream_df, dependencies, run.store, run.started_from(), run.options.every
    )
    query.awaitTermination()


@job("stream-verdicts", *STREAM_OPTIONS)
def _stream_anomalies(run: Run) -> None:
    """Detect anomalies in streaming facts using the month's profile."""
    run.require_published(run.store.models, run.store.profiles)
    stream_df = run.feed("hourly_series")
    calendar = run.inputs.calendar()
    outlier_rule = artifacts.Artifacts.load(run.store, run.version).recipe.outliers
    query = monitoring.stream_verdicts(
        stream_df, calendar, run.store, run.version, outlier_rule, run.options.every
    )
    query.awaitTermination()


@job("stream-scores", *STREAM_OPTIONS)
def _stream_scores(run: Run) -> None:
    """Score each day as soon as its facts are complete."""
    stream_df = run.feed("hourly_series")
    monitoring.stream_daily_scores(
        stream_df, run.store, run.options.every
    ).awaitTermination()


@job("stream-forecasts", *STREAM_OPTIONS)
def _stream_forecasts(run: Run) -> None:
    """Forecast each day of the month as soon as the previous day is complete."""
    run.require_published(run.store.models)
    stream_df = run.feed("hourly_series")
    calendar = run.inputs.calendar()
    query = monitoring.stream_forecasts(
        stream_df, calendar, run.store, run.version, run.options.every
    )
    query.awaitTermination()


@job(
    "query",
    option("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
)
def _query(run: Run) -> DataFrame:
    """Run a predefined query on the inputs without modifying the store."""
    return run_query(run.options.name, run.spark, run.options.inputs, run.as_of)


@job("show", option("table", "a table of the store, such as job_status"))
def _show(run: Run) -> DataFrame:
    """Show a store table, or copy it to --output."""
    return run.chosen_table(run.store.tables()).read()


@job(
    "export",
    option("table", "a keyed table of the store"),
    option("--update-only", "change existing rows and add none", action="store_true"),
    *PERIOD_OPTIONS,
    *DATABASE_OPTIONS,
)
def _export(run: Run) -> None:
    """Upsert a store table into a database table. Hourly tables can be filtered by period."""
    options = run.options
    table = run.keyed_table()
    period = run.period(ALL_TIME)
    if period != ALL_TIME and not isinstance(table, HourlyTable):
        raise SystemExit("only an hourly table has periods")
    df = table.read() if period == ALL_TIME else table.read_period(period)
    merge_into(
        df, options.database, options.database_table, table.key, not options.update_only
    )


@job(
    "export-changes",
    option(
        "--number", "this export's number; default: one more than the table's", type=int
    ),
    *PERIOD_OPTIONS,
    *DATABASE_OPTIONS,
)
def _export_changes(run: Run) -> DataFrame:
    """Export only new and changed hourly rows to a database table (default: current month)."""
    options = run.options
    period = run.period(Period.month(run.version))
    target = options.database, options.database_table
    return export_changed_hours(run.store, *target, period, options.number)


@job(
    "import",
    option("table", "a keyed table of the store"),
    option("--split-on", "time or number column by which to divide the read"),
    DRY_RUN_OPTION,
    *DATABASE_OPTIONS,
)
def _import(run: Run) -> DataFrame | None:
    """Upsert a database table into a store table, matching columns by name."""
    options, table = run.options, run.keyed_table()
    df = read_table(
        run.spark, options.database, options.database_table, options.split_on
    )
    return table.preview(df) if options.dry_run else table.merge(df)


@job("superseded")
def _list_superseded_paths(run: Run) -> None:
    """List the paths that the store no longer uses, for cleanup by a retention policy."""
    for table in run.store.tables().values():
        for path in table.superseded() + table.old_pointers():
            print(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourcast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job_fn, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job_fn.__doc__, description=job_fn.__doc__
        )
        for flag, settings in (*options, *COMMON_OPTIONS):
            subparser.add_argument(flag, **settings)
        subparser.set_defaults(as_of=datetime.now())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    job_fn, _ = JOBS[options.job]
    result = job_fn(Run(SparkSession.getActiveSession() or build_session(), options))
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=40)
