"""Monthly versioned artifacts for each process: profile, Box-Cox parameters and model.

A model is only valid with its own profile and parameters, so all three share one row of `models`.
Publishing upserts rows by process, and an interrupted run cannot mix old and new artifacts.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import Period
from hourcast.functions.versions import version_literal
from hourcast.models.files import ModelFiles
from hourcast.models.per_series import fit_models, predict
from hourcast.operators.boxcox import BOXCOX_PARAMETERS
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.outliers import (
    PROFILE_COLUMNS,
    clean_with_profile,
    fit_seasonal_profile,
)
from hourcast.operators.series import filter_by_processes, get_recorded_facts
from hourcast.plans.preparation import (
    build_model_matrix,
    pack_cleaned,
    prepare_with_profile,
    with_volumes,
)
from hourcast.session import materialize
from hourcast.settings import CALENDAR_FIELDS, OutlierRule, Recipe
from hourcast.sources.layout import MODEL_BUCKETS
from hourcast.sources.store import Store
from hourcast.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Artifacts:
    """The artifacts of one version, loaded from the store.

    `files` references all of the version's model files, if tasks can access them. `selections`
    restricts forecasts to a subset of processes.
    """

    version: date
    recipe: Recipe
    profile: DataFrame
    models: DataFrame
    files: ModelFiles | None = None
    selections: tuple[DataFrame, ...] = ()

    @classmethod
    def load(cls, store: Store, version: date) -> "Artifacts":
        """Load the exact version requested. An unpublished version produces no forecasts."""
        models = read_versions(store.models, [version])
        recipe, *other_recipes = collect_recipes(models) or [Recipe()]
        _require_same_preparation(version, recipe, other_recipes)
        profile = models.select("series_id", F.inline("profile"))
        return cls(version, recipe, profile, models, _get_model_files(models))

    def for_period(self, period: Period) -> "Artifacts":
        return self.for_months({day.month for day in period.days()})

    def for_months(self, months: Collection[int]) -> "Artifacts":
        """Filter the profile to `months`, as the full profile is much larger than a day's facts."""
        month_filter = F.col("month").isNull() | F.col("month").isin(sorted(months))
        return replace(self, profile=self.profile.filter(month_filter))

    def for_processes(self, processes: DataFrame) -> "Artifacts":
        """Filter the artifacts to `processes` to avoid shuffling unneeded rows."""
        series_ids = materialize_with_join_hint(
            processes.select("series_id").distinct()
        )
        profile = filter_by_processes(self.profile, series_ids)
        models = filter_by_processes(self.models, series_ids)
        return replace(
            self,
            profile=profile,
            models=models,
            selections=(*self.selections, series_ids),
        )

    def matrix(
        self, facts: DataFrame, calendar: DataFrame, with_targets: bool
    ) -> DataFrame:
        """Clean and transform new facts into a model matrix without refitting.

        Without targets, an origin needs only the hours before it.
        """
        recipe = self.recipe
        if recipe.clean:
            facts = clean_with_profile(facts, calendar, self.profile, recipe.outliers)
        spec = recipe.shape if with_targets else replace(recipe.shape, horizons=0)
        return build_model_matrix(pack_cleaned(facts, spec), calendar, self.models)

    def forecast(self, matrix: DataFrame) -> DataFrame:
        """Add `predictions`, as volumes, to the origins of each process that has a model."""
        matrix = reduce(filter_by_processes, self.selections, matrix)
        raw_predictions = predict(matrix, self.files or self.models, self.recipe.shape)
        return with_volumes(raw_predictions, self.recipe.rounding)


def write_version(table: Table, version: date, rows: DataFrame) -> None:
    """Overwrite one version's partition, leaving other versions unchanged."""
    table.overwrite(
        rows.withColumn("version", version_literal(version)), [version.isoformat()]
    )


def list_version_partitions(table: Table, versions: Sequence[date]) -> list[str]:
    """List the existing partitions for `versions`, whether or not the table is bucketed."""
    prefixes = tuple(version.isoformat() for version in versions)
    return [name for name in table.partitions() if name.startswith(prefixes)]


def find_missing_versions(table: Table, versions: Sequence[date]) -> list[date]:
    return [
        version for version in versions if not list_version_partitions(table, [version])
    ]


def read_versions(table: Table, versions: Sequence[date]) -> DataFrame:
    """Read the given versions. Missing versions are logged, with no fallback to older ones."""
    for version in find_missing_versions(table, versions):
        log.warning("version %s was never published to %s", version, table.path)
    return table.read(list_version_partitions(table, versions))


def publish_profile(
    series: DataFrame,
    calendar: DataFrame,
    store: Store,
    version: date,
    rule: OutlierRule = OutlierRule(),
) -> None:
    """Store the seasonal profile of the facts before `version`, for cleaning without a model."""
    history = get_recorded_facts(series, Period.before(version))
    write_version(
        store.profiles, version, fit_seasonal_profile(history, calendar, rule.group_by)
    )


def fit_artifacts(matrix: DataFrame, profile: DataFrame, recipe: Recipe) -> DataFrame:
    """Fit on all origins of a matrix prepared with `profile`, returning one row per process."""
    null_cols = {
        name: F.expr("int(NULL)")
        for name in CALENDAR_FIELDS
        if name not in profile.columns
    }
    groups = F.sort_array(F.collect_list(F.struct(*CALENDAR_FIELDS, *PROFILE_COLUMNS)))
    nested = (
        profile.withColumns(null_cols).groupBy("series_id").agg(groups.alias("profile"))
    )
    models = fit_models(
        matrix, recipe.shape, recipe.boosting, BOXCOX_PARAMETERS, attached=nested
    )
    return with_recipe(models, recipe)


def publish(
    artifacts: DataFrame,
    store: Store,
    version: date,
    recipe: Recipe,
    arranged: bool = False,
    materialized: bool = False,
) -> None:
    """Upsert the output of `fit_artifacts` into `version`, leaving other processes unchanged.

    Other processes may use different boosting parameters but must share the rest of the recipe.
    Only the affected buckets are rewritten, in a single step. Set `arranged` to skip the shuffle
    if rows retain their partitioning from fitting, and `materialized` to avoid copying rows that
    are already materialized.
    """
    table = store.models
    rows = artifacts.withColumn("version", version_literal(version))
    partitions = list_version_partitions(table, [version])
    # A legacy unbucketed version has a single partition, which is split into buckets here.
    if partitions in ([], [version.isoformat()]):
        buckets = partitions + [
            f"{version}_{bucket_id}" for bucket_id in range(MODEL_BUCKETS)
        ]
        processes = rows.select(*table.key)
    else:
        rows = rows if materialized else materialize(rows)
        processes = materialize_with_join_hint(rows.select(*table.key))
        buckets = table.partitions_of(processes)
    # All stored processes share the same preprocessing settings, so checking one bucket is enough.
    if partitions and not all(
        map(recipe.prepares_like, collect_recipes(table.read(partitions[:1])))
    ):
        retained_rows = table.read(partitions).join(processes, "series_id", "anti")
        _require_same_preparation(version, recipe, collect_recipes(retained_rows))
    table.replace_groups(processes, rows, buckets, arranged or len(buckets) == 1)


def publish_models(
    series: DataFrame,
    calendar: DataFrame,
    store: Store,
    version: date,
    recipe: Recipe = Recipe(),
) -> None:
    """Train models with `recipe` on all history before `version` and publish them."""
    prepared = prepare_with_profile(series, Period.before(version), calendar, recipe)
    publish(fit_artifacts(*prepared, recipe), store, version, recipe, arranged=True)


def with_recipe(models: DataFrame, recipe: Recipe) -> DataFrame:
    return models.withColumn("recipe", F.lit(recipe.to_json()))


def collect_recipes(models: DataFrame) -> list[Recipe]:
    """Collect the distinct recipes: at most one per training run, regardless of process count."""
    recipe_rows = models.select("recipe").distinct().collect()
    return [Recipe.from_json(recipe_json) for (recipe_json,) in sorted(recipe_rows)]


def _get_model_files(models: DataFrame) -> ModelFiles | None:
    """Return a version's model files, or None if they are unbucketed or inaccessible to tasks."""
    uris_by_bucket: dict[int, list[str]] = {}
    for uri in models.inputFiles():
        _, _, bucket = uri.split("/")[-2].partition("_")
        if not bucket:
            return None
        uris_by_bucket.setdefault(int(bucket), []).append(uri)
    files = ModelFiles(uris_by_bucket, MODEL_BUCKETS)
    return files if files.are_reachable() else None


def _require_same_preparation(
    version: date, recipe: Recipe, others: Sequence[Recipe]
) -> None:
    if not all(map(recipe.prepares_like, others)):
        raise ValueError(
            f"the processes of version {version} may differ only in their boosting"
        )
