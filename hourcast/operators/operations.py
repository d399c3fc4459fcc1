"""Filter and deduplicate raw operations, and report rejection reasons."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import add_hours, to_epoch_hours, from_epoch_hours
from hourcast.operators.lookup import Lookup, join_lookups
from hourcast.session import run_concurrently
from hourcast.settings import LOOKBACK_HOURS, CountingRule

OPERATION_KEY = ("series_id", "ts", "event_id")

_COUNTED_CODE = "array_contains(codes, code) IS TRUE"
_COUNTED_KIND = (
    "kind_id IS NOT NULL AND array_contains(excluded_kinds, kind_id) IS NOT TRUE"
)
_COUNTED_CATEGORY = "array_contains(categories, category)"


@dataclass(frozen=True)
class OperationContext:
    """Reference tables and counting rules used to filter operations.

    `own_rules` holds per-process overrides of `rule`, with columns `series_id`, `codes` and
    `category`. A null override falls back to the value in `rule`.
    """

    config: DataFrame
    parents: DataFrame
    groups: DataFrame
    rule: CountingRule = CountingRule()
    own_rules: DataFrame | None = None

    def counted_processes(self) -> DataFrame:
        """Return `offset_hours`, `excluded_kinds`, `codes` and `category` per counted process."""
        processes = get_processes_in_mode(self.config, "count", "excluded_kinds")
        rule_cols = {
            "codes": F.lit(list(self.rule.codes)),
            "category": F.lit(self.rule.category),
        }
        if self.own_rules is not None:
            processes = processes.join(self.own_rules, "series_id", "left")
            rule_cols = {
                name: F.coalesce(name, default) for name, default in rule_cols.items()
            }
        return processes.withColumns(rule_cols)

    def in_use(self) -> tuple[list[int], list[int]]:
        """Return the codes and categories used by any rule, for predicate pushdown."""
        codes = {*self.rule.codes}
        categories = {self.rule.category}
        if self.own_rules is not None:
            exploded = self.own_rules.select(
                F.explode_outer("codes").alias("code"), "category"
            )
            overrides = exploded.agg(
                F.collect_set("code"), F.collect_set("category")
            ).first()
            codes = codes.union(overrides[0])
            categories = categories.union(overrides[1])
        return sorted(codes), sorted(categories)

    def parent_categories(self, categories: Sequence[int] | None = None) -> DataFrame:
        """Collect each parent's group categories, optionally filtering to `categories` first."""
        joined = self.parents.join(self.groups, "group_id", "left")
        joined = (
            joined
            if categories is None
            else joined.filter(F.col("category").isin(*categories))
        )
        return joined.groupBy("parent_id").agg(
            F.collect_set("category").alias("categories")
        )


@dataclass(frozen=True)
class OperationFilter:
    """Applies a context's rules in two steps: scan-level predicates, then lookup joins."""

    codes: Sequence[int]
    lookups: Sequence[Lookup]

    @classmethod
    def of(cls, context: OperationContext) -> "OperationFilter":
        codes, categories = context.in_use()
        parents = Lookup(context.parent_categories(categories), "parent_id")
        return cls(codes, [parents, Lookup(context.counted_processes(), "series_id")])

    def frozen(self) -> "OperationFilter":
        """Return a copy with its lookups materialized for reuse across micro-batches."""
        spark = self.lookups[0].table.sparkSession
        actions = (lookup.frozen for lookup in self.lookups)
        return replace(self, lookups=run_concurrently(spark, *actions))

    @property
    def is_broadcast(self) -> bool:
        """Whether all lookups have been size-checked and are small enough to broadcast."""
        return all(lookup.fits for lookup in self.lookups)

    def candidates(self, operations: DataFrame) -> DataFrame:
        """Keep batch or streaming rows with a non-null timestamp and a code used by any rule."""
        return operations.filter(
            F.col("ts").isNotNull() & F.col("code").isin(*self.codes)
        )

    def qualifying(self, candidates: DataFrame) -> DataFrame:
        """Filter by process rules before parent category, since the parent join may shuffle."""
        size_checks = (lookup.sized for lookup in self.lookups)
        sized_filter = replace(
            self, lookups=run_concurrently(candidates.sparkSession, *size_checks)
        )
        filtered = sized_filter.by_parent(sized_filter.by_process(candidates))
        return filtered.select(*candidates.columns, "offset_hours")

    def by_process(self, candidates: DataFrame) -> DataFrame:
        """Join each row to its process's rule and `offset_hours`, then filter by code and kind."""
        _, processes = self.lookups
        joined = join_lookups(candidates, processes, spread_by=OPERATION_KEY)
        return joined.filter(f"{_COUNTED_CODE} AND {_COUNTED_KIND}")

    def by_parent(self, df: DataFrame) -> DataFrame:
        """Keep rows whose `category` is one of their parent's categories."""
        parents, _ = self.lookups
        return join_lookups(df, parents, spread_by=OPERATION_KEY).filter(
            _COUNTED_CATEGORY
        )


def get_processes_in_mode(config: DataFrame, mode: str, *columns: str) -> DataFrame:
    """Return processes with the given aggregation mode, defaulting a null `offset_hours` to 0."""
    return config.filter(F.col("agg_mode") == mode).selectExpr(
        "series_id", "coalesce(offset_hours, 0) AS offset_hours", *columns
    )


def local_time() -> Column:
    return add_hours(F.col("ts"), F.col("offset_hours"))


def local_hour() -> Column:
    return to_epoch_hours() + F.col("offset_hours")


def arrived_too_late(lookback_hours: int = LOOKBACK_HOURS) -> Column:
    """Return whether the row was loaded after its local hour had left the lookback window."""
    return F.col("loaded_at") > from_epoch_hours(local_hour() + lookback_hours)


def filter_qualifying_operations(
    operations: DataFrame, context: OperationContext
) -> DataFrame:
    """Return each input row that passes all rules exactly once, with `offset_hours` added."""
    operation_filter = OperationFilter.of(context)
    return operation_filter.qualifying(operation_filter.candidates(operations))


def deduplicate_operations(
    operations: DataFrame, context: OperationContext
) -> DataFrame:
    """Return distinct qualifying operation keys with `offset_hours`. Null IDs compare as equal."""
    qualifying = filter_qualifying_operations(operations, context)
    return qualifying.select(*OPERATION_KEY, "offset_hours").distinct()


def label_rejections(operations: DataFrame, context: OperationContext) -> DataFrame:
    """Add an `outcome` column with the first rule each row fails, or null if it qualifies.

    If the parent lookup is too large to broadcast, only rows whose outcome depends on it are
    shuffled.
    """
    process_outcome = f"""CASE
        WHEN codes IS NULL THEN 'not_configured'
        WHEN ts IS NULL THEN 'no_time'
        WHEN NOT ({_COUNTED_CODE}) THEN 'code'
        WHEN NOT ({_COUNTED_KIND}) THEN 'kind' END"""
    parent_outcome = f"""CASE
        WHEN categories IS NULL THEN 'no_parent'
        WHEN NOT ({_COUNTED_CATEGORY}) THEN 'category' END"""
    parents, processes = run_concurrently(
        operations.sparkSession,
        Lookup(context.parent_categories(), "parent_id", "left").sized,
        Lookup(context.counted_processes(), "series_id", "left").sized,
    )

    def apply_parent_rules(df: DataFrame) -> DataFrame:
        joined = join_lookups(df, parents, spread_by=OPERATION_KEY)
        return joined.selectExpr(
            *operations.columns, f"coalesce(outcome, {parent_outcome}) AS outcome"
        )

    labelled = join_lookups(operations, processes, spread_by=OPERATION_KEY).selectExpr(
        *operations.columns, "category", f"{process_outcome} AS outcome"
    )
    if parents.fits:
        return apply_parent_rules(labelled)
    rejected = labelled.filter("outcome IS NOT NULL").drop("category")
    return rejected.unionByName(apply_parent_rules(labelled.filter("outcome IS NULL")))


def count_outcomes(rejected: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Count rows per process and outcome, splitting qualifying rows into `counted` and `repeat`."""
    qualifying_counts = (
        qualifying.groupBy(*OPERATION_KEY)
        .count()
        .groupBy("series_id")
        .agg(F.count("*").alias("counted"), F.expr("sum(count - 1) AS repeat"))
        .unpivot("series_id", None, "outcome", "n_rows")
    )
    rejected_counts = rejected.groupBy("series_id", "outcome").agg(
        F.count("*").alias("n_rows")
    )
    return rejected_counts.union(qualifying_counts.filter("n_rows > 0"))
