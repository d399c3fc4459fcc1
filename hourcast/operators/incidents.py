"""Service desk incident tickets and their impact on dependent processes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.clock import HOUR, Period, to_epoch_hours, timestamp_literal
from hourcast.operators.lookup import Lookup, join_lookups
from hourcast.operators.metrics import filter_scored_hours
from hourcast.session import materialize
from hourcast.settings import LOOKBACK_HOURS

# Sort columns that determine a ticket's latest version, in order of precedence.
VERSION_ORDER = ("updated_at", "ended_at", "started_at", "service")

_BLOCK_HOURS = 128


def get_recent_incidents(
    incidents: DataFrame,
    dependencies: DataFrame,
    as_of: datetime,
    started_from: datetime,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Return ticket versions updated in the lookback window, once per matching dependency row."""
    is_recent = Period(as_of - lookback_hours * HOUR).covers("updated_at")
    recent = incidents.filter(Period(started_from).covers("started_at") & is_recent)
    matched = join_lookups(
        recent, Lookup(dependencies, "service"), spread_by=["ticket_id"]
    )
    return matched.select("ticket_id", "series_id", "service", "started_at", "ended_at")


def get_latest_versions(incidents: DataFrame) -> DataFrame:
    """Return the latest version of each ticket, treating nulls as the lowest sort values."""
    version_window = Window.partitionBy("ticket_id").orderBy(
        *map(F.desc_nulls_last, VERSION_ORDER)
    )
    ranked = incidents.withColumn("rank", F.row_number().over(version_window))
    return ranked.filter("rank = 1").select("ticket_id", *VERSION_ORDER)


def build_dependents_lookup(dependencies: DataFrame) -> Lookup:
    """Build a deduplicated lookup from each service to its dependent processes."""
    return Lookup(
        dependencies.select("service", "series_id").dropna().distinct(), "service"
    )


def with_dependent_processes(tickets: DataFrame, dependents: Lookup) -> DataFrame:
    """Join tickets to dependent processes on service, returning one row per ticket and process."""
    return join_lookups(tickets, dependents, spread_by=["ticket_id"])


def compute_volume_impact(
    incidents: DataFrame, dependencies: DataFrame, series: DataFrame, as_of: datetime
) -> DataFrame:
    """Sum forecast minus fact over the hours each outage overlaps, per dependent process.

    Open tickets are treated as ending at `as_of`. Outages are joined to blocks of about five days
    instead of individual hours: fully covered blocks use pre-aggregated totals, and only the two
    boundary blocks are filtered by hour.
    """
    tickets = (
        get_latest_versions(incidents)
        .withColumn("ended_at", F.coalesce("ended_at", timestamp_literal(as_of)))
        .filter("ended_at > started_at")
        .withColumn("first", to_epoch_hours("started_at"))
        .withColumn("last", to_epoch_hours(F.expr("ended_at - INTERVAL 1 MICROSECOND")))
    )
    blocks = materialize(_pack_scored_blocks(series))
    bounds = blocks.groupBy("series_id").agg(
        F.expr("min(block) lo"), F.expr("max(block) hi")
    )

    def block_sql(hour_col: str) -> str:
        # Clamp to the stored block range so that a mistyped year cannot cause a row explosion.
        return f"least(greatest(floor({hour_col} / {_BLOCK_HOURS}), nvl(lo, 0)), nvl(hi, 0))"

    affected = with_dependent_processes(tickets, build_dependents_lookup(dependencies))
    outage_blocks = (
        join_lookups(
            affected, Lookup(bounds, "series_id", "left"), spread_by=["ticket_id"]
        )
        .selectExpr(
            "*",
            f"explode(sequence({block_sql('first')}, {block_sql('last')})) AS block",
        )
        .join(blocks, ["series_id", "block"], "left")
    )
    overlap_sql = f"""inline_outer(IF(
        first <= block * {_BLOCK_HOURS} AND (block + 1) * {_BLOCK_HOURS} - 1 <= last,
        array(total),
        filter(hours, part -> part.hour BETWEEN first AND last)))"""
    return (
        outage_blocks.selectExpr("ticket_id", "series_id", overlap_sql)
        .groupBy("ticket_id", "series_id")
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_hours"),
            F.expr("coalesce(sum(fact), 0) AS fact_sum"),
            F.expr("coalesce(sum(predict), 0) AS predict_sum"),
        )
        .withColumn("lost_volume", F.expr("predict_sum - fact_sum"))
    )


def _pack_scored_blocks(series: DataFrame) -> DataFrame:
    total_sql = (
        "(min(hour) AS hour, count(*) AS n, sum(fact) AS fact, sum(predict) AS predict)"
    )
    return (
        filter_scored_hours(series)
        .withColumn("hour", to_epoch_hours())
        .groupBy("series_id", F.expr(f"floor(hour / {_BLOCK_HOURS}) AS block"))
        .agg(
            F.expr("collect_list((hour, 1L AS n, fact, predict)) AS hours"),
            F.expr(total_sql).alias("total"),
        )
    )
