"""Incident extraction and volume impact queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators.incidents import get_recent_incidents, compute_volume_impact
from hourcast.queries.snapshot import AS_OF, Snapshot


def extract_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return this year's incidents updated in the last 24 hours, with their dependent processes."""
    snapshot = Snapshot(spark, data_dir, as_of)
    incidents = snapshot.table("incidents")
    dependencies = snapshot.table("service_processes")
    return get_recent_incidents(
        incidents, dependencies, as_of, started_from=snapshot.year_start
    )


def incident_volume_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute lost volume (forecast minus actual) per outage and dependent process."""
    snapshot = Snapshot(spark, data_dir, as_of)
    incidents = snapshot.table("incidents")
    dependencies = snapshot.table("service_processes")
    return compute_volume_impact(incidents, dependencies, snapshot.series(), as_of)
