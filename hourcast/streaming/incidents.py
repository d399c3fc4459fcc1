"""Maintain each process's current incidents from a stream of ticket versions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourcast.functions.clock import Period
from hourcast.operators.incidents import (
    build_dependents_lookup,
    get_latest_versions,
    with_dependent_processes,
)
from hourcast.session import run_concurrently, materialize
from hourcast.sources.store import Store
from hourcast.streaming.sinks import start_foreach_batch


def stream_incidents(
    incidents: DataFrame,
    dependencies: DataFrame,
    store: Store,
    started_from: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each ticket's latest version into `tickets` and keep `process_incidents` in sync.

    Incoming versions are compared with the stored one, so out-of-order and duplicate records are
    safe. If a ticket moves to another service, or its start moves before `started_from`, its old
    `process_incidents` rows are deleted.
    """
    dependents = build_dependents_lookup(dependencies).frozen()

    def upsert_incidents(batch_df: DataFrame, _: int) -> None:
        ticket_ids = batch_df.select("ticket_id")
        partitions = store.tickets.partitions_of(ticket_ids)
        existing_df = store.tickets.read(partitions).join(
            ticket_ids, "ticket_id", "left_semi"
        )
        latest_df = materialize(get_latest_versions(batch_df.unionByName(existing_df)))
        in_period_df = latest_df.filter(Period(started_from).covers("started_at"))
        process_incidents_df = with_dependent_processes(in_period_df, dependents)
        run_concurrently(
            store.spark,
            lambda: store.tickets.merge(latest_df, partitions=partitions),
            lambda: store.process_incidents.replace_groups(
                ticket_ids, process_incidents_df
            ),
        )

    return start_foreach_batch(
        incidents,
        store,
        "incidents",
        upsert_incidents,
        every,
        reduce=get_latest_versions,
    )
