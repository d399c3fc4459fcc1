"""DuckDB SQL equivalents of the `volumes` queries."""

from hourcast.queries.common_sql import (
    QUALIFYING_OPERATIONS_CTE,
    SUMS_CTE,
    fill_gaps_sql,
)

_VOLUMES_CTE = f"""{QUALIFYING_OPERATIONS_CTE}, {SUMS_CTE},
counts AS (
    SELECT series_id, date_trunc('hour', local_ts) AS ts, count(*) AS fact
    FROM (SELECT DISTINCT series_id, local_ts, event_id FROM qualifying) GROUP BY ALL),
volumes AS (FROM counts UNION ALL SELECT series_id, ts, fact FROM sums)"""

REFRESH_FACTS = f"""
WITH {_VOLUMES_CTE},
recent AS (FROM volumes WHERE ts::DATE = '2024-03-07'),
stored AS (FROM hourly_series WHERE ts::DATE = '2024-03-07'),
fresh AS ({fill_gaps_sql("recent")})
SELECT series_id, ts, coalesce(fresh.fact::DOUBLE, stored.fact) AS fact, predict
FROM stored FULL JOIN fresh USING (series_id, ts)
"""

REFRESH_STATUS = f"""
WITH {_VOLUMES_CTE},
judged AS (
    SELECT series_id, CASE
        WHEN series_id IN (SELECT series_id FROM volumes WHERE ts::DATE = '2024-03-07') THEN NULL
        WHEN agg_mode = 'sum' AND item_id IS NULL THEN 'no item to sum'
        WHEN agg_mode IN ('count', 'sum') THEN 'no records in the window'
        ELSE 'unknown mode: ' || coalesce(agg_mode, 'none') END AS detail
    FROM source_config)
SELECT series_id, IF(detail IS NULL, 'ok', 'failed') AS status, detail FROM judged
"""

EXTRACT_OPERATIONS = f"""
WITH {QUALIFYING_OPERATIONS_CTE} SELECT DISTINCT series_id, ts, event_id, local_ts FROM qualifying
"""

AUDIT_OPERATIONS = """
WITH judged AS (
    SELECT o.*, CASE
        WHEN c.agg_mode IS DISTINCT FROM 'count' THEN 'not_configured'
        WHEN ts IS NULL THEN 'no_time'
        WHEN code IS NULL OR code NOT IN (2, 3, 17) THEN 'code'
        WHEN kind_id IS NULL OR list_contains(excluded_kinds, kind_id) THEN 'kind'
        WHEN NOT EXISTS (FROM operation_parents p WHERE p.parent_id = o.parent_id) THEN 'no_parent'
        WHEN parent_id NOT IN (SELECT parent_id FROM operation_parents JOIN operation_groups
                               USING (group_id) WHERE category = 3) THEN 'category'
        END AS rejection
    FROM operations o LEFT JOIN source_config c USING (series_id)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts, event_id, rejection) AS nth
    FROM judged)
SELECT series_id, coalesce(rejection, IF(nth = 1, 'counted', 'repeat')) AS outcome,
       count(*) AS n_rows
FROM numbered GROUP BY ALL
"""

BACKFILL_HOURLY_COUNTS = f"WITH {_VOLUMES_CTE} {fill_gaps_sql('counts')}"

BACKFILL_METRIC_SUMS = f"WITH {SUMS_CTE} {fill_gaps_sql('sums', 'n_samples')}"

EXAMPLE_RECORDS = """records AS (
    SELECT 'all_operations' AS series_id, ts + INTERVAL 3 HOUR AS moment, 1 AS volume
    FROM (SELECT DISTINCT ts, event_id FROM operations)
    UNION ALL
    SELECT 'all_samples', epoch_ms(epoch_s * 1000), sample_value FROM metric_samples
    UNION ALL
    SELECT 'all_tickets', started_at, 1
    FROM (SELECT DISTINCT started_at, ticket_id FROM incidents))"""

TEMPLATED_QUERY_FACTS = f"""
WITH {EXAMPLE_RECORDS},
volumes AS (
    SELECT series_id, date_trunc('hour', moment) AS ts, sum(volume) AS fact
    FROM records WHERE moment >= '2024-01-01' AND moment < '2024-03-08' GROUP BY ALL)
{fill_gaps_sql("volumes")}
"""

UPDATE_STORED_FACTS = f"""
WITH {SUMS_CTE}, fresh AS ({fill_gaps_sql("sums")})
SELECT series_id, ts, coalesce(fresh.fact::DOUBLE, h.fact) AS fact, predict
FROM hourly_series h LEFT JOIN fresh USING (series_id, ts)
"""

DRY_RUN_FACT_CHANGES = f"""
WITH {_VOLUMES_CTE}, past AS (FROM volumes WHERE ts < '2024-03-08'), fresh AS ({fill_gaps_sql("past")})
SELECT series_id, ts, IF(h.series_id IS NULL, 'insert', 'update') AS action,
       h.fact AS old_fact, fresh.fact::DOUBLE AS new_fact
FROM fresh LEFT JOIN hourly_series h USING (series_id, ts)
WHERE h.fact IS DISTINCT FROM fresh.fact
"""

CATCH_UP_MISSING_FACTS = f"""
WITH {_VOLUMES_CTE},
grid AS (
    SELECT series_id,
           unnest(range(TIMESTAMP '2024-02-28', TIMESTAMP '2024-03-08', INTERVAL 1 HOUR)) AS ts
    FROM source_config WHERE agg_mode = 'count' OR (agg_mode = 'sum' AND item_id IS NOT NULL))
SELECT series_id, ts, IF(h.series_id IS NULL, 'inserted', 'filled') AS action,
       coalesce(volumes.fact, 0)::DOUBLE AS fact, predict
FROM grid LEFT JOIN volumes USING (series_id, ts) LEFT JOIN hourly_series h USING (series_id, ts)
WHERE h.fact IS NULL
"""
