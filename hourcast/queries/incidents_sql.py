"""DuckDB reference SQL for the queries in `incidents`."""

from hourcast.queries.common_sql import LATEST_TICKETS_CTE

EXTRACT_INCIDENTS = """
SELECT ticket_id, series_id, service, started_at, ended_at
FROM incidents JOIN service_processes USING (service)
WHERE started_at >= '2024-01-01' AND updated_at >= '2024-03-07 00:20:00'
"""

INCIDENT_VOLUME_IMPACT = f"""
WITH {LATEST_TICKETS_CTE},
outages AS (
    SELECT ticket_id, series_id, started_at, coalesce(ended_at, '2024-03-08 00:20:00') AS over_at
    FROM tickets JOIN dependents USING (service) WHERE over_at > started_at)
SELECT ticket_id, o.series_id, count(h.ts) AS n_hours, coalesce(sum(fact), 0) AS fact_sum,
       coalesce(sum(predict), 0) AS predict_sum, predict_sum - fact_sum AS lost_volume
FROM outages o LEFT JOIN (FROM hourly_series WHERE fact IS NOT NULL AND predict IS NOT NULL) h
  ON h.series_id = o.series_id AND h.ts < over_at AND h.ts + INTERVAL 1 HOUR > started_at
GROUP BY ticket_id, o.series_id
"""
