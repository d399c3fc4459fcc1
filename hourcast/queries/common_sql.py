"""Shared DuckDB SQL fragments. The `*_CTE` constants are common table expressions."""

OFF_DAYS = "(SELECT off_day FROM nonworking_days WHERE off_day IS NOT NULL)"

FACTS_CTE = f"""facts AS (
    SELECT series_id, ts, fact, (ts::DATE IN {OFF_DAYS})::INT AS weekend,
           month(ts)::INT AS month, hour(ts)::INT AS hour
    FROM hourly_series WHERE fact IS NOT NULL)"""

DAYS_CTE = f"""days AS (
    SELECT series_id, ts::DATE::TIMESTAMP AS day, list(fact ORDER BY ts) AS hours
    FROM hourly_series WHERE fact IS NOT NULL GROUP BY ALL HAVING count(*) = 24),
origins AS (
    SELECT today.series_id, today.day AS origin, today.hours, eve.hours AS hours_before,
           IF(today.day < '2024-02-01', 'train', 'test') AS split,
           (today.day::DATE IN {OFF_DAYS})::INT AS weekend,
           month(today.day)::INT AS month, (isodow(today.day) - 1)::INT AS weekday
    FROM days today JOIN days eve
      ON eve.series_id = today.series_id AND eve.day = today.day - INTERVAL 1 DAY)"""

QUALIFYING_OPERATIONS_CTE = """qualifying AS (
    SELECT o.*, o.ts + to_hours(coalesce(c.offset_hours, 0)) AS local_ts
    FROM operations o JOIN source_config c USING (series_id)
    WHERE c.agg_mode = 'count' AND o.ts IS NOT NULL AND o.code IN (2, 3, 17)
      AND o.kind_id IS NOT NULL AND NOT coalesce(list_contains(c.excluded_kinds, o.kind_id), false)
      AND o.parent_id IN (SELECT parent_id FROM operation_parents JOIN operation_groups
                          USING (group_id) WHERE category = 3))"""

SUMS_CTE = """sums AS (
    SELECT series_id,
           date_trunc('hour', epoch_ms(epoch_s * 1000) + to_hours(coalesce(offset_hours, 0))) AS ts,
           coalesce(sum(sample_value), 0)::BIGINT AS fact, count(*) AS n_samples
    FROM metric_samples JOIN source_config USING (item_id) WHERE agg_mode = 'sum' GROUP BY ALL)"""

LATEST_TICKETS_CTE = """tickets AS (
    SELECT * FROM incidents QUALIFY row_number() OVER (
        PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, ended_at DESC NULLS LAST,
                                        started_at DESC NULLS LAST, service DESC NULLS LAST) = 1),
dependents AS (SELECT DISTINCT * FROM service_processes WHERE series_id IS NOT NULL)"""

RELATIVE_ERROR = "abs(fact - predict) / greatest(abs(fact + 1), pow(2, -52))"

R_SQUARED = """IF(min(fact) = max(fact), bool_and(fact = predict)::DOUBLE,
    1 - avg(pow(fact - predict, 2)) / var_pop(fact))"""


def round_half_even_sql(expr: str) -> str:
    """Return SQL for half-even rounding to 2 decimals, with a 1e-9 tolerance for ties."""
    midpoint = f"(floor(({expr}) * 100) + 0.5)"
    return f"round_even(IF(abs(({expr}) - {midpoint} / 100) <= 1e-9, {midpoint}, ({expr}) * 100), 0) / 100"


def build_profile_cte(version: str) -> str:
    """Build a `profile` CTE with outlier bounds from `FACTS_CTE` rows before the `version` date."""
    return f"""profile AS (
        SELECT series_id, weekend, month, hour, quantile_cont(fact, [0.25, 0.5, 0.75]) AS q,
               q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high,
               round_even(q[2], 0) AS usual
        FROM facts WHERE ts < '{version}' GROUP BY series_id, weekend, month, hour)"""


def fill_gaps_sql(table: str, *columns: str) -> str:
    """Return SQL that zero-fills gaps in `table` between each series' first and last hour."""
    select_list = ", ".join(
        f"coalesce({name}, 0)::BIGINT AS {name}" for name in ("fact", *columns)
    )
    return f"""SELECT series_id, ts, {select_list}
        FROM (SELECT series_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
              FROM {table} GROUP BY series_id) grid
        LEFT JOIN {table} USING (series_id, ts)"""
