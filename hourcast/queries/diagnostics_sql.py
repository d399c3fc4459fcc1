"""DuckDB reference SQL for the queries in `diagnostics`."""

_NUMBERED_CTE = """numbered AS (
    SELECT series_id, ts, fact, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY series_id) AS n
    FROM hourly_series WHERE fact IS NOT NULL)"""

_SERIES_WINDOW = "WINDOW w AS (PARTITION BY series_id ORDER BY ts)"

FIND_SERIES_GAPS = f"""
WITH gaps AS (
    SELECT series_id, lag(ts) OVER w + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end
    FROM hourly_series WHERE fact IS NOT NULL {_SERIES_WINDOW} QUALIFY gap_start <= gap_end)
SELECT g.series_id, gap_start, gap_end, date_diff('hour', gap_start, gap_end) + 1 AS n_hours,
       count(h.ts) AS n_null_rows
FROM gaps g LEFT JOIN hourly_series h
  ON h.series_id = g.series_id AND h.ts BETWEEN gap_start AND gap_end
GROUP BY g.series_id, gap_start, gap_end
"""

LAST_WEEK_POINTS = f"""
WITH {_NUMBERED_CTE}
SELECT series_id, ts, fact, (n - i)::INT AS recency FROM numbered WHERE n - i <= 168
"""

MOVING_AVERAGE = f"""
WITH {_NUMBERED_CTE}
SELECT series_id, ts, fact, IF(i >= 167, avg(fact) OVER (w ROWS 167 PRECEDING), NULL) AS moving_avg
FROM numbered {_SERIES_WINDOW}
"""

SEASONAL_DECOMPOSITION = f"""
WITH {_NUMBERED_CTE},
trended AS (
    SELECT *, i % 24 AS phase, IF(i BETWEEN 12 AND n - 13,
        (sum(fact) OVER (w ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)
         + sum(fact) OVER (w ROWS BETWEEN 11 PRECEDING AND 12 FOLLOWING)) / 48, NULL) AS trend
    FROM numbered WHERE n >= 48 {_SERIES_WINDOW}),
phases AS (
    SELECT series_id, phase,
           avg(fact - trend) - avg(avg(fact - trend)) OVER (PARTITION BY series_id) AS seasonal
    FROM trended GROUP BY series_id, phase)
SELECT series_id, ts, fact, trend, seasonal, fact - trend - seasonal AS residual
FROM trended JOIN phases USING (series_id, phase)
"""

VALUE_HISTOGRAM = """
WITH spread AS (
    SELECT series_id, count(fact) AS n, min(fact) AS lo, max(fact) - min(fact) AS extent,
           quantile_cont(fact, 0.75) - quantile_cont(fact, 0.25) AS iqr
    FROM hourly_series GROUP BY series_id),
layout AS (
    SELECT *, IF(extent = 0, 1, greatest(
        ceil(log2(n) + 1),
        IF(iqr = 0, 0, ceil(extent * pow(n, 1 / 3) / (2 * iqr)))))::BIGINT AS n_bins
    FROM spread WHERE n > 0),
binned AS (
    SELECT *,
           IF(fact - lo = extent, n_bins - 1, floor((fact - lo) * n_bins / extent))::BIGINT AS bin
    FROM hourly_series JOIN layout USING (series_id) WHERE fact IS NOT NULL)
SELECT series_id, bin, n_bins, lo + bin * extent / n_bins AS bin_start,
       lo + (bin + 1) * extent / n_bins AS bin_end, count(*) AS n_rows
FROM binned GROUP BY ALL
"""

VALUE_DENSITY = """
WITH spread AS (
    SELECT series_id, count(fact) AS n, min(fact) AS lo, max(fact) AS hi,
           stddev_samp(fact) * pow(count(fact), -0.2) AS h, unnest(range(200))::INT AS point_no
    FROM hourly_series GROUP BY series_id HAVING lo < hi),
grid AS (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM spread),
weighted AS (
    SELECT series_id, fact, count(*) AS weight
    FROM hourly_series WHERE fact IS NOT NULL GROUP BY ALL)
SELECT series_id, point_no, x,
       sum(weight * exp(-pow((x - fact) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM grid JOIN weighted USING (series_id) GROUP BY series_id, point_no, x, n, h
"""

STATIONARITY_AFTER_DIFFERENCING = """
WITH lagged AS (
    SELECT *, unnest([0, 1, 24, 168]) AS lag_diff FROM hourly_series WHERE fact IS NOT NULL),
differenced AS (
    SELECT *, fact - IF(lag_diff = 0, 0, lag(fact, lag_diff) OVER w) AS y
    FROM lagged WINDOW w AS (PARTITION BY series_id, lag_diff ORDER BY ts)),
pairs AS (
    SELECT *, lag(y) OVER w AS previous, y - previous AS change
    FROM differenced WINDOW w AS (PARTITION BY series_id, lag_diff ORDER BY ts)),
fits AS (
    SELECT series_id, lag_diff, count(change) AS n_pairs, corr(change, previous) AS r,
           count(DISTINCT change) > 1 AND count(DISTINCT previous) > 1 AS varies
    FROM pairs GROUP BY series_id, lag_diff)
SELECT series_id, lag_diff, n_pairs,
       IF(n_pairs > 2 AND varies AND abs(r) < 1,
          r * sqrt((n_pairs - 2) / (1 - r * r)), NULL) AS tau,
       tau < -2.86 AS stationary
FROM fits
"""
