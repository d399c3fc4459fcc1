-- Every monitoring sample. The bounds are turned into seconds, so that the scan can use them.
SELECT TIMESTAMP_NTZ '1970-01-01' + epoch_s * INTERVAL 1 SECOND AS sampled_at, sample_value
FROM metric_samples
WHERE epoch_s >= CAST(@start - TIMESTAMP_NTZ '1970-01-01' AS BIGINT)
  AND epoch_s < CAST(@end - TIMESTAMP_NTZ '1970-01-01' AS BIGINT)
