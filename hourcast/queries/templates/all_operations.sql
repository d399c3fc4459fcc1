-- Every distinct operation, whatever its process.
SELECT DISTINCT ts, event_id
FROM operations
WHERE ts >= @start AND ts < @end
