-- Every ticket, at the time its outage began.
SELECT DISTINCT started_at, ticket_id
FROM incidents
WHERE started_at >= @start AND started_at < @end
