-- Runs of minutes without a reading of a registered site, and how many of them the landed batch holds.
WITH sites AS (SELECT DISTINCT upper(installation_id) AS id FROM installation_metadata),
covered AS (
    SELECT DISTINCT upper(installation_id) AS id, date_trunc('minute', timezone('UTC', "timestamp")) AS m
    FROM sensor_measurements WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
replayed AS (
    SELECT DISTINCT upper(installation_id) AS id, date_trunc('minute', timezone('UTC', "timestamp")) AS m
    FROM sensor_measurements_staging WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
gaps AS (
    SELECT id, m AS a, lead(m) OVER (PARTITION BY id ORDER BY m) AS b FROM covered WHERE id IN (SELECT id FROM sites)
)
SELECT g.id AS installation_id, timezone('UTC', g.a + INTERVAL 1 MINUTE) AS first_missing,
       timezone('UTC', g.b - INTERVAL 1 MINUTE) AS last_missing, date_diff('minute', g.a, g.b) - 1 AS missing_minutes,
       (SELECT count(*) FROM replayed r WHERE r.id = g.id AND r.m > g.a AND r.m < g.b) AS replayed_minutes
FROM gaps g WHERE g.b > g.a + INTERVAL 1 MINUTE
