-- Four fleet defrost figures over all history of every reporting site.
WITH s AS (
    SELECT installation_id,
           CAST(count(*) FILTER (WHERE defrost_cycle_active) AS DOUBLE) AS d,
           CAST(count(*) FILTER (WHERE compressor_status) AS DOUBLE) AS c
    FROM sensor_measurements GROUP BY installation_id
), p AS (SELECT (d / 60.0) / nullif(c / 60.0, 0) AS ratio, CAST(d AS BIGINT) AS d FROM s),
a AS (
    -- mean cycles = sum(d) / (20 * sites), rounded half up to tenths in integer arithmetic
    SELECT count(*) AS sites, count(*) FILTER (WHERE ratio < 0.1) AS ex, count(*) FILTER (WHERE ratio > 0.2) AS bad,
           (20 * sum(d) + 20 * count(*)) // nullif(40 * count(*), 0) AS q FROM p
)
SELECT 'sites_analyzed' AS metric, CAST(sites AS VARCHAR) AS value FROM a
UNION ALL SELECT 'sites_excellent', CAST(ex AS VARCHAR) FROM a
UNION ALL SELECT 'sites_inefficient', CAST(bad AS VARCHAR) FROM a
UNION ALL SELECT 'avg_defrost_cycles',
    CASE WHEN q IS NULL THEN NULL WHEN q % 10 = 0 THEN CAST(q // 10 AS VARCHAR)
         ELSE CAST(q // 10 AS VARCHAR) || '.' || CAST(q % 10 AS VARCHAR) END
FROM a
