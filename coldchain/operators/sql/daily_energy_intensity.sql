-- Daily energy per square metre from instantaneous power.
WITH g AS (
    SELECT installation_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
           sum(power_consumption_kw) / 60.0 AS kwh
    FROM sensor_measurements GROUP BY 1, 2
)
SELECT g.installation_id, g.day, g.kwh / nullif(m.square_meters, 0) AS energy_per_sqm
FROM g JOIN installation_metadata m ON g.installation_id = m.installation_id
