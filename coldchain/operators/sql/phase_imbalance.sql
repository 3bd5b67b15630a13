-- Greatest distance of a phase current from the mean of the three, in percent, per site and day.
WITH u AS (
    SELECT *, (current_phase_a + current_phase_b + current_phase_c) / 3 AS m FROM sensor_measurements
    WHERE NOT isnan(current_phase_a) AND NOT isnan(current_phase_b) AND NOT isnan(current_phase_c)
)
SELECT installation_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS readings,
       avg(current_phase_a) AS avg_phase_a, avg(current_phase_b) AS avg_phase_b, avg(current_phase_c) AS avg_phase_c,
       avg(100 * greatest(abs(current_phase_a - m), abs(current_phase_b - m), abs(current_phase_c - m)) / m) AS avg_imbalance_pct,
       max(100 * greatest(abs(current_phase_a - m), abs(current_phase_b - m), abs(current_phase_c - m)) / m) AS max_imbalance_pct
FROM u WHERE m > 0 GROUP BY 1, 2
