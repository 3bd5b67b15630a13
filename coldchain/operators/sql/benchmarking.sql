-- Monthly benchmark against the month's fleet of stored KPI rows.
WITH s AS (
    SELECT *, rank() OVER (PARTITION BY report_month ORDER BY energy_per_sqm ASC NULLS FIRST) AS rk,
           avg(energy_per_sqm) OVER (PARTITION BY report_month) AS mu,
           min(energy_per_sqm) OVER (PARTITION BY report_month) AS best,
           stddev_samp(energy_per_sqm) OVER (PARTITION BY report_month) AS sd
    FROM kpi_energy_monthly
)
SELECT s.installation_id, s.report_month AS month, s.energy_per_sqm, s.total_energy_kwh,
       s.compressor_runtime_hours, s.cop_estimated, s.alarm_count, m.city, m.cabinet_type,
       m.square_meters AS floor_area_sqm, CAST(s.rk AS BIGINT) AS efficiency_rank,
       round(s.mu, 2) AS market_avg_energy_per_sqm, round(s.best, 2) AS best_performer_energy_per_sqm,
       round((s.energy_per_sqm - s.mu) / nullif(s.mu, 0) * 100, 1) AS variance_from_avg_pct,
       round((s.energy_per_sqm - s.best) * m.square_meters, 2) AS potential_savings_kwh,
       round((s.energy_per_sqm - s.best) * m.square_meters * 0.15, 2) AS potential_savings_usd,
       CASE WHEN s.rk = 1 THEN 'leader' WHEN s.energy_per_sqm <= s.mu THEN 'above_average'
            WHEN s.energy_per_sqm <= s.mu + s.sd THEN 'below_average' ELSE 'needs_attention' END
           AS performance_status,
       round((s.energy_per_sqm - s.mu) / nullif(s.sd, 0), 2) AS z_score
FROM s LEFT JOIN installation_metadata m ON s.installation_id = m.installation_id
