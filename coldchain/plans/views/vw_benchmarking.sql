-- Each stored site-month against all sites of its month.
WITH ranked AS (
  SELECT *, avg(energy_per_sqm) OVER month AS market, min(energy_per_sqm) OVER month AS best,
         stddev_samp(energy_per_sqm) OVER month AS spread,
         rank() OVER (PARTITION BY report_month ORDER BY energy_per_sqm NULLS FIRST) AS place
  FROM {kpis} WINDOW month AS (PARTITION BY report_month)
)
SELECT installation_id, report_month AS month, energy_per_sqm, total_energy_kwh, compressor_runtime_hours,
       cop_estimated, alarm_count, site.city, site.cabinet_type, site.square_meters AS floor_area_sqm,
       CAST(place AS BIGINT) AS efficiency_rank,
       round(market * 100D) / 100D AS market_avg_energy_per_sqm,
       round(best * 100D) / 100D AS best_performer_energy_per_sqm,
       round(try_divide(energy_per_sqm - market, market) * 100 * 10D) / 10D AS variance_from_avg_pct,
       round((energy_per_sqm - best) * site.square_meters * 100D) / 100D AS potential_savings_kwh,
       round((energy_per_sqm - best) * site.square_meters * 0.15D * 100D) / 100D AS potential_savings_usd,
       CASE WHEN place = 1 THEN 'leader' WHEN energy_per_sqm <= market THEN 'above_average'
            WHEN energy_per_sqm <= market + spread THEN 'below_average' ELSE 'needs_attention' END AS performance_status,
       round(try_divide(energy_per_sqm - market, spread) * 100D) / 100D AS z_score
FROM ranked LEFT JOIN {registry} AS site USING (installation_id)
