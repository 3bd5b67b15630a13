-- KPI months touched by the incremental batch selected as of 2025-02-24.
WITH w AS (SELECT max(last_processed) AS wm FROM etl_watermark),
s AS (
    SELECT s.* FROM sensor_measurements_staging s, w
    WHERE CAST(timezone('UTC', s."timestamp") AS DATE) >= DATE '2025-02-17'
      AND (w.wm IS NULL OR s.ingestion_timestamp > w.wm)
)
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS report_month, count(*) AS selected_rows
FROM s GROUP BY 1
