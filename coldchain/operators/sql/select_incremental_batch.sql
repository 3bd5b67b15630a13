-- Staged rows dated on or after 2025-02-17 and ingested after the latest watermark.
WITH w AS (SELECT max(last_processed) AS wm FROM etl_watermark)
SELECT s.* FROM sensor_measurements_staging s, w
WHERE CAST(timezone('UTC', s."timestamp") AS DATE) >= DATE '2025-02-17'
  AND (w.wm IS NULL OR s.ingestion_timestamp > w.wm)
