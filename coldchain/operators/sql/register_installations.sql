-- The registry after appending the seed columns of every registration, with defaults.
SELECT installation_id, cabinet_type, target_operation_temp, square_meters, geographic_location, city, country,
       'SIMATIC IOT2040' AS gateway_model, 'EWCM9100' AS controller_model, 'CVM-MINI' AS energy_meter_model,
       installation_date, is_active, CAST(NULL AS VARCHAR) AS notes,
       TIMESTAMPTZ '2025-02-24 00:00:00+00' AS created_at, TIMESTAMPTZ '2025-02-24 00:00:00+00' AS updated_at
FROM installation_metadata
