-- Active registrations per cabinet type.
SELECT cabinet_type, count(*) AS num_installations, avg(square_meters) AS avg_square_meters,
       avg(target_operation_temp) AS avg_target_temp
FROM installation_metadata WHERE is_active
GROUP BY cabinet_type ORDER BY cabinet_type
