-- Per site and clock hour, for hours 0, 6, 12 and 18: means, meter sum, utilisation, alarms.
SELECT installation_id, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour,
       avg(temp_cabinet) AS avg_temp_cabinet, avg(temp_evaporator) AS avg_temp_evaporator,
       avg(temp_suction) AS avg_temp_suction, avg(temp_discharge) AS avg_temp_discharge,
       avg(temp_ambient) AS avg_temp_ambient, avg(pressure_suction) AS avg_pressure_suction,
       avg(pressure_discharge) AS avg_pressure_discharge, avg(power_consumption_kw) AS avg_power_kw,
       sum(energy_consumption_kwh) AS total_energy_kwh,
       CAST(count(*) FILTER (WHERE compressor_status) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS compressor_utilization,
       count(*) FILTER (WHERE defrost_cycle_active) AS defrost_minutes,
       count(*) FILTER (WHERE alarm_high_temp OR alarm_low_pressure OR alarm_high_pressure) AS alarm_count
FROM sensor_measurements
WHERE hour(timezone('UTC', "timestamp")) IN (0, 6, 12, 18)
GROUP BY 1, 2
