-- Site metrics of the clock hours 0, 6, 12 and 18.
SELECT installation_id, date_trunc('HOUR', `timestamp`) AS hour,
       avg(temp_cabinet) AS avg_temp_cabinet, avg(temp_evaporator) AS avg_temp_evaporator,
       avg(temp_suction) AS avg_temp_suction, avg(temp_discharge) AS avg_temp_discharge,
       avg(temp_ambient) AS avg_temp_ambient, avg(pressure_suction) AS avg_pressure_suction,
       avg(pressure_discharge) AS avg_pressure_discharge, avg(power_consumption_kw) AS avg_power_kw,
       sum(energy_consumption_kwh) AS total_energy_kwh,
       CAST(count_if(compressor_status) AS DOUBLE) / count(*) AS compressor_utilization,
       count_if(defrost_cycle_active) AS defrost_minutes,
       count_if(alarm_high_temp OR alarm_low_pressure OR alarm_high_pressure) AS alarm_count
FROM {readings}
WHERE hour(`timestamp`) IN (0, 6, 12, 18)
GROUP BY ALL
