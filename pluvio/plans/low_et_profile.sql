-- May modelling rows with evapotranspiration strictly under 1.5: their number
-- and mean conditions (NULL means when there are none).
WITH rows AS (
    SELECT location_id, date_str,
           precipitation_hours, sunshine_duration, wind_speed_10m_max AS wind_speed,
           et0_fao_evapotranspiration AS evapotranspiration
    FROM observations
    WHERE month(CASE WHEN regexp_full_match(date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN CAST(try_strptime(date_str, '%m/%d/%Y') AS DATE) END) = 5
      AND precipitation_hours IS NOT NULL AND NOT isnan(precipitation_hours)
      AND sunshine_duration IS NOT NULL AND NOT isnan(sunshine_duration)
      AND wind_speed_10m_max IS NOT NULL AND NOT isnan(wind_speed_10m_max)
      AND et0_fao_evapotranspiration IS NOT NULL AND NOT isnan(et0_fao_evapotranspiration)
)
SELECT CAST(count(*) AS BIGINT) AS days,
       CAST(sum(CAST(precipitation_hours AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS mean_precipitation_hours,
       CAST(sum(CAST(sunshine_duration AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS mean_sunshine_duration,
       CAST(sum(CAST(wind_speed AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS mean_wind_speed
FROM rows
WHERE evapotranspiration < 1.5
