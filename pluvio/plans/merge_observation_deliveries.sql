-- One current record per station and day: the latest ingested_at wins; among
-- equal load times the row greatest in table order (NULL lowest, NaN highest).
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_str, '%m/%d/%Y') AS DATE) END AS obs_date
    FROM observations
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, obs_date
                                 ORDER BY ingested_at DESC,
                                         location_id DESC NULLS LAST,
                                         date_str DESC NULLS LAST,
                                         weather_code DESC NULLS LAST,
                                         temperature_2m_max DESC NULLS LAST,
                                         temperature_2m_min DESC NULLS LAST,
                                         temperature_2m_mean DESC NULLS LAST,
                                         apparent_temperature_max DESC NULLS LAST,
                                         apparent_temperature_min DESC NULLS LAST,
                                         apparent_temperature_mean DESC NULLS LAST,
                                         daylight_duration DESC NULLS LAST,
                                         sunshine_duration DESC NULLS LAST,
                                         precipitation_sum DESC NULLS LAST,
                                         rain_sum DESC NULLS LAST,
                                         precipitation_hours DESC NULLS LAST,
                                         wind_speed_10m_max DESC NULLS LAST,
                                         wind_gusts_10m_max DESC NULLS LAST,
                                         wind_direction_10m_dominant DESC NULLS LAST,
                                         shortwave_radiation_sum DESC NULLS LAST,
                                         et0_fao_evapotranspiration DESC NULLS LAST,
                                         sunrise DESC NULLS LAST,
                                         sunset DESC NULLS LAST) AS rn
    FROM dated
    WHERE location_id IS NOT NULL AND obs_date IS NOT NULL
)
SELECT location_id, obs_date, weather_code, temperature_2m_max, temperature_2m_mean,
       precipitation_sum, precipitation_hours, sunshine_duration, wind_speed_10m_max,
       wind_gusts_10m_max, shortwave_radiation_sum, et0_fao_evapotranspiration,
       timezone('UTC', ingested_at) AS ingested_at
FROM ranked WHERE rn = 1
