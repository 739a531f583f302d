-- Per district and year, the longest run of consecutive dry days (zero
-- precipitation hours) at any station, after merging deliveries to one record
-- per station and day; ties go to the earliest start, then the earliest end.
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
),
dry AS (
    SELECT location_id, obs_date, year(obs_date) AS y
    FROM ranked
    WHERE rn = 1 AND precipitation_hours = 0 AND NOT isnan(precipitation_hours)
),
islands AS (
    SELECT location_id, y, obs_date,
           obs_date - CAST(row_number() OVER (PARTITION BY location_id, y ORDER BY obs_date) AS INTEGER) AS island
    FROM dry
),
runs AS (
    SELECT location_id, y, min(obs_date) AS s, max(obs_date) AS e, count(*) AS days
    FROM islands GROUP BY location_id, y, island
),
best AS (
    SELECT l.city_name AS district, r.y, r.s, r.e, r.days,
           row_number() OVER (PARTITION BY l.city_name, r.y ORDER BY r.days DESC, r.s, r.e) AS pick
    FROM runs r JOIN locations l ON r.location_id = l.location_id
)
SELECT district, CAST(y AS INTEGER) AS year, CAST(days AS BIGINT) AS longest_dry_spell_days,
       s AS spell_start, e AS spell_end
FROM best WHERE pick = 1
