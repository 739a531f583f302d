-- The greatest sum of daily water losses over any run of days, per district and season.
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
days AS (
    SELECT l.city_name AS district, r.obs_date,
           CASE WHEN month(r.obs_date) BETWEEN 4 AND 8 THEN 'Season (Apr-Aug)' ELSE 'Season (Sep-Mar)' END AS agricultural_season,
           CAST(year(r.obs_date) - CASE WHEN month(r.obs_date) <= 3 THEN 1 ELSE 0 END AS INTEGER) AS year,
           avg(r.et0_fao_evapotranspiration - r.precipitation_sum) AS loss
    FROM ranked r JOIN locations l ON r.location_id = l.location_id
    WHERE r.rn = 1 AND NOT isnan(r.et0_fao_evapotranspiration) AND NOT isnan(r.precipitation_sum)
    GROUP BY ALL
),
runs AS (
    SELECT a.district, a.agricultural_season, a.year, a.obs_date AS first_day, b.obs_date AS last_day,
           sum(b.loss) OVER (PARTITION BY a.district, a.agricultural_season, a.year, a.obs_date ORDER BY b.obs_date) AS total
    FROM days a JOIN days b
      ON a.district IS NOT DISTINCT FROM b.district AND a.agricultural_season = b.agricultural_season
     AND a.year = b.year AND a.obs_date <= b.obs_date
),
worst AS (
    SELECT district, agricultural_season, year, count(DISTINCT last_day) AS days,
           max({'total': total, 'first': first_day, 'last': last_day}) AS run
    FROM runs GROUP BY ALL
)
SELECT district, agricultural_season, year, days, greatest(run.total, 0) AS water_deficit,
       CASE WHEN run.total > 0 THEN run.first END AS first_day, CASE WHEN run.total > 0 THEN run.last END AS last_day
FROM worst
