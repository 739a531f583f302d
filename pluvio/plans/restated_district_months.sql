-- Monthly district figures as published two months after a month's start, against today's.
WITH loads AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_str, '%m/%d/%Y') AS DATE) END AS obs_date
    FROM observations
),
dated AS (
    SELECT *, 'current' AS side FROM loads
    UNION ALL
    SELECT *, 'published' AS side FROM loads
    WHERE timezone('UTC', ingested_at) < date_trunc('month', obs_date) + INTERVAL 2 MONTH
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY side, location_id, obs_date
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
sums AS (
    SELECT r.side, l.city_name AS district, CAST(year(r.obs_date) AS INTEGER) AS year, CAST(month(r.obs_date) AS INTEGER) AS month,
           CAST(sum(CAST(CASE WHEN isnan(precipitation_hours) THEN 0 ELSE coalesce(precipitation_hours, 0) END AS DECIMAL(18,4))) * 10000 AS HUGEINT) AS p,
           CAST(sum(CAST(CASE WHEN isnan(temperature_2m_mean) THEN 0 ELSE coalesce(temperature_2m_mean, 0) END AS DECIMAL(18,4))) * 10000 AS HUGEINT) AS t,
           count(*) AS n
    FROM ranked r JOIN locations l ON r.location_id = l.location_id
    WHERE r.rn = 1
    GROUP BY ALL
),
figures AS (
    SELECT side, district, year, month, n,
           CAST(sign(p) * ((2 * abs(p) + 10000) // 20000) AS BIGINT) AS hours,
           CAST(sign(t) * ((2 * abs(t) + n * 10000) // (2 * n * 10000)) AS BIGINT) AS temperature
    FROM sums
)
SELECT c.district, c.year, c.month, p.hours AS published_hours, c.hours AS current_hours,
       p.temperature AS published_temperature, c.temperature AS current_temperature,
       coalesce(p.n, 0) AS published_records, c.n AS current_records
FROM (FROM figures WHERE side = 'current') c
LEFT JOIN (FROM figures WHERE side = 'published') p
  ON c.district IS NOT DISTINCT FROM p.district AND c.year = p.year AND c.month = p.month
WHERE p.n IS NULL OR p.hours <> c.hours OR p.temperature <> c.temperature
