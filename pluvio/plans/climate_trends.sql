-- Changes between the same calendar month of different years at each station, per district.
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
months AS (
    SELECT location_id, measure, month(obs_date) AS month, year(obs_date) AS year, avg(value) AS value
    FROM (SELECT location_id, obs_date, 'temperature' AS measure, temperature_2m_mean AS value FROM ranked WHERE rn = 1
          UNION ALL
          SELECT location_id, obs_date, 'precipitation', precipitation_sum FROM ranked WHERE rn = 1)
    WHERE NOT isnan(value)
    GROUP BY ALL
),
names AS (SELECT DISTINCT location_id, city_name AS district FROM locations),
changes AS (
    SELECT n.district, a.measure,
           CASE WHEN abs(b.value - a.value) <= 1e-9 THEN 0 ELSE 10 * (b.value - a.value) / (b.year - a.year) END AS change
    FROM months a
    JOIN months b ON a.location_id = b.location_id AND a.measure = b.measure AND a.month = b.month AND a.year < b.year
    JOIN names n ON a.location_id = n.location_id
),
variances AS (
    SELECT n.district, m.measure, sum(m.n * (m.n - 1) * (2 * m.n + 5)) / 18 AS variance
    FROM (SELECT location_id, measure, month, count(*) AS n FROM months GROUP BY ALL) m
    JOIN names n ON m.location_id = n.location_id
    GROUP BY ALL
),
counts AS (
    SELECT district, measure, count(*) AS pairs, count(*) FILTER (change > 0) AS rising,
           count(*) FILTER (change < 0) AS falling, median(change) AS trend_per_decade
    FROM changes GROUP BY ALL
)
SELECT c.district, c.measure, pairs, rising, falling, trend_per_decade,
       (rising - falling - sign(rising - falling)) / sqrt(variance) AS z
FROM counts c JOIN variances v ON c.district IS NOT DISTINCT FROM v.district AND c.measure = v.measure
