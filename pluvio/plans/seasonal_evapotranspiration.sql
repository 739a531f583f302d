-- Mean evapotranspiration per district, agricultural season and calendar year,
-- 4 decimals, rounded half away from zero from exact sums.
WITH dated AS (
    SELECT location_id,
           CASE WHEN regexp_full_match(date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_str, '%m/%d/%Y') AS DATE) END AS obs_date,
           CASE WHEN et0_fao_evapotranspiration IS NULL OR isnan(et0_fao_evapotranspiration) THEN NULL
                ELSE CAST(et0_fao_evapotranspiration AS DECIMAL(18,4)) END AS et
    FROM observations
),
grouped AS (
    SELECT l.city_name AS district,
           CASE WHEN month(d.obs_date) BETWEEN 4 AND 8 THEN 'Season (Apr-Aug)'
                ELSE 'Season (Sep-Mar)' END AS agricultural_season,
           CAST(year(d.obs_date) AS INTEGER) AS year,
           CAST(sum(d.et) * 10000 AS HUGEINT) AS units,
           count(d.et) AS n
    FROM dated d
    JOIN locations l ON d.location_id = l.location_id
    GROUP BY 1, 2, 3
)
SELECT district, agricultural_season, year,
       CASE WHEN n > 0 THEN
           CAST(sign(units) * ((2 * abs(units) * 10000 + n * 10000) // (2 * n * 10000)) AS DOUBLE) / 10000
       END AS avg_evapotranspiration
FROM grouped
