-- Observation rows, district-months, districts and years of the district-month
-- summary.
WITH monthly AS (
    WITH dated AS (
        SELECT location_id,
               CASE WHEN regexp_full_match(date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(date_str, '%m/%d/%Y') AS DATE) END AS obs_date,
               CAST(CASE WHEN precipitation_hours IS NULL OR isnan(precipitation_hours) THEN 0
                         ELSE precipitation_hours END AS DECIMAL(18,4)) AS p,
               CAST(CASE WHEN temperature_2m_mean IS NULL OR isnan(temperature_2m_mean) THEN 0
                         ELSE temperature_2m_mean END AS DECIMAL(18,4)) AS t
        FROM observations
    ),
    grouped AS (
        SELECT l.city_name AS district,
               CAST(year(d.obs_date) AS INTEGER) AS year,
               CAST(month(d.obs_date) AS INTEGER) AS month,
               CAST(sum(d.p) * 10000 AS HUGEINT) AS p_units,
               CAST(sum(d.t) * 10000 AS HUGEINT) AS t_units,
               count(*) AS n
        FROM dated d
        JOIN locations l ON d.location_id = l.location_id
        WHERE d.obs_date IS NOT NULL
        GROUP BY 1, 2, 3
    )
    SELECT district, year, month,
           CAST(sign(p_units) * ((2 * abs(p_units) + 10000) // 20000) AS BIGINT) AS total_precipitation_hours,
           CAST(sign(t_units) * ((2 * abs(t_units) + n * 10000) // (2 * n * 10000)) AS BIGINT) AS mean_temperature
    FROM grouped
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM observations) AS records,
       CAST(count(*) AS BIGINT) AS district_months,
       CAST(count(DISTINCT district) AS BIGINT) AS districts,
       CAST(count(DISTINCT year) AS BIGINT) AS years
FROM monthly
