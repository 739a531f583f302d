-- Count, mean, sample deviation, minimum and maximum of the three features and
-- the label over May modelling rows, from exact decimal moments.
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
),
m AS (
    SELECT 'precipitation_hours' AS column_name, count(v) AS n, sum(v) AS s1,
           sum(CAST(v * v AS DECIMAL(38,8))) AS s2, min(v) AS lo, max(v) AS hi
    FROM (SELECT CAST(precipitation_hours AS DECIMAL(18,4)) AS v FROM rows)
    UNION ALL
    SELECT 'sunshine_duration' AS column_name, count(v) AS n, sum(v) AS s1,
           sum(CAST(v * v AS DECIMAL(38,8))) AS s2, min(v) AS lo, max(v) AS hi
    FROM (SELECT CAST(sunshine_duration AS DECIMAL(18,4)) AS v FROM rows)
    UNION ALL
    SELECT 'wind_speed' AS column_name, count(v) AS n, sum(v) AS s1,
           sum(CAST(v * v AS DECIMAL(38,8))) AS s2, min(v) AS lo, max(v) AS hi
    FROM (SELECT CAST(wind_speed AS DECIMAL(18,4)) AS v FROM rows)
    UNION ALL
    SELECT 'evapotranspiration' AS column_name, count(v) AS n, sum(v) AS s1,
           sum(CAST(v * v AS DECIMAL(38,8))) AS s2, min(v) AS lo, max(v) AS hi
    FROM (SELECT CAST(evapotranspiration AS DECIMAL(18,4)) AS v FROM rows)
),
stats AS (
    SELECT column_name,
           CAST(n AS BIGINT) AS count,
           CASE WHEN n > 0 THEN CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) END AS mean,
           CASE WHEN n > 1 THEN sqrt(greatest(
               CAST(CAST(n AS HUGEINT) * CAST(s2 * 100000000 AS HUGEINT) - CAST(s1 * 10000 AS HUGEINT) * CAST(s1 * 10000 AS HUGEINT) AS DOUBLE)
               / CAST(CAST(n AS HUGEINT) * (n - 1) * 100000000 AS DOUBLE), 0.0)) END AS stddev,
           CAST(lo AS DOUBLE) AS min,
           CAST(hi AS DOUBLE) AS max
    FROM m
)
SELECT * FROM stats
