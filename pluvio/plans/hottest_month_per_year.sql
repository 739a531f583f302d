-- Per year, the month with the highest mean daily maximum temperature over all
-- stations (ties: lowest month), mean shown to 2 decimals.
WITH dated AS (
    SELECT CASE WHEN regexp_full_match(date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_str, '%m/%d/%Y') AS DATE) END AS obs_date,
           CASE WHEN temperature_2m_max IS NULL OR isnan(temperature_2m_max) THEN NULL
                ELSE CAST(temperature_2m_max AS DECIMAL(18,4)) END AS t
    FROM observations
),
monthly AS (
    SELECT year(obs_date) AS year, month(obs_date) AS month, sum(t) AS s, count(t) AS c
    FROM dated WHERE obs_date IS NOT NULL
    GROUP BY 1, 2
    HAVING count(t) > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY CAST(s AS DOUBLE) / c DESC, month) AS rn
    FROM monthly
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(sign(CAST(s * 10000 AS HUGEINT))
            * ((2 * abs(CAST(s * 10000 AS HUGEINT)) * 100 + c * 10000) // (2 * c * 10000)) AS DOUBLE) / 100 AS avg_temp
FROM ranked WHERE rn = 1
