-- Weekly maximum temperature (ISO week with the calendar year) within each
-- year's hottest month; weeks whose values are all missing show NULL.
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
hottest AS (
    SELECT year, month FROM (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY CAST(s AS DOUBLE) / c DESC, month) AS rn
        FROM monthly) WHERE rn = 1
)
SELECT CAST(year(d.obs_date) AS INTEGER) AS year,
       CAST(month(d.obs_date) AS INTEGER) AS month,
       CAST(weekofyear(d.obs_date) AS INTEGER) AS week,
       CAST(round(max(d.t), 2) AS DOUBLE) AS max_temperature
FROM dated d
JOIN hottest h ON year(d.obs_date) = h.year AND month(d.obs_date) = h.month
GROUP BY 1, 2, 3
