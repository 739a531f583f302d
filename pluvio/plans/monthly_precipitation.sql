-- Unrounded precipitation hours per year-month over all stations (no station join).
WITH dated AS (
    SELECT CASE WHEN regexp_full_match(date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_str, '%m/%d/%Y') AS DATE) END AS obs_date,
           CAST(CASE WHEN precipitation_hours IS NULL OR isnan(precipitation_hours) THEN 0
                     ELSE precipitation_hours END AS DECIMAL(18,4)) AS p
    FROM observations
)
SELECT CAST(year(obs_date) AS INTEGER) AS year,
       CAST(month(obs_date) AS INTEGER) AS month,
       CAST(sum(p) AS DOUBLE) AS total_precipitation_hours
FROM dated
WHERE obs_date IS NOT NULL
GROUP BY 1, 2
