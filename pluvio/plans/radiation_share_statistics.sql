-- Count, mean, sample deviation, minimum and maximum of the monthly radiation
-- share, from exact decimal moments.
WITH share AS (
    WITH dated AS (
        SELECT CASE WHEN regexp_full_match(date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(date_str, '%m/%d/%Y') AS DATE) END AS obs_date,
               shortwave_radiation_sum AS r
        FROM observations
        WHERE shortwave_radiation_sum IS NOT NULL AND NOT isnan(shortwave_radiation_sum)
    ),
    grouped AS (
        SELECT CAST(year(obs_date) AS INTEGER) AS year,
               CAST(month(obs_date) AS INTEGER) AS month,
               sum(CAST(r AS DECIMAL(18,4))) AS total,
               sum(CASE WHEN r > 15 THEN CAST(r AS DECIMAL(18,4)) ELSE 0 END) AS high
        FROM dated
        GROUP BY 1, 2
    )
    SELECT year, month,
           CAST(total AS DOUBLE) AS total_radiation,
           CAST(high AS DOUBLE) AS high_radiation_sum,
           CASE WHEN total <> 0 THEN
               CAST(sign(high) * sign(total)
                    * ((2 * abs(CAST(high * 10000 AS HUGEINT)) * 100 * 100 + abs(CAST(total * 10000 AS HUGEINT)))
                       // (2 * abs(CAST(total * 10000 AS HUGEINT)))) AS DOUBLE) / 100
           END AS percentage_above
    FROM grouped
),
m AS (
    SELECT count(v) AS n, sum(v) AS s1, sum(CAST(v * v AS DECIMAL(38,8))) AS s2, min(v) AS lo, max(v) AS hi
    FROM (SELECT CAST(percentage_above AS DECIMAL(18,4)) AS v FROM share WHERE percentage_above IS NOT NULL)
)
SELECT 'percentage_above' AS column_name,
       CAST(n AS BIGINT) AS count,
       CASE WHEN n > 0 THEN CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) END AS mean,
       CASE WHEN n > 1 THEN sqrt(greatest(
           CAST(CAST(n AS HUGEINT) * CAST(s2 * 100000000 AS HUGEINT) - CAST(s1 * 10000 AS HUGEINT) * CAST(s1 * 10000 AS HUGEINT) AS DOUBLE)
           / CAST(CAST(n AS HUGEINT) * (n - 1) * 100000000 AS DOUBLE), 0.0)) END AS stddev,
       CAST(lo AS DOUBLE) AS min,
       CAST(hi AS DOUBLE) AS max
FROM m
