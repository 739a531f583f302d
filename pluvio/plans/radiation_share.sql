-- Share of shortwave energy on days above 15 MJ/m2 per year-month, pooled over
-- all stations, 2 decimals from exact sums.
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
