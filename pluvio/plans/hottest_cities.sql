-- Districts dense-ranked by mean daily maximum temperature (NULL and NaN
-- skipped, NULL means last); first 10 rows by rank then city (NULL first).
WITH grouped AS (
    SELECT l.city_name AS city,
           sum(CASE WHEN o.temperature_2m_max IS NULL OR isnan(o.temperature_2m_max) THEN NULL
                    ELSE CAST(o.temperature_2m_max AS DECIMAL(18,4)) END) AS s,
           count(CASE WHEN o.temperature_2m_max IS NULL OR isnan(o.temperature_2m_max) THEN NULL
                      ELSE 1 END) AS c
    FROM observations o
    JOIN locations l ON o.location_id = l.location_id
    GROUP BY 1
),
means AS (
    SELECT city,
           CASE WHEN c > 0 THEN CAST(s AS DOUBLE) / c END AS mean,
           CASE WHEN c > 0 THEN
               CAST(sign(CAST(s * 10000 AS HUGEINT))
                    * ((2 * abs(CAST(s * 10000 AS HUGEINT)) * 100 + c * 10000) // (2 * c * 10000)) AS DOUBLE) / 100
           END AS avg_max_temp
    FROM grouped
)
SELECT CAST(dense_rank() OVER (ORDER BY mean DESC NULLS LAST) AS INTEGER) AS rank,
       city, avg_max_temp
FROM means
ORDER BY rank, city NULLS FIRST
LIMIT 10
