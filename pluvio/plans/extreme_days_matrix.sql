-- Dense district x year grid of extreme-day counts over the districts and years
-- that have any; 0 where a pair has none.
WITH counts AS (
    SELECT l.city_name,
           CAST(year(CASE WHEN regexp_full_match(o.date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                          THEN CAST(try_strptime(o.date_str, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS event_year,
           CAST(count(*) AS BIGINT) AS extreme_event_days
    FROM observations o
    JOIN locations l ON o.location_id = l.location_id
    WHERE o.precipitation_sum > 10 AND NOT isnan(o.precipitation_sum)
      AND o.wind_gusts_10m_max > 40 AND NOT isnan(o.wind_gusts_10m_max)
    GROUP BY 1, 2
),
known AS (SELECT * FROM counts WHERE city_name IS NOT NULL AND event_year IS NOT NULL),
cities AS (SELECT DISTINCT city_name FROM known),
years AS (SELECT DISTINCT event_year FROM known)
SELECT c.city_name, y.event_year, CAST(coalesce(k.extreme_event_days, 0) AS BIGINT) AS extreme_event_days
FROM cities c CROSS JOIN years y
LEFT JOIN known k ON k.city_name = c.city_name AND k.event_year = y.event_year
