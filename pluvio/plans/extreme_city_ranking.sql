-- Extreme rows per district, dense-ranked by count, highest first.
WITH counts AS (
    SELECT l.city_name, CAST(count(*) AS BIGINT) AS extreme_event_days
    FROM observations o
    JOIN locations l ON o.location_id = l.location_id
    WHERE o.precipitation_sum > 10 AND NOT isnan(o.precipitation_sum)
      AND o.wind_gusts_10m_max > 40 AND NOT isnan(o.wind_gusts_10m_max)
    GROUP BY 1
)
SELECT CAST(dense_rank() OVER (ORDER BY extreme_event_days DESC) AS INTEGER) AS rank,
       city_name, extreme_event_days
FROM counts
