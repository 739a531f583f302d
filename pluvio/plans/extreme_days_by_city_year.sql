-- Extreme rows (precipitation above 10 mm and gusts above 40 km/h, both strict)
-- per district and calendar year; an unreadable day gives a NULL year.
SELECT l.city_name,
       CAST(year(CASE WHEN regexp_full_match(o.date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      THEN CAST(try_strptime(o.date_str, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS event_year,
       CAST(count(*) AS BIGINT) AS extreme_event_days
FROM observations o
JOIN locations l ON o.location_id = l.location_id
WHERE o.precipitation_sum > 10 AND NOT isnan(o.precipitation_sum)
  AND o.wind_gusts_10m_max > 40 AND NOT isnan(o.wind_gusts_10m_max)
GROUP BY 1, 2
