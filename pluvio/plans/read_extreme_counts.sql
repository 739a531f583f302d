-- City-year extreme-day counts from the tab-separated export: header skipped,
-- lines with fewer than 3 fields skipped, the highest line_no winning.
WITH body AS (
    SELECT line_no, str_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(9)) AS f
    FROM extreme_lines
    WHERE line_no > (SELECT min(line_no) FROM extreme_lines)
),
rows AS (
    SELECT line_no, f[1] AS city_name,
           TRY_CAST(trim(f[2]) AS INTEGER) AS event_year,
           TRY_CAST(trim(f[3]) AS BIGINT) AS extreme_event_days
    FROM body
    WHERE len(f) >= 3
)
SELECT city_name, event_year, arg_max(extreme_event_days, line_no) AS extreme_event_days
FROM rows
WHERE event_year IS NOT NULL AND extreme_event_days IS NOT NULL
GROUP BY 1, 2
