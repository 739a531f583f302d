-- Monthly district sentences read back into typed rows; the district is all
-- text before the sentence, trimmed.
WITH matched AS (
    SELECT regexp_extract(line, '(.*\S) had a total precipitation of ([0-9]+) hours with a mean temperature of (-?[0-9]+) for ([0-9]+)[A-Za-z]+ month \(Year: ([0-9]+)\)',
                          ['district', 'total', 'mean', 'month', 'year']) AS m
    FROM report_lines
    WHERE regexp_matches(line, '(.*\S) had a total precipitation of ([0-9]+) hours with a mean temperature of (-?[0-9]+) for ([0-9]+)[A-Za-z]+ month \(Year: ([0-9]+)\)')
)
SELECT regexp_replace(m.district, '^\s+|\s+$', '', 'g') AS district,
       CAST(m.total AS DOUBLE) AS total_precipitation_hours,
       CAST(m.mean AS DOUBLE) AS mean_temperature,
       CAST(m.month AS INTEGER) AS month,
       CAST(m.year AS INTEGER) AS year
FROM matched
