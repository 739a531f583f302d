-- Raw observation lines kept by the line-oriented monthly job, parsed: id
-- text, rolled-over day, fields 5 and 13 with non-numbers as 0.
WITH trimmed AS (
    SELECT line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
    FROM observation_lines
),
split AS (
    SELECT line_no, s,
           regexp_replace(s, ',+$', '') AS body
    FROM trimmed
),
fields AS (
    SELECT line_no, s,
           CASE WHEN body = '' THEN [] ELSE str_split(body, ',') END AS f
    FROM split
),
classified AS (
    SELECT line_no,
           CASE WHEN s LIKE '%location_id%' OR s LIKE '%date%' OR s LIKE '%temperature%'
                     OR s LIKE '%precipitation%' THEN 'header'
                WHEN len(f) < 14 THEN 'short'
                WHEN NOT coalesce(regexp_matches(f[2], '^[0-9]+/[0-9]+/[0-9]+'), false) THEN 'bad_date'
           END AS shape_status,
           trim(f[1]) AS location_id,
           TRY_CAST(regexp_extract(f[2], '^([0-9]+)/([0-9]+)/([0-9]+)', 1) AS INTEGER) AS m,
           TRY_CAST(regexp_extract(f[2], '^([0-9]+)/([0-9]+)/([0-9]+)', 2) AS INTEGER) AS d,
           TRY_CAST(regexp_extract(f[2], '^([0-9]+)/([0-9]+)/([0-9]+)', 3) AS INTEGER) AS y,
           coalesce(nullif(TRY_CAST(trim(f[6]) AS DOUBLE), 'NaN'::DOUBLE), 0.0) AS temperature_2m_mean,
           coalesce(nullif(TRY_CAST(trim(f[14]) AS DOUBLE), 'NaN'::DOUBLE), 0.0) AS precipitation_hours,
           CAST(nullif(TRY_CAST(trim(f[6]) AS DOUBLE), 'NaN'::DOUBLE) IS NULL AS INTEGER)
             + CAST(nullif(TRY_CAST(trim(f[14]) AS DOUBLE), 'NaN'::DOUBLE) IS NULL AS INTEGER) AS zero_filled
    FROM fields
),
rolled AS (
    SELECT *,
           CASE WHEN shape_status IS NULL
                     AND floor((CAST(y AS BIGINT) * 12 + m - 1) / 12) BETWEEN 1 AND 9999
                     AND d BETWEEN -100000 AND 3000000
                THEN make_date(CAST(floor((CAST(y AS BIGINT) * 12 + m - 1) / 12) AS BIGINT),
                               CAST((CAST(y AS BIGINT) * 12 + m - 1) - floor((CAST(y AS BIGINT) * 12 + m - 1) / 12) * 12 + 1 AS BIGINT),
                               1) + (d - 1)
           END AS obs_date
    FROM classified
)
SELECT location_id, obs_date, temperature_2m_mean, precipitation_hours
FROM rolled
WHERE shape_status IS NULL
