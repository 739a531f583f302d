-- District-month totals and means from the raw export joined to the raw
-- station file, rounded half away from zero, with the report sentence.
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
),
stations AS (
    SELECT trim(f[1]) AS location_id, arg_max(trim(f[8]), line_no) AS city_name
    FROM (
        SELECT line_no, s, CASE WHEN s = '' THEN [] ELSE str_split(s, ',') END AS f
        FROM (SELECT line_no, regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', '') AS s
              FROM location_lines)
    )
    WHERE NOT (s LIKE '%location_id%' OR s LIKE '%date%' OR s LIKE '%temperature%' OR s LIKE '%precipitation%')
      AND len(f) >= 8
    GROUP BY 1
),
known AS (SELECT * FROM stations WHERE city_name <> ''),
grouped AS (
    SELECT k.city_name AS district,
           CAST(year(r.obs_date) AS INTEGER) AS year,
           CAST(month(r.obs_date) AS INTEGER) AS month,
           CAST(sum(CAST(CASE WHEN isnan(r.precipitation_hours) THEN 0 ELSE r.precipitation_hours END AS DECIMAL(18,4))) * 10000 AS HUGEINT) AS p_units,
           CAST(sum(CAST(CASE WHEN isnan(r.temperature_2m_mean) THEN 0 ELSE r.temperature_2m_mean END AS DECIMAL(18,4))) * 10000 AS HUGEINT) AS t_units,
           count(*) AS n
    FROM rolled r
    JOIN known k ON r.location_id = k.location_id
    WHERE r.shape_status IS NULL AND r.obs_date IS NOT NULL
    GROUP BY 1, 2, 3
),
rounded AS (
    SELECT district, year, month,
           CAST(sign(p_units) * ((2 * abs(p_units) + 10000) // 20000) AS BIGINT) AS total_precipitation_hours,
           CAST(sign(t_units) * ((2 * abs(t_units) + n * 10000) // (2 * n * 10000)) AS BIGINT) AS mean_temperature
    FROM grouped
)
SELECT district, year, month, total_precipitation_hours, mean_temperature,
       district || ' had a total precipitation of ' || CAST(total_precipitation_hours AS VARCHAR)
       || ' hours with a mean temperature of ' || CAST(mean_temperature AS VARCHAR)
       || ' for ' || CAST(month AS VARCHAR) || CASE WHEN month % 100 BETWEEN 11 AND 13 THEN 'th'
                                             WHEN month % 10 = 1 THEN 'st'
                                             WHEN month % 10 = 2 THEN 'nd'
                                             WHEN month % 10 = 3 THEN 'rd' ELSE 'th' END
       || ' month (Year: ' || CAST(year AS VARCHAR) || ')' AS line
FROM rounded
