-- Station id text to district name from the raw station file; the highest
-- line_no wins, ids whose winning name is empty are absent.
WITH stations AS (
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
known AS (SELECT * FROM stations WHERE city_name <> '')
SELECT location_id, city_name FROM known
