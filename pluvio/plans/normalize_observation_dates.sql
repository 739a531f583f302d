-- Day-first rendering of each observation date: trimmed text read as d/M/yyyy,
-- else M/d/yyyy, shown as dd/MM/yyyy; NULL when neither reading is a real date.
WITH t AS (
    SELECT location_id, date_str,
           regexp_replace(date_str, '^\s+|\s+$', '', 'g') AS s
    FROM observations
)
SELECT location_id, date_str,
       CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN strftime(coalesce(try_strptime(s, '%d/%m/%Y'), try_strptime(s, '%m/%d/%Y')), '%d/%m/%Y')
       END AS date_DMY
FROM t
