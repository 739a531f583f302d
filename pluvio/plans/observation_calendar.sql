-- Every observation row with its strictly parsed day, calendar year, month and
-- ISO week number (not paired with the ISO year).
WITH dated AS (
    SELECT location_id, date_str, ingested_at,
           CASE WHEN regexp_full_match(date_str, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_str, '%m/%d/%Y') AS DATE) END AS obs_date
    FROM observations
)
SELECT location_id, date_str, timezone('UTC', ingested_at) AS ingested_at, obs_date,
       CAST(year(obs_date) AS INTEGER) AS year,
       CAST(month(obs_date) AS INTEGER) AS month,
       CAST(weekofyear(obs_date) AS INTEGER) AS week
FROM dated
