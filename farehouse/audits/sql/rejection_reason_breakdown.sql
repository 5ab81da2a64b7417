WITH sized AS (SELECT *, count(*) OVER (PARTITION BY file_start, vendorid) AS raw_rows FROM yellow)
SELECT
    file_year, file_month, vendorid, label, count(*) AS rejected_rows,
    count(*) FILTER (len(labels) = 1) AS sole_reason_rows, count(*) / max(raw_rows) AS share_of_raw
FROM (SELECT *, unnest(labels) AS label FROM sized) GROUP BY ALL
