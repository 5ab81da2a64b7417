WITH counts AS (
    SELECT
        file_year, file_month, count(*) FILTER (stage = 'after') AS raw_rows,
        count(*) FILTER (stage = 'before' AND ok) AS clean_rows,
        count(*) FILTER (stage = 'before' AND NOT ok) AS rejected_rows
    FROM stages GROUP BY ALL
)
SELECT
    *, abs(raw_rows - clean_rows - rejected_rows) AS failed_rows, if(failed_rows = 0, 'PASS', 'FAIL') AS status,
    abs(sum(raw_rows - clean_rows - rejected_rows) OVER ())::BIGINT AS total_failed_rows
FROM counts
