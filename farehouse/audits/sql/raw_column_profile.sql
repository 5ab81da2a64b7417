WITH cells AS (
    SELECT column_name, if(cell = '-0.0', '0.0', cell) AS value
    FROM (SELECT COLUMNS(* EXCLUDE (file_year, file_month))::VARCHAR FROM yellow_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name, sum(copies)::BIGINT AS row_count, sum(if(value IS NULL, copies, 0))::BIGINT AS null_rows,
    count(value) AS distinct_values, count(value) FILTER (copies > 1) AS repeated_values,
    row_count - distinct_values AS surplus_rows
FROM (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) GROUP BY column_name
