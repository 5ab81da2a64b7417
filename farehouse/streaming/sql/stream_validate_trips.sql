SELECT
    file_year, file_month, if(ok, 'clean', 'rejected') AS outcome,
    count(*) AS row_count, round(sum(total), 2)::DOUBLE AS summed_total
FROM yellow GROUP BY ALL
