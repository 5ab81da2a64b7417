WITH RECURSIVE requests AS (
    SELECT
        request_id, trip_type, file_year, file_month, forced IS TRUE AS is_forced,
        row_number() OVER (PARTITION BY trip_type, file_year, file_month ORDER BY request_id) AS turn,
        (SELECT count(*) FROM all_services s
         WHERE (s.service, s.file_year, s.file_month) = (trip_type, r.file_year, r.file_month)) AS first_edition,
        (SELECT count(*) FROM yellow_late_files l
         WHERE (l.file_year, l.file_month) = (r.file_year, r.file_month)) AS reissue
    FROM landing_requests r
    WHERE trip_type IN ('yellow', 'green', 'fhvhv') AND file_year IS NOT NULL AND file_month BETWEEN 1 AND 12
),
fetches AS (
    SELECT *, if(is_forced AND trip_type = 'yellow' AND reissue > 0, reissue, first_edition) AS fetched FROM requests
),
landings AS (
    SELECT DISTINCT trip_type, file_year, file_month, 0::BIGINT AS turn, NULL::BIGINT AS request_id, '' AS status,
        0::BIGINT AS held
    FROM fetches
    UNION ALL
    SELECT
        trip_type, file_year, file_month, f.turn, f.request_id,
        CASE WHEN held > 0 AND NOT is_forced THEN 'skipped' WHEN fetched = 0 THEN 'empty'
            WHEN held > 0 THEN 'replaced' ELSE 'landed' END AS outcome,
        if(outcome IN ('replaced', 'landed'), fetched, held)
    FROM landings l JOIN fetches f USING (trip_type, file_year, file_month) WHERE f.turn = l.turn + 1
)
SELECT request_id, ifnull(status, 'invalid') AS status, held AS rows_after
FROM landing_requests LEFT JOIN landings USING (request_id)
