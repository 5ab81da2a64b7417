WITH loads AS (
    SELECT if(feed = 'yellow', 1, 2) AS load_no, pickup_at, dropoff_at, pulocationid, dolocationid, duration_minutes
    FROM cabs
    WHERE ok AND (feed = 'yellow' OR (feed = 'late' AND file_start NOT IN (SELECT file_start FROM yellow)))
)
SELECT row_number() OVER (ORDER BY load_no, pickup_at, pulocationid, dolocationid, dropoff_at) AS trip_sk, * FROM loads
