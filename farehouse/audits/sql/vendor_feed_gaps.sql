WITH used AS (SELECT vendorid, pickup_at FROM yellow WHERE vendorid IS NOT NULL AND pickup_month = file_start),
gaps AS (
    SELECT vendorid, lag(pickup_at) OVER (PARTITION BY vendorid ORDER BY pickup_at) AS gap_start, pickup_at AS gap_end
    FROM used QUALIFY gap_end > gap_start + INTERVAL 3 HOUR
)
SELECT
    *, datesub('second', gap_start, gap_end) AS gap_seconds,
    (SELECT count(*) FROM used WHERE used.vendorid <> gaps.vendorid AND pickup_at > gap_start AND pickup_at < gap_end)
        AS other_vendor_trips
FROM gaps
