WITH entries AS (
    SELECT
        ok, pickup_date, total, [vendorid, pulocationid, dolocationid]::VARCHAR AS ids, pickup_at, dropoff_at,
        row_number() OVER (PARTITION BY ids, pickup_at, dropoff_at, total) AS copy_no
    FROM yellow WHERE ok OR (total_amount < 0 AND pickup_at IS NOT NULL)
),
paired AS (
    SELECT own.*, reversal.copy_no IS NOT NULL AS is_cancelled
    FROM entries own LEFT JOIN entries reversal
        ON reversal.total < 0 AND reversal.total = -own.total AND reversal.copy_no = own.copy_no
        AND reversal.ids = own.ids AND reversal.pickup_at = own.pickup_at AND reversal.dropoff_at = own.dropoff_at
)
SELECT
    pickup_date, count(*) FILTER (ok) AS charges, count(*) FILTER (NOT ok) AS reversals,
    count(*) FILTER (is_cancelled) AS cancelled, round(sum(if(ok, total, 0)), 2)::DOUBLE AS gross_revenue,
    round(sum(if(is_cancelled, total, 0)), 2)::DOUBLE AS cancelled_revenue,
    round(sum(if(ok AND NOT is_cancelled, total, 0)), 2)::DOUBLE AS net_revenue
FROM paired GROUP BY pickup_date
