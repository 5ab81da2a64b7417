WITH totals AS (SELECT pickup_month, pulocationid, round(sum(total), 2) AS revenue FROM accepted GROUP BY ALL),
ranked AS (
    SELECT
        pickup_month, own.pulocationid, own.revenue::DOUBLE AS gross_revenue,
        (1 + count(*) FILTER (other.revenue > own.revenue))::INT AS revenue_rank,
        sum(other.revenue) FILTER (other.revenue >= own.revenue) / nullif(sum(other.revenue), 0) AS cumulative_share
    FROM totals own JOIN totals other USING (pickup_month) GROUP BY ALL
)
SELECT now.*, earlier.revenue_rank AS previous_rank, now.gross_revenue / nullif(earlier.gross_revenue, 0) AS growth_ratio
FROM ranked now LEFT JOIN ranked earlier
    ON earlier.pulocationid = now.pulocationid AND earlier.pickup_month + INTERVAL 1 MONTH = now.pickup_month
