WITH RECURSIVE queued AS (
    SELECT
        *, time_bucket(INTERVAL 15 MINUTE, pickup_at) AS pickup_slot,
        time_bucket(INTERVAL 15 MINUTE, dropoff_at) + INTERVAL 15 MINUTE AS next_slot,
        row_number() OVER (PARTITION BY pulocationid, pickup_slot ORDER BY pickup_at, dropoff_at, dolocationid) AS hailed,
        row_number() OVER (PARTITION BY dolocationid, next_slot ORDER BY dropoff_at, pickup_at, pulocationid) AS arrived,
        (pulocationid, pickup_slot, hailed)::VARCHAR AS link_in, (dolocationid, next_slot, arrived)::VARCHAR AS link_out
    FROM (SELECT DISTINCT pickup_at, dropoff_at, pulocationid, dolocationid FROM accepted)
),
walks (chain, started_at, dropoff_at, link_in) AS (
    SELECT link_in, pickup_at, dropoff_at, link_out FROM queued WHERE link_in NOT IN (SELECT link_out FROM queued)
    UNION ALL SELECT chain, started_at, queued.dropoff_at, link_out FROM walks JOIN queued USING (link_in)
)
SELECT started_at::DATE AS start_date, chain_length, count(*) AS chains, avg(epoch(ended_at - started_at)) AS avg_span_seconds
FROM (SELECT chain, started_at, count(*) AS chain_length, max(dropoff_at) AS ended_at FROM walks GROUP BY ALL)
GROUP BY ALL
