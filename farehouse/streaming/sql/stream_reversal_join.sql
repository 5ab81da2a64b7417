SELECT DISTINCT
    vendorid, pickup_at, dropoff_at, pulocationid, dolocationid,
    charge.total_amount AS charged, -refund.total_amount AS refunded, charged = refunded AS is_full
FROM yellow charge JOIN yellow refund USING (vendorid, pickup_at, dropoff_at, pulocationid, dolocationid)
WHERE charge.total_amount > 0 AND refund.total_amount < 0
