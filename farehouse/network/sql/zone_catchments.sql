WITH RECURSIVE links AS (
    SELECT locationid, (
        SELECT dolocationid FROM accepted WHERE pulocationid = locationid AND dolocationid <> locationid
        GROUP BY dolocationid ORDER BY count(*) DESC, dolocationid LIMIT 1
    ) AS main_destination
    FROM (SELECT pulocationid AS locationid FROM accepted UNION SELECT dolocationid FROM accepted)
),
neighbours (near, far) AS (SELECT * FROM links UNION SELECT main_destination, locationid FROM links),
connected (locationid, near) AS (
    SELECT locationid, locationid FROM links
    UNION SELECT locationid, far FROM connected JOIN neighbours USING (near) WHERE far IS NOT NULL
)
SELECT locationid, main_destination, min(near) AS catchment_id, count(*) AS catchment_zones
FROM links JOIN connected USING (locationid) GROUP BY ALL
