-- Tables that the statements of several queries start from.
WITH cab_records AS (
    SELECT 'yellow' AS feed, *, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'late' AS feed, *, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at
    FROM yellow_late_files
    UNION ALL BY NAME
    SELECT 'green' AS feed, *, lpep_pickup_datetime AS pickup_at, lpep_dropoff_datetime AS dropoff_at
    FROM green_trips
),
described_cabs AS (
    SELECT
        r.*,
        pickup_at::DATE AS pickup_date,
        hour(pickup_at) AS pickup_hour,
        dayname(pickup_at) AS pickup_day_name,
        date_trunc('month', pickup_at)::DATE AS pickup_month,
        make_date(file_year, file_month, 1) AS file_start,
        epoch(date_trunc('minute', dropoff_at) - date_trunc('minute', pickup_at))::BIGINT // 60 AS duration_minutes,
        (epoch_us(dropoff_at) - epoch_us(pickup_at)) / 1e6 AS seconds,
        try_cast(total_amount AS DECIMAL(18, 6)) AS total,
        try_cast(tip_amount AS DECIMAL(18, 6)) AS tip,
        try_cast(trip_distance AS DECIMAL(18, 6)) AS miles,
        if(total_amount <> 0, tip_amount / total_amount, NULL) AS tip_share,
        round_even(passenger_count, 0)::INT AS party,
        round_even(ratecodeid, 0)::INT AS rate_code_id,
        (list_has_any([pulocationid, dolocationid], [132, 138]) OR rate_code_id = 2) IS TRUE AS at_airport,
        ifnull(origin.borough, 'Unknown') AS pickup_borough,
        ifnull(origin.zone, 'Unknown') AS pickup_zone,
        ifnull(destination.borough, 'Unknown') AS dropoff_borough,
        ifnull(destination.zone, 'Unknown') AS dropoff_zone,
        CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' ELSE 'Other' END AS payment_method,
        [label FOR label IN [
            if(pickup_at IS NULL, 'missing_pickup_at', NULL),
            if(dropoff_at IS NULL, 'missing_dropoff_at', NULL),
            if(seconds <= 0, 'invalid_time_order', NULL),
            if(duration_minutes > 360, 'duration_over_360_minutes', NULL),
            if(trip_distance >= 0.1 AND trip_distance <= 100, NULL, 'invalid_distance'),
            if(fare_amount >= 0, NULL, 'invalid_fare'),
            if(total_amount >= 0 AND total_amount <= 1000, NULL, 'invalid_total'),
            if(pulocationid IS NULL, 'missing_pickup_location', NULL),
            if(dolocationid IS NULL, 'missing_dropoff_location', NULL)
        ] IF label IS NOT NULL] AS labels
    FROM cab_records r
    LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
    LEFT JOIN taxi_zones destination ON destination.locationid = dolocationid
),
-- Every cab record with its verdict. "source" has the columns of a yellow file, and "conformed" the curated ones.
cabs AS (
    SELECT
        *,
        len(labels) = 0 AS ok,
        ifnull(array_to_string(labels, '; '), '') AS rejection_reason,
        struct_pack(
            vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count := party::BIGINT, trip_distance,
            ratecodeid := rate_code_id::BIGINT, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
            congestion_surcharge, airport_fee, file_year, file_month
        ) AS source,
        struct_pack(
            pickup_at, dropoff_at, passenger_count := party, trip_distance, pickup_location_id := pulocationid::INT,
            dropoff_location_id := dolocationid::INT, payment_type := payment_type::INT, fare_amount, tip_amount,
            tolls_amount, total_amount, rate_code_id
        ) AS conformed
    FROM described_cabs
),
yellow AS (SELECT * FROM cabs WHERE feed = 'yellow'),
accepted AS (SELECT * FROM yellow WHERE ok),
-- The yellow records once the late files have replaced or added their months.
reloaded AS (
    SELECT * FROM cabs
    WHERE feed = 'late' OR (feed = 'yellow' AND file_start NOT IN (SELECT file_start FROM cabs WHERE feed = 'late'))
),
keyed AS (
    SELECT *, row_number() OVER (ORDER BY pickup_at, pulocationid, dolocationid, conformed) AS trip_sk FROM accepted
),
enriched AS (
    SELECT
        trip_sk, pickup_at, dropoff_at, pickup_date, pickup_hour, pickup_day_name,
        conformed.* EXCLUDE (pickup_at, dropoff_at), duration_minutes, at_airport::INT AS is_airport_trip,
        pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, payment_method,
        round(tip_share * 1e4) / 1e4 AS tip_rate
    FROM keyed
),
clean AS (
    SELECT * EXCLUDE (pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, payment_method, tip_rate)
    FROM enriched
),
stages AS (SELECT 'before' AS stage, * FROM yellow UNION ALL SELECT 'after', * FROM reloaded),
hourly_by_stage AS (
    SELECT
        stage, pickup_date, pickup_hour, pickup_day_name, count(*) AS trips, sum(party)::BIGINT AS passengers,
        round(sum(duration_minutes) * 100 / trips) / 100 AS avg_duration_minutes,
        round(sum(miles) * 100 / trips) / 100 AS avg_trip_distance,
        round(sum(total), 2)::DOUBLE AS gross_revenue
    FROM stages WHERE ok GROUP BY stage, pickup_date, pickup_hour, pickup_day_name
),
hourly_mart AS (SELECT * EXCLUDE (stage) FROM hourly_by_stage WHERE stage = 'before'),
zones_by_stage AS (
    SELECT
        stage, pickup_borough, pickup_zone, count(*) AS trips,
        round(sum(total), 2)::DOUBLE AS gross_revenue, round(sum(tip), 2)::DOUBLE AS tips,
        round(sum(miles) * 100 / trips) / 100 AS avg_trip_distance, round(sum(total) * 100 / trips) / 100 AS avg_ticket
    FROM stages WHERE ok GROUP BY stage, pickup_borough, pickup_zone
),
zone_mart AS (SELECT * EXCLUDE (stage) FROM zones_by_stage WHERE stage = 'before'),
airport_by_stage AS (
    SELECT
        stage, pickup_date, count(*) AS airport_trips, round(sum(total), 2)::DOUBLE AS airport_revenue,
        round(avg(try_cast(tip_share * 1e4 AS DECIMAL(28, 8)))) / 1e4 AS avg_tip_rate,
        round(sum(duration_minutes) * 100 / airport_trips) / 100 AS avg_duration_minutes
    FROM stages WHERE ok AND at_airport GROUP BY stage, pickup_date
),
airport_mart AS (SELECT * EXCLUDE (stage) FROM airport_by_stage WHERE stage = 'before'),
mart_sizes (place, table_name, row_count) AS (
    VALUES
        (1, 'gold.mart_hourly_demand', (SELECT count(*) FROM hourly_mart)),
        (2, 'gold.mart_zone_revenue', (SELECT count(*) FROM zone_mart)),
        (3, 'gold.mart_airport_trips', (SELECT count(*) FROM airport_mart))
),
summary_by_stage AS (
    SELECT
        stage, count(ok) AS raw_rows, count(*) FILTER (ok) AS clean_rows, count(*) FILTER (NOT ok) AS rejected_rows,
        count(DISTINCT pulocationid) FILTER (ok) AS pickup_zones, count(*) FILTER (ok AND at_airport) AS airport_trips,
        round(sum(total) FILTER (ok), 2)::DOUBLE AS gross_revenue,
        if(raw_rows > 0, round(clean_rows * 1e4 / raw_rows) / 100, NULL) AS acceptance_rate_pct
    FROM (VALUES ('before'), ('after')) AS every_stage (stage) LEFT JOIN stages USING (stage) GROUP BY stage
),
summary AS (SELECT * EXCLUDE (stage) FROM summary_by_stage WHERE stage = 'before'),
gate_failures (place, check_name, failed_rows) AS (
    VALUES
        (1, 'silver_has_rows', (NOT EXISTS (FROM accepted))::BIGINT),
        (2, 'no_negative_amounts', (SELECT count(*) FILTER (fare_amount < 0 OR total < 0) FROM accepted)),
        (3, 'valid_trip_duration', (SELECT count(*) FILTER (duration_minutes NOT IN range(1, 361)) FROM accepted)),
        (4, 'valid_distance', (SELECT count(*) FILTER (NOT (miles > 0 AND miles <= 100)) FROM accepted)),
        (5, 'location_keys_present', (SELECT count(*) - count(pulocationid + dolocationid) FROM accepted)),
        (6, 'trip_key_unique',
            (SELECT count(*) FROM (SELECT trip_sk FROM clean EXCEPT ALL SELECT DISTINCT trip_sk FROM clean))),
        (7, 'raw_rows_reconciled', (SELECT abs(raw_rows - clean_rows - rejected_rows) FROM summary)),
        (8, 'pickup_zones_resolved', (SELECT count(*) FILTER (pickup_zone = 'Unknown') FROM zone_mart)),
        (9, 'gold_marts_have_rows', (SELECT (min(row_count) = 0)::BIGINT FROM mart_sizes))
),
gates AS (SELECT check_name, if(failed_rows = 0, 'PASS', 'FAIL') AS status, failed_rows FROM gate_failures),
all_services AS (
    SELECT
        feed AS service, file_year, file_month, pickup_at, dropoff_at, pulocationid, dolocationid,
        trip_distance, fare_amount, tip_amount, total_amount
    FROM cabs WHERE feed <> 'late'
    UNION ALL
    SELECT
        'fhvhv', file_year, file_month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
        trip_miles, base_passenger_fare, tips,
        round(base_passenger_fare + list_sum([0, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips]), 2)
    FROM fhvhv_trips
),
calendar AS (
    SELECT unnest(generate_series(file_start, last_day(file_start), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM (SELECT DISTINCT file_start FROM yellow)
),
-- The lookup release, cut into fields; a line is well formed when its fields make up all of it.
release_fields AS (
    SELECT
        line_no,
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1) AS written,
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN written] AS fields,
        len(written) = 4 AND array_to_string(written, ',') = line_text
            AND regexp_full_match(ifnull(fields[1], ''), '[0-9]{1,18}') AS is_valid
    FROM zone_lookup_lines
    WHERE line_text <> '' AND line_no > (SELECT min(line_no) FROM zone_lookup_lines)
),
zone_release AS (
    SELECT line_no, is_valid, kept[1]::BIGINT AS locationid, kept[2] AS borough, kept[3] AS zone, kept[4] AS service_zone
    FROM (SELECT *, if(is_valid, fields, NULL) AS kept FROM release_fields)
),
release_winners AS (
    SELECT DISTINCT ON (locationid) locationid, borough, zone, service_zone
    FROM zone_release WHERE is_valid ORDER BY locationid, line_no DESC
),
merged_zones AS (
    SELECT *, 'kept' AS action FROM taxi_zones ANTI JOIN release_winners USING (locationid)
    UNION ALL SELECT *, 'inserted' FROM release_winners ANTI JOIN taxi_zones USING (locationid)
    UNION ALL SELECT *, 'unchanged' FROM (FROM release_winners INTERSECT FROM taxi_zones)
    UNION ALL SELECT *, 'updated' FROM (FROM release_winners EXCEPT FROM taxi_zones) SEMI JOIN taxi_zones USING (locationid)
)
