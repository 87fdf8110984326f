WITH visits AS (
    SELECT txn_id, nameOrig, step, device_id, latitude, longitude
    FROM payments JOIN sessions USING (txn_id)
    WHERE nameOrig IS NOT NULL AND step IS NOT NULL
), uses AS (
    SELECT *, (row_number() OVER (PARTITION BY nameOrig, device_id ORDER BY step, txn_id) = 1)::INT AS new_device
    FROM visits
    WHERE device_id IS NOT NULL
), devices AS (
    SELECT txn_id, new_device, (sum(new_device) OVER (PARTITION BY device_id ORDER BY step, txn_id))::BIGINT AS device_senders
    FROM uses
), journeys AS (
    SELECT txn_id, step::BIGINT - lag(step) OVER sender AS gap_hours,
        sin(radians(latitude - lag(latitude) OVER sender) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(lag(latitude) OVER sender))
        * sin(radians(longitude - lag(longitude) OVER sender) / 2) ** 2 AS haversine
    FROM visits
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW sender AS (PARTITION BY nameOrig ORDER BY step, txn_id)
)
SELECT matrix.*, new_device, device_senders,
    2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS distance_km,
    gap_hours,
    (distance_km / (gap_hours + 1) > 900)::INT AS impossible_travel
FROM ({{build_feature_matrix}}) AS matrix LEFT JOIN devices USING (txn_id) LEFT JOIN journeys USING (txn_id)
