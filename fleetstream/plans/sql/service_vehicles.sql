-- Vehicles owned by garbage buildings, with distinct samples and the latest sample time.
WITH samples AS (
    SELECT DISTINCT ON (vehicle_id, ts) vehicle_id, ts, owner FROM vehicle_samples WHERE owner <> 0
)
SELECT b.building_id, s.vehicle_id, count(*) AS samples, max(s.ts) AS last_ts
FROM samples s JOIN buildings b ON CAST(s.owner AS BIGINT) = b.building_id
WHERE b.service = 'garbage'
GROUP BY b.building_id, s.vehicle_id
