-- Residents, sick and dead citizens per existing building.
WITH existing AS (
    SELECT building_id FROM buildings WHERE (flags & 1) = 1
), slots AS (
    SELECT CAST(building_id AS BIGINT) AS building_id, unnest(citizens) AS citizen_id FROM households
), residents AS (
    SELECT DISTINCT building_id, citizen_id FROM slots WHERE citizen_id <> 0
), counts AS (
    SELECT r.building_id, count(*) AS residents,
           count(*) FILTER (WHERE c.sick) AS sick, count(*) FILTER (WHERE c.dead) AS dead
    FROM residents r LEFT JOIN citizens c USING (citizen_id)
    GROUP BY r.building_id
)
SELECT e.building_id, coalesce(residents, 0) AS residents, coalesce(sick, 0) AS sick, coalesce(dead, 0) AS dead
FROM existing e LEFT JOIN counts USING (building_id)
