-- One row per used slot of each offer block.
WITH flat AS (
    SELECT ts, reason, priority, count, unnest(offers) AS o, generate_subscripts(offers, 1) AS pos
    FROM offer_blocks
    WHERE reason <> 255 AND offers IS NOT NULL
)
SELECT ts, reason, priority, CAST(pos - 1 AS INTEGER) AS slot,
       CAST((CAST(reason AS BIGINT) * 8 + priority) * 256 + pos - 1 AS BIGINT) AS offer_key,
       o.active AS active, o.priority AS offer_priority, o.amount AS amount, o.x AS x, o.z AS z,
       o.building AS building, o.vehicle AS vehicle, o.citizen AS citizen
FROM flat
WHERE pos <= count
