-- Vehicle readings from game-memory samples, one per (vehicle, time).
SELECT DISTINCT ON (vehicle_id, ts)
       vehicle_id, ts,
       sqrt(CAST(vx AS DOUBLE) * CAST(vx AS DOUBLE) + CAST(vy AS DOUBLE) * CAST(vy AS DOUBLE)
            + CAST(vz AS DOUBLE) * CAST(vz AS DOUBLE)) * 6.25 AS speed,
       CAST(x AS DOUBLE) AS x, CAST(z AS DOUBLE) AS z, source, target, category,
       (CAST(flags_hi AS BIGINT) << 32) | (CAST(flags_lo AS BIGINT) & 4294967295) AS flags
FROM vehicle_samples
