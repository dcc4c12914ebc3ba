-- Per unit and state over accepted readings: count, mean and maximum speed.
-- Accepted readings here follow the strict reader's rules for this topic.
WITH raw AS (
    SELECT DISTINCT ON (msg_offset) msg_offset, msg_key, msg_value FROM unit_feed
), parsed AS (
    SELECT msg_offset, msg_key, msg_value,
           CASE WHEN regexp_matches(msg_value, '^\s*\{') AND json_valid(msg_value) THEN msg_value::JSON END AS j
    FROM raw
), typed AS (
    SELECT CAST(msg_key AS BIGINT) AS unit_id,
           json_extract_string(j, '$.state') AS state,
           json_type(j, '$.state') AS state_t,
           json_type(j, '$.timestamp') AS ts_t,
           json_extract_string(j, '$.timestamp') AS ts_s,
           json_type(j, '$.speed') AS speed_t,
           CAST(CAST(json_extract(j, '$.speed') AS DOUBLE) AS FLOAT) AS speed_f,
           json_type(j, '$.arriving') AS arriving_t,
           json_type(j, '$.patients') AS patients_t,
           json_type(j, '$.x') AS x_t, json_type(j, '$.z') AS z_t,
           json_type(j, '$.source') AS source_t, json_type(j, '$.target') AS target_t,
           j
    FROM parsed
    WHERE regexp_matches(coalesce(msg_key, ''), '^-?[0-9]+$') AND j IS NOT NULL
), accepted AS (
    SELECT unit_id, state, CAST(coalesce(CASE WHEN speed_t IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN speed_f END, 0) AS DOUBLE) AS speed
    FROM typed
    WHERE ts_t = 'VARCHAR'
      AND regexp_matches(ts_s, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$')
      AND state_t = 'VARCHAR'
      AND state IN ('EMERGENCY', 'WAIT', 'RETURN_FULL', 'RETURN_EMPTY', 'CONFUSED', 'DESTROYED', 'STALE')
      AND coalesce(speed_t, 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
      AND coalesce(x_t, 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
      AND coalesce(z_t, 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
      AND coalesce(source_t, 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
      AND coalesce(target_t, 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')
      AND coalesce(arriving_t, 'NULL') IN ('BOOLEAN', 'NULL')
      AND coalesce(patients_t, 'NULL') IN ('ARRAY', 'NULL')
)
SELECT unit_id, state, count(*) AS readings, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM accepted
GROUP BY unit_id, state
