-- Newest message per integer unit key whose body is a JSON object.
SELECT CAST(msg_key AS BIGINT) AS unit_id, max(msg_offset) AS msg_offset,
       arg_max(msg_value, msg_offset) AS msg_value
FROM unit_feed
WHERE regexp_matches(msg_key, '^-?[0-9]+$')
  AND regexp_matches(msg_value, '^\s*\{')
  AND json_valid(msg_value)
GROUP BY CAST(msg_key AS BIGINT)
