-- Accepted events messages decoded by position, word counts packed with '|'
-- after skipping leading empty fields.
WITH l AS (
  SELECT topic_partition, record_offset, string_split(value, ',') AS f
  FROM topic_events WHERE value IS NOT NULL
), a AS (
  SELECT *, list_slice(f, 10, len(f)) AS rest FROM l WHERE len(f) >= 9
), p AS (
  SELECT *, list_position(list_transform(rest, lambda x: x <> ''), true) AS pos FROM a
)
SELECT topic_partition, record_offset, f[1] AS event_id, f[2] AS user_id, f[3] AS start_time,
       f[4] AS city, f[5] AS state, f[6] AS zip, f[7] AS country, f[8] AS latitude, f[9] AS longitude,
       CASE WHEN pos IS NULL OR pos = 0 THEN '' ELSE array_to_string(list_slice(rest, pos, len(rest)), '|') END AS common_words
FROM p
