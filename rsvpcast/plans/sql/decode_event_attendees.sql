-- Accepted event_attendees messages (non-null value, at least 3 comma-split fields) decoded by position.
WITH l AS (
  SELECT topic_partition, record_offset, string_split(value, ',') AS f
  FROM topic_event_attendees WHERE value IS NOT NULL
)
SELECT topic_partition, record_offset, f[1] AS event_id, f[2] AS user_id, f[3] AS attend_type
FROM l WHERE len(f) >= 3
