-- Accepted train messages (non-null value, at least 5 comma-split fields) decoded by position.
WITH l AS (
  SELECT topic_partition, record_offset, string_split(value, ',') AS f
  FROM topic_train WHERE value IS NOT NULL
)
SELECT topic_partition, record_offset, f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
FROM l WHERE len(f) >= 5
