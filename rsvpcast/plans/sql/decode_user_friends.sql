-- Accepted user_friends messages (non-null value, at least 2 comma-split fields) decoded by position.
WITH l AS (
  SELECT topic_partition, record_offset, string_split(value, ',') AS f
  FROM topic_user_friends WHERE value IS NOT NULL
)
SELECT topic_partition, record_offset, f[1] AS user_id, f[2] AS friend_id
FROM l WHERE len(f) >= 2
