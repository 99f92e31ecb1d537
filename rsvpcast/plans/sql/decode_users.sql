-- Accepted users messages (non-null value, at least 7 comma-split fields) decoded by position.
WITH l AS (
  SELECT topic_partition, record_offset, string_split(value, ',') AS f
  FROM topic_users WHERE value IS NOT NULL
)
SELECT topic_partition, record_offset, f[1] AS user_id, f[2] AS locale, f[3] AS birth_year, f[4] AS gender, f[5] AS joined_at, f[6] AS location, f[7] AS time_zone
FROM l WHERE len(f) >= 7
