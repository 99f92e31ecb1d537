-- Latest users line per user_id (greatest arrived_at, then greatest line text).
WITH l AS (
  SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn
  FROM l WHERE len(f) >= 7
)
SELECT f[1] AS user_id, f[2] AS locale, f[3] AS birth_year, f[4] AS gender, f[5] AS joined_at,
       f[6] AS location, f[7] AS time_zone
FROM r WHERE rn = 1
