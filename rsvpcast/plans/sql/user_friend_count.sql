-- Distinct non-blank friends per user over distinct edges.
WITH fl AS (SELECT string_split(value, ',') AS f FROM topic_user_friends WHERE value IS NOT NULL),
edges AS (SELECT DISTINCT f[1] AS user_id, f[2] AS friend_id FROM fl WHERE len(f) >= 2),
friend_counts AS (
  SELECT user_id, count(*) AS friend_count FROM edges WHERE trim(friend_id) <> '' GROUP BY user_id)
SELECT user_id, friend_count FROM friend_counts
