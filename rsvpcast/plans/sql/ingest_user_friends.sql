-- Counted table of the user_friends stream: distinct records with the number of messages carrying them.
WITH l AS (SELECT string_split(value, ',') AS f FROM topic_user_friends WHERE value IS NOT NULL),
d AS (SELECT f[1] AS user_id, f[2] AS friend_id FROM l WHERE len(f) >= 2)
SELECT user_id, friend_id, count(*) AS counter_value FROM d GROUP BY ALL
