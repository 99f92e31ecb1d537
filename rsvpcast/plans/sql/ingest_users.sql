-- Counted table of the users stream: distinct records with the number of messages carrying them.
WITH l AS (SELECT string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL),
d AS (SELECT f[1] AS user_id, f[2] AS locale, f[3] AS birth_year, f[4] AS gender, f[5] AS joined_at, f[6] AS location, f[7] AS time_zone FROM l WHERE len(f) >= 7)
SELECT user_id, locale, birth_year, gender, joined_at, location, time_zone, count(*) AS counter_value FROM d GROUP BY ALL
