-- Counted table of the train stream: distinct records with the number of messages carrying them.
WITH l AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
d AS (SELECT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested FROM l WHERE len(f) >= 5)
SELECT user_id, event_id, invited, time_stamp, interested, count(*) AS counter_value FROM d GROUP BY ALL
