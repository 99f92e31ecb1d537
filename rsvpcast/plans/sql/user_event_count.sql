-- Distinct training rows per user.
WITH tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
          FROM tl WHERE len(f) >= 5),
user_event_count AS (SELECT user_id, count(*) AS event_count FROM train GROUP BY user_id)
SELECT user_id, event_count FROM user_event_count
