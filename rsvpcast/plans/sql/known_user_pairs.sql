-- Training rows of users with an accepted users line, with the user's training-row count.
WITH tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
          FROM tl WHERE len(f) >= 5),
user_event_count AS (SELECT user_id, count(*) AS event_count FROM train GROUP BY user_id)
, ul AS (SELECT string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL),
known AS (SELECT DISTINCT f[1] AS user_id FROM ul WHERE len(f) >= 7)
SELECT t.user_id, t.event_id, t.invited, t.time_stamp, t.interested, c.event_count AS user_had_event_count
FROM train t JOIN known k ON k.user_id = t.user_id JOIN user_event_count c ON c.user_id = t.user_id
