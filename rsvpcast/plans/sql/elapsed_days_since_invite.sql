-- Whole days from each invitation to the as-of time, plus 1.
WITH tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
          FROM tl WHERE len(f) >= 5)
, j AS (SELECT *, CASE WHEN regexp_matches(time_stamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(substr(time_stamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS invite_at FROM train)
SELECT user_id, event_id, invited, time_stamp, interested,
       CAST(trunc((epoch(TIMESTAMP '2012-12-01 00:00:00') - epoch(invite_at)) / 86400) + 1 AS INTEGER) AS invite_elapsed_days
FROM j
