-- Request count plus stored training count per user.
WITH ql AS (SELECT topic_partition, record_offset, string_split(value, ',') AS f FROM topic_requests WHERE value IS NOT NULL),
requests AS (SELECT topic_partition, record_offset, f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp,
                    f[5] AS event_creator, f[6] AS start_time, f[7] AS city, f[8] AS state, f[9] AS zip, f[10] AS country,
                    f[11] AS latitude, f[12] AS longitude FROM ql),
batch_counts AS (SELECT user_id, count(event_id) AS event_count FROM requests GROUP BY user_id),
tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
          FROM tl WHERE len(f) >= 5),
user_event_count AS (SELECT user_id, count(*) AS event_count FROM train GROUP BY user_id)
SELECT user_id, sum(event_count) AS event_count FROM
  (SELECT user_id, event_count FROM batch_counts UNION ALL SELECT user_id, event_count FROM user_event_count)
GROUP BY user_id
