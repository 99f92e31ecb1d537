-- Training pairs with their event's creator and whether the user follows them.
WITH tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
          FROM tl WHERE len(f) >= 5),
pairs AS (SELECT DISTINCT user_id, event_id FROM train),
el AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
er AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM el WHERE len(f) >= 9),
events AS (SELECT f[1] AS event_id, f[2] AS creator, f[3] AS start_time, f[4] AS city, f[5] AS state,
                  f[7] AS country FROM er WHERE rn = 1),
fl AS (SELECT string_split(value, ',') AS f FROM topic_user_friends WHERE value IS NOT NULL),
edges AS (SELECT DISTINCT f[1] AS user_id, f[2] AS friend_id FROM fl WHERE len(f) >= 2)
SELECT p.user_id, p.event_id, e.creator AS event_creator,
       CASE WHEN EXISTS (SELECT 1 FROM edges g WHERE g.user_id = p.user_id AND g.friend_id = e.creator) THEN 1 ELSE 0 END AS event_creator_is_friend
FROM pairs p JOIN events e ON e.event_id = p.event_id
