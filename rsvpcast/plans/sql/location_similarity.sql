-- Training pairs where both records exist, with the location match.
WITH tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
          FROM tl WHERE len(f) >= 5),
pairs AS (SELECT DISTINCT user_id, event_id FROM train),
ul AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL),
ur AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM ul WHERE len(f) >= 7),
users AS (SELECT f[1] AS user_id, f[2] AS locale, f[3] AS birth_year, f[4] AS gender, f[5] AS joined_at,
                 f[6] AS location, f[7] AS time_zone FROM ur WHERE rn = 1),
el AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
er AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM el WHERE len(f) >= 9),
events AS (SELECT f[1] AS event_id, f[2] AS creator, f[3] AS start_time, f[4] AS city, f[5] AS state,
                  f[7] AS country FROM er WHERE rn = 1)
SELECT p.user_id, p.event_id,
       CASE WHEN contains(lower(u.location), lower(e.city)) OR contains(lower(u.location), lower(e.state))
                 OR contains(lower(u.location), lower(e.country)) THEN 1 ELSE 0 END AS location_similar,
       CASE WHEN (e.city <> '' AND contains(lower(u.location), lower(e.city)))
                 OR (e.state <> '' AND contains(lower(u.location), lower(e.state)))
                 OR (e.country <> '' AND contains(lower(u.location), lower(e.country))) THEN 1 ELSE 0 END AS location_similar_strict
FROM pairs p JOIN users u ON u.user_id = p.user_id JOIN events e ON e.event_id = p.event_id
