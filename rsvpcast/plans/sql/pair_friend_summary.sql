-- Training pairs with friends per RSVP kind for the event and their shares.
WITH tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
          FROM tl WHERE len(f) >= 5),
pairs AS (SELECT DISTINCT user_id, event_id FROM train),
fl AS (SELECT string_split(value, ',') AS f FROM topic_user_friends WHERE value IS NOT NULL),
edges AS (SELECT DISTINCT f[1] AS user_id, f[2] AS friend_id FROM fl WHERE len(f) >= 2),
friend_counts AS (
  SELECT user_id, count(*) AS friend_count FROM edges WHERE trim(friend_id) <> '' GROUP BY user_id),
al AS (SELECT string_split(value, ',') AS f FROM topic_event_attendees WHERE value IS NOT NULL),
triples AS (SELECT DISTINCT f[1] AS event_id, f[2] AS user_id, f[3] AS attend_type FROM al WHERE len(f) >= 3),
status AS (
  SELECT event_id, user_id AS attend_user_id,
         max(CASE WHEN attend_type = 'invited' THEN 1 ELSE 0 END) AS invited,
         max(CASE WHEN attend_type = 'yes' THEN 1 ELSE 0 END) AS attended,
         max(CASE WHEN attend_type = 'no' THEN 1 ELSE 0 END) AS not_attended,
         max(CASE WHEN attend_type = 'maybe' THEN 1 ELSE 0 END) AS maybe_attended
  FROM triples GROUP BY event_id, user_id)
, m AS (
  SELECT p.user_id, p.event_id, sum(s.invited) AS i, sum(s.attended) AS a, sum(s.not_attended) AS n, sum(s.maybe_attended) AS y
  FROM pairs p JOIN edges e ON e.user_id = p.user_id
  JOIN status s ON s.attend_user_id = e.friend_id AND s.event_id = p.event_id
  GROUP BY p.user_id, p.event_id),
j AS (
  SELECT p.user_id, p.event_id, coalesce(m.i, 0) AS i, coalesce(m.a, 0) AS a, coalesce(m.n, 0) AS n, coalesce(m.y, 0) AS y,
         coalesce(c.friend_count, 0) AS fc
  FROM pairs p LEFT JOIN m ON m.user_id = p.user_id AND m.event_id = p.event_id
  LEFT JOIN friend_counts c ON c.user_id = p.user_id)
SELECT user_id, event_id, i AS user_invited_friends_count, a AS user_attended_friends_count,
       n AS user_not_attended_friends_count, y AS user_maybe_attended_friends_count,
       CASE WHEN fc = 0 THEN 0.0 ELSE i * 100.0 / fc END AS user_invited_friends_percentage,
       CASE WHEN fc = 0 THEN 0.0 ELSE a * 100.0 / fc END AS user_attended_friends_percentage,
       CASE WHEN fc = 0 THEN 0.0 ELSE n * 100.0 / fc END AS user_not_attended_friends_percentage,
       CASE WHEN fc = 0 THEN 0.0 ELSE y * 100.0 / fc END AS user_maybe_attended_friends_percentage
FROM j
