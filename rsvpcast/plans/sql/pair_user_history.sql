-- Training pairs with the user's own RSVP totals.
WITH tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
          FROM tl WHERE len(f) >= 5),
pairs AS (SELECT DISTINCT user_id, event_id FROM train),
al AS (SELECT string_split(value, ',') AS f FROM topic_event_attendees WHERE value IS NOT NULL),
triples AS (SELECT DISTINCT f[1] AS event_id, f[2] AS user_id, f[3] AS attend_type FROM al WHERE len(f) >= 3),
status AS (
  SELECT event_id, user_id AS attend_user_id,
         max(CASE WHEN attend_type = 'invited' THEN 1 ELSE 0 END) AS invited,
         max(CASE WHEN attend_type = 'yes' THEN 1 ELSE 0 END) AS attended,
         max(CASE WHEN attend_type = 'no' THEN 1 ELSE 0 END) AS not_attended,
         max(CASE WHEN attend_type = 'maybe' THEN 1 ELSE 0 END) AS maybe_attended
  FROM triples GROUP BY event_id, user_id),
history AS (
  SELECT attend_user_id AS user_id, sum(invited) AS invited_count, sum(attended) AS attended_count,
         sum(not_attended) AS not_attended_count, sum(maybe_attended) AS maybe_attended_count
  FROM status WHERE attend_user_id <> '' GROUP BY attend_user_id)
SELECT p.user_id, p.event_id, coalesce(h.invited_count, 0) AS user_invited_event_count,
       coalesce(h.attended_count, 0) AS user_attended_event_count,
       coalesce(h.not_attended_count, 0) AS user_not_attended_event_count,
       coalesce(h.maybe_attended_count, 0) AS user_maybe_attended_event_count
FROM pairs p LEFT JOIN history h ON h.user_id = p.user_id
