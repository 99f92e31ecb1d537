-- Distinct users per exact kind for events with all four kinds.
WITH al AS (SELECT string_split(value, ',') AS f FROM topic_event_attendees WHERE value IS NOT NULL),
triples AS (SELECT DISTINCT f[1] AS event_id, f[2] AS user_id, f[3] AS attend_type FROM al WHERE len(f) >= 3),
rsvp_kinds AS (
  SELECT event_id,
         count(*) FILTER (WHERE attend_type = 'invited') AS event_invited_user_count,
         count(*) FILTER (WHERE attend_type = 'yes') AS event_attended_user_count,
         count(*) FILTER (WHERE attend_type = 'no') AS event_not_attended_user_count,
         count(*) FILTER (WHERE attend_type = 'maybe') AS event_maybe_attended_user_count
  FROM triples GROUP BY event_id
  HAVING event_invited_user_count > 0 AND event_attended_user_count > 0
     AND event_not_attended_user_count > 0 AND event_maybe_attended_user_count > 0)
SELECT * FROM rsvp_kinds
