-- Distinct RSVP triples with one flag per exact kind.
WITH al AS (SELECT string_split(value, ',') AS f FROM topic_event_attendees WHERE value IS NOT NULL),
triples AS (SELECT DISTINCT f[1] AS event_id, f[2] AS user_id, f[3] AS attend_type FROM al WHERE len(f) >= 3)
SELECT event_id, user_id, attend_type,
       CASE WHEN attend_type = 'invited' THEN 1 ELSE 0 END AS invited,
       CASE WHEN attend_type = 'yes' THEN 1 ELSE 0 END AS attended,
       CASE WHEN attend_type = 'no' THEN 1 ELSE 0 END AS not_attended,
       CASE WHEN attend_type = 'maybe' THEN 1 ELSE 0 END AS maybe_attended
FROM triples
