-- Distinct users per event and attend_type, as the batch count.
WITH al AS (SELECT string_split(value, ',') AS f FROM topic_event_attendees WHERE value IS NOT NULL),
triples AS (SELECT DISTINCT f[1] AS event_id, f[2] AS user_id, f[3] AS attend_type FROM al WHERE len(f) >= 3)
SELECT event_id, attend_type, count(*) AS attend_count FROM triples GROUP BY event_id, attend_type
