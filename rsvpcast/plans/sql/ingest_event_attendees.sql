-- Counted table of the event_attendees stream: distinct records with the number of messages carrying them.
WITH l AS (SELECT string_split(value, ',') AS f FROM topic_event_attendees WHERE value IS NOT NULL),
d AS (SELECT f[1] AS event_id, f[2] AS user_id, f[3] AS attend_type FROM l WHERE len(f) >= 3)
SELECT event_id, user_id, attend_type, count(*) AS counter_value FROM d GROUP BY ALL
