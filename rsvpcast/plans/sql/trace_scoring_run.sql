-- Requests with what keeps them from being scored.
WITH rl AS (SELECT topic_partition, record_offset, string_split(value, ',') AS f FROM topic_requests WHERE value IS NOT NULL),
r AS (SELECT topic_partition, record_offset, f[1] AS user_id, f[2] AS event_id FROM rl),
ul AS (SELECT string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL),
users AS (SELECT DISTINCT f[1] AS user_id FROM ul WHERE len(f) >= 7),
al AS (SELECT string_split(value, ',') AS f FROM topic_event_attendees WHERE value IS NOT NULL),
kinds AS (SELECT f[1] AS event_id, list(DISTINCT f[3]) AS found FROM al WHERE len(f) >= 3 GROUP BY 1),
j AS (SELECT r.*, CASE WHEN u.user_id IS NULL THEN 0 ELSE 1 END AS user_known,
             list_filter(['invited', 'yes', 'no', 'maybe'], lambda x: NOT coalesce(list_contains(k.found, x), false)) AS missing_kinds
      FROM r LEFT JOIN users u ON u.user_id = r.user_id LEFT JOIN kinds k ON k.event_id = r.event_id)
SELECT *, CASE WHEN user_known = 1 AND len(missing_kinds) = 0 THEN 1 ELSE 0 END AS scored FROM j
