-- Per ingest topic: messages, rejects, distinct stored records and their counter sum.
SELECT 'users' AS topic,
  (SELECT count(*) FROM topic_users) AS messages,
  (SELECT count(*) FROM topic_users WHERE value IS NULL OR len(string_split(value, ',')) < 7) AS rejected,
  (SELECT count(*) FROM (SELECT DISTINCT f[1], f[2], f[3], f[4], f[5], f[6], f[7] FROM (SELECT string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 7))) AS stored_rows,
  (SELECT count(*) FROM (SELECT string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 7)) AS sum_counter
UNION ALL
SELECT 'user_friends' AS topic,
  (SELECT count(*) FROM topic_user_friends) AS messages,
  (SELECT count(*) FROM topic_user_friends WHERE value IS NULL OR len(string_split(value, ',')) < 2) AS rejected,
  (SELECT count(*) FROM (SELECT DISTINCT f[1], f[2] FROM (SELECT string_split(value, ',') AS f FROM topic_user_friends WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 2))) AS stored_rows,
  (SELECT count(*) FROM (SELECT string_split(value, ',') AS f FROM topic_user_friends WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 2)) AS sum_counter
UNION ALL
SELECT 'events' AS topic,
  (SELECT count(*) FROM topic_events) AS messages,
  (SELECT count(*) FROM topic_events WHERE value IS NULL OR len(string_split(value, ',')) < 9) AS rejected,
  (SELECT count(*) FROM (SELECT DISTINCT f[1], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[2], CASE WHEN pos IS NULL THEN '' ELSE array_to_string(list_slice(rest, pos, len(rest)), '|') END FROM (SELECT f, rest, list_position(list_transform(rest, lambda x: x <> ''), true) AS pos FROM (SELECT f, list_slice(f, 10, len(f)) AS rest FROM (SELECT string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL) WHERE len(f) >= 9)))) AS stored_rows,
  (SELECT count(*) FROM (SELECT f, rest, list_position(list_transform(rest, lambda x: x <> ''), true) AS pos FROM (SELECT f, list_slice(f, 10, len(f)) AS rest FROM (SELECT string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL) WHERE len(f) >= 9))) AS sum_counter
UNION ALL
SELECT 'event_attendees' AS topic,
  (SELECT count(*) FROM topic_event_attendees) AS messages,
  (SELECT count(*) FROM topic_event_attendees WHERE value IS NULL OR len(string_split(value, ',')) < 3) AS rejected,
  (SELECT count(*) FROM (SELECT DISTINCT f[1], f[2], f[3] FROM (SELECT string_split(value, ',') AS f FROM topic_event_attendees WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 3))) AS stored_rows,
  (SELECT count(*) FROM (SELECT string_split(value, ',') AS f FROM topic_event_attendees WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 3)) AS sum_counter
UNION ALL
SELECT 'train' AS topic,
  (SELECT count(*) FROM topic_train) AS messages,
  (SELECT count(*) FROM topic_train WHERE value IS NULL OR len(string_split(value, ',')) < 5) AS rejected,
  (SELECT count(*) FROM (SELECT DISTINCT f[1], f[2], f[3], f[4], f[5] FROM (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 5))) AS stored_rows,
  (SELECT count(*) FROM (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 5)) AS sum_counter
