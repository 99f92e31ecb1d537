-- The last line of each user and event, and the distinct fields of the other records.
WITH ul AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL),
ur AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM ul WHERE len(f) >= 7),
el AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
er AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM el WHERE len(f) >= 9),
messages AS (
  SELECT 'users' AS topic, value FROM ur WHERE rn = 1
  UNION ALL SELECT 'events', value FROM er WHERE rn = 1
  UNION ALL SELECT DISTINCT 'user_friends', array_to_string(string_split(value, ',')[1:2], ',') FROM topic_user_friends WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 2
  UNION ALL SELECT DISTINCT 'event_attendees', array_to_string(string_split(value, ',')[1:3], ',') FROM topic_event_attendees WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 3
  UNION ALL SELECT DISTINCT 'train', array_to_string(string_split(value, ',')[1:5], ',') FROM topic_train WHERE value IS NOT NULL AND len(string_split(value, ',')) >= 5)
SELECT topic, string_split(value, ',')[1] AS record_key, value FROM messages
