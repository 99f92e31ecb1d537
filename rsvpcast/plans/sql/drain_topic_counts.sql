-- Messages and offset range per topic and partition, every message counted.
SELECT 'topic_users' AS topic, topic_partition, count(*) AS messages, min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM topic_users GROUP BY topic_partition
UNION ALL
SELECT 'topic_user_friends' AS topic, topic_partition, count(*) AS messages, min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM topic_user_friends GROUP BY topic_partition
UNION ALL
SELECT 'topic_events' AS topic, topic_partition, count(*) AS messages, min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM topic_events GROUP BY topic_partition
UNION ALL
SELECT 'topic_event_attendees' AS topic, topic_partition, count(*) AS messages, min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM topic_event_attendees GROUP BY topic_partition
UNION ALL
SELECT 'topic_train' AS topic, topic_partition, count(*) AS messages, min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM topic_train GROUP BY topic_partition
UNION ALL
SELECT 'topic_requests' AS topic, topic_partition, count(*) AS messages, min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM topic_requests GROUP BY topic_partition
