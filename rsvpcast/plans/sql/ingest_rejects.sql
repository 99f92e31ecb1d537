-- Messages of the five ingest topics that do not decode.
SELECT 'users' AS topic, topic_partition, record_offset, value, CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM topic_users WHERE value IS NULL OR len(string_split(value, ',')) < 7
UNION ALL
SELECT 'user_friends' AS topic, topic_partition, record_offset, value, CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM topic_user_friends WHERE value IS NULL OR len(string_split(value, ',')) < 2
UNION ALL
SELECT 'events' AS topic, topic_partition, record_offset, value, CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM topic_events WHERE value IS NULL OR len(string_split(value, ',')) < 9
UNION ALL
SELECT 'event_attendees' AS topic, topic_partition, record_offset, value, CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM topic_event_attendees WHERE value IS NULL OR len(string_split(value, ',')) < 3
UNION ALL
SELECT 'train' AS topic, topic_partition, record_offset, value, CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM topic_train WHERE value IS NULL OR len(string_split(value, ',')) < 5
