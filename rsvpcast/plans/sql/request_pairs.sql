-- Requests shaped like labelled pairs from the event fields they carry.
WITH ql AS (SELECT topic_partition, record_offset, string_split(value, ',') AS f FROM topic_requests WHERE value IS NOT NULL),
requests AS (SELECT topic_partition, record_offset, f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp,
                    f[5] AS event_creator, f[6] AS start_time, f[7] AS city, f[8] AS state, f[9] AS zip, f[10] AS country,
                    f[11] AS latitude, f[12] AS longitude FROM ql)
, j AS (SELECT *, CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN TRY_STRPTIME(substr(start_time, 1, 10) || ' ' || substr(start_time, 12, 8), '%Y-%m-%d %H:%M:%S') END AS start_at, CASE WHEN regexp_matches(time_stamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(substr(time_stamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS invite_at FROM requests)
SELECT topic_partition, record_offset, user_id, event_id, 0 AS user_interested,
       coalesce(CASE WHEN regexp_full_match(invited, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(invited) AS INTEGER) END, 0) AS user_invited, time_stamp, event_creator,
       city AS event_city, state AS event_state, country AS event_country,
       CAST(date_diff('day', CAST(invite_at AS DATE), CAST(start_at AS DATE)) AS INTEGER) AS invite_ahead_days,
       CAST(date_diff('day', DATE '2012-12-01', CAST(start_at AS DATE)) AS INTEGER) AS event_start_ahead_days,
       CAST(month(start_at) AS INTEGER) AS event_start_month, CAST(isodow(start_at) AS INTEGER) AS event_start_dayofweek,
       CAST(hour(start_at) AS INTEGER) AS event_start_hour
FROM j
