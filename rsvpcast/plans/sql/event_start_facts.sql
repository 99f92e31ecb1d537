-- Parsed start time of each event's latest record and its parts.
WITH el AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
er AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM el WHERE len(f) >= 9),
events AS (SELECT f[1] AS event_id, f[2] AS creator, f[3] AS start_time, f[4] AS city, f[5] AS state,
                  f[7] AS country FROM er WHERE rn = 1)
, s AS (SELECT event_id, CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN TRY_STRPTIME(substr(start_time, 1, 10) || ' ' || substr(start_time, 12, 8), '%Y-%m-%d %H:%M:%S') END AS start_at FROM events)
SELECT event_id, start_at, CAST(month(start_at) AS INTEGER) AS start_month, CAST(isodow(start_at) AS INTEGER) AS start_dayofweek,
       CAST(hour(start_at) AS INTEGER) AS start_hour,
       CAST(date_diff('day', DATE '2012-12-01', CAST(start_at AS DATE)) AS INTEGER) AS start_ahead_days
FROM s
