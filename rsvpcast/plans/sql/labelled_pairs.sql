-- Distinct training rows joined to their event's latest record.
WITH tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
          FROM tl WHERE len(f) >= 5),
el AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
er AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM el WHERE len(f) >= 9),
events AS (SELECT f[1] AS event_id, f[2] AS creator, f[3] AS start_time, f[4] AS city, f[5] AS state,
                  f[7] AS country FROM er WHERE rn = 1)
, j AS (
  SELECT t.*, e.creator, e.city, e.state, e.country,
         CASE WHEN regexp_full_match(e.start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN TRY_STRPTIME(substr(e.start_time, 1, 10) || ' ' || substr(e.start_time, 12, 8), '%Y-%m-%d %H:%M:%S') END AS start_at, CASE WHEN regexp_matches(t.time_stamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(substr(t.time_stamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS invite_at
  FROM train t JOIN events e ON e.event_id = t.event_id)
SELECT user_id, event_id, invited, time_stamp, interested,
       coalesce(CASE WHEN regexp_full_match(interested, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(interested) AS INTEGER) END, 0) AS user_interested,
       coalesce(CASE WHEN regexp_full_match(invited, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(invited) AS INTEGER) END, 0) AS user_invited,
       creator AS event_creator, city AS event_city, state AS event_state, country AS event_country,
       CAST(date_diff('day', CAST(invite_at AS DATE), CAST(start_at AS DATE)) AS INTEGER) AS invite_ahead_days,
       CAST(date_diff('day', DATE '2012-12-01', CAST(start_at AS DATE)) AS INTEGER) AS event_start_ahead_days
FROM j
