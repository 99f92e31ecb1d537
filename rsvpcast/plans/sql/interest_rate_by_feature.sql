-- Training rows and interested ones per value of eight features.
WITH ul AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL),
ur AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM ul WHERE len(f) >= 7),
el AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
er AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM el WHERE len(f) >= 9),
tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested FROM tl WHERE len(f) >= 5),
j AS (SELECT t.interested, u.f AS u, e.f AS e,
             CASE WHEN regexp_full_match(e.f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN TRY_STRPTIME(substr(e.f[3], 1, 10) || ' ' || substr(e.f[3], 12, 8), '%Y-%m-%d %H:%M:%S') END AS start_at,
             CASE WHEN regexp_full_match(u.f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN TRY_STRPTIME(substr(u.f[5], 1, 10) || ' ' || substr(u.f[5], 12, 8), '%Y-%m-%d %H:%M:%S') END AS joined,
             CASE WHEN regexp_matches(t.time_stamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN TRY_STRPTIME(substr(t.time_stamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS invited
      FROM train t JOIN ur u ON u.rn = 1 AND u.f[1] = t.user_id JOIN er e ON e.rn = 1 AND e.f[1] = t.event_id),
v AS (SELECT interested, unnest([
        {'feature': 'user_gender', 'value': CASE u[4] WHEN 'male' THEN 1 WHEN 'female' THEN 0 ELSE -1 END},
        {'feature': 'user_age', 'value': 2012 - CASE WHEN regexp_full_match(u[3], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(u[3]) AS INTEGER) END},
        {'feature': 'user_member_years', 'value': coalesce(2012 - year(joined), 0)},
        {'feature': 'start_month', 'value': month(start_at)},
        {'feature': 'start_dayofweek', 'value': isodow(start_at)},
        {'feature': 'start_hour', 'value': hour(start_at)},
        {'feature': 'invite_ahead_days', 'value': date_diff('day', CAST(invited AS DATE), CAST(start_at AS DATE))},
        {'feature': 'location_similar', 'value': CASE WHEN contains(lower(u[6]), lower(e[4])) OR contains(lower(u[6]), lower(e[5]))
                                                      OR contains(lower(u[6]), lower(e[7])) THEN 1 ELSE 0 END}]) AS x FROM j),
c AS (SELECT x.feature AS feature, CAST(x.value AS INTEGER) AS value, count(*) AS train_rows,
             count(*) FILTER (regexp_full_match(interested, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(interested) AS INTEGER) = 1) AS interested_rows
      FROM v GROUP BY ALL)
SELECT *, interested_rows / train_rows AS interest_rate FROM c
