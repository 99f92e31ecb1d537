-- The 36-column training table with ages filled by the mean age.
WITH tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested
          FROM tl WHERE len(f) >= 5),
el AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
er AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM el WHERE len(f) >= 9),
events AS (SELECT f[1] AS event_id, f[2] AS creator, f[3] AS start_time, f[4] AS city, f[5] AS state,
                  f[7] AS country FROM er WHERE rn = 1),
ul AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL),
ur AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM ul WHERE len(f) >= 7),
users AS (SELECT f[1] AS user_id, f[2] AS locale, f[3] AS birth_year, f[4] AS gender, f[5] AS joined_at,
                 f[6] AS location, f[7] AS time_zone FROM ur WHERE rn = 1),
ll AS (SELECT string_split(line, chr(9)) AS f FROM locale_lines),
locale AS (SELECT f[2] AS locale, min(CAST(trim(f[1]) AS INTEGER)) AS locale_id FROM ll
           WHERE regexp_full_match(f[1], '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(f[1]) AS INTEGER) IS NOT NULL
           GROUP BY f[2]),
profiles AS (
  SELECT u.user_id, u.location,
         coalesce(l.locale_id, 0) AS user_locale,
         CASE WHEN u.gender = 'male' THEN 1 WHEN u.gender = 'female' THEN 0 ELSE -1 END AS user_gender,
         CASE WHEN regexp_full_match(u.birth_year, '\s*[+-]?[0-9]+\s*') THEN 2012 - TRY_CAST(trim(u.birth_year) AS INTEGER) END AS user_age,
         coalesce(CASE WHEN regexp_full_match(u.time_zone, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                       THEN CAST(trunc(TRY_CAST(trim(u.time_zone) AS DOUBLE)) AS INTEGER) END, 0) AS user_time_zone,
         coalesce(2012 - year(CASE WHEN regexp_full_match(u.joined_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                        THEN TRY_STRPTIME(substr(u.joined_at, 1, 10) || ' ' || substr(u.joined_at, 12, 8), '%Y-%m-%d %H:%M:%S') END), 0) AS user_member_years
  FROM users u LEFT JOIN locale l ON l.locale = u.locale),
fl AS (SELECT string_split(value, ',') AS f FROM topic_user_friends WHERE value IS NOT NULL),
edges AS (SELECT DISTINCT f[1] AS user_id, f[2] AS friend_id FROM fl WHERE len(f) >= 2),
friend_counts AS (
  SELECT user_id, count(*) AS friend_count FROM edges WHERE trim(friend_id) <> '' GROUP BY user_id),
al AS (SELECT string_split(value, ',') AS f FROM topic_event_attendees WHERE value IS NOT NULL),
triples AS (SELECT DISTINCT f[1] AS event_id, f[2] AS user_id, f[3] AS attend_type FROM al WHERE len(f) >= 3),
status AS (
  SELECT event_id, user_id AS attend_user_id,
         max(CASE WHEN attend_type = 'invited' THEN 1 ELSE 0 END) AS invited,
         max(CASE WHEN attend_type = 'yes' THEN 1 ELSE 0 END) AS attended,
         max(CASE WHEN attend_type = 'no' THEN 1 ELSE 0 END) AS not_attended,
         max(CASE WHEN attend_type = 'maybe' THEN 1 ELSE 0 END) AS maybe_attended
  FROM triples GROUP BY event_id, user_id),
history AS (
  SELECT attend_user_id AS user_id, sum(invited) AS invited_count, sum(attended) AS attended_count,
         sum(not_attended) AS not_attended_count, sum(maybe_attended) AS maybe_attended_count
  FROM status WHERE attend_user_id <> '' GROUP BY attend_user_id),
rsvp_kinds AS (
  SELECT event_id,
         count(*) FILTER (WHERE attend_type = 'invited') AS event_invited_user_count,
         count(*) FILTER (WHERE attend_type = 'yes') AS event_attended_user_count,
         count(*) FILTER (WHERE attend_type = 'no') AS event_not_attended_user_count,
         count(*) FILTER (WHERE attend_type = 'maybe') AS event_maybe_attended_user_count
  FROM triples GROUP BY event_id
  HAVING event_invited_user_count > 0 AND event_attended_user_count > 0
     AND event_not_attended_user_count > 0 AND event_maybe_attended_user_count > 0),
user_event_count AS (SELECT user_id, count(*) AS event_count FROM train GROUP BY user_id),
rl AS (SELECT string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
rp AS (SELECT f, list_slice(f, 10, len(f)) AS rest FROM rl WHERE len(f) >= 9),
rq AS (SELECT f, rest, list_position(list_transform(rest, lambda x: x <> ''), true) AS pos FROM rp),
event_rows AS (SELECT DISTINCT f[1] AS event_id, f[2] AS user_id, f[3] AS start_time, f[4] AS city, f[5] AS state,
                      f[6] AS zip, f[7] AS country, f[8] AS latitude, f[9] AS longitude,
                      CASE WHEN pos IS NULL THEN '' ELSE array_to_string(list_slice(rest, pos, len(rest)), '|') END AS common_words
               FROM rq),
city_counts AS (SELECT city, count(*) AS row_count FROM event_rows GROUP BY city),
city_ranked AS (SELECT city, row_count, row_number() OVER (ORDER BY row_count DESC, city ASC) AS rnk FROM city_counts),
city_levels AS (SELECT city, CAST(33 - rnk AS INTEGER) AS level FROM city_ranked WHERE rnk <= 32 AND city <> ''),
country_counts AS (SELECT country, count(*) AS row_count FROM event_rows GROUP BY country),
country_ranked AS (SELECT country, row_count, row_number() OVER (ORDER BY row_count DESC, country ASC) AS rnk FROM country_counts),
country_levels AS (SELECT country, CAST(9 - rnk AS INTEGER) AS level FROM country_ranked WHERE rnk <= 8 AND country <> '')
, base AS (
  SELECT t.user_id, t.event_id, t.invited, t.time_stamp, t.interested,
         coalesce(CASE WHEN regexp_full_match(t.interested, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(t.interested) AS INTEGER) END, 0) AS user_interested,
         e.creator, e.city AS event_city, e.state AS event_state, e.country AS event_country,
         CASE WHEN regexp_full_match(e.start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN TRY_STRPTIME(substr(e.start_time, 1, 10) || ' ' || substr(e.start_time, 12, 8), '%Y-%m-%d %H:%M:%S') END AS start_at, CASE WHEN regexp_matches(t.time_stamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(substr(t.time_stamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS invite_at,
         pr.location, pr.user_locale, pr.user_gender, pr.user_age, pr.user_time_zone, pr.user_member_years,
         pv.event_invited_user_count, pv.event_attended_user_count, pv.event_not_attended_user_count, pv.event_maybe_attended_user_count
  FROM train t JOIN events e ON e.event_id = t.event_id
  JOIN profiles pr ON pr.user_id = t.user_id
  JOIN rsvp_kinds pv ON pv.event_id = t.event_id),
fr AS (
  SELECT p.user_id, p.event_id, sum(s.invited) AS i, sum(s.attended) AS a, sum(s.not_attended) AS n, sum(s.maybe_attended) AS y
  FROM (SELECT DISTINCT user_id, event_id FROM base) p JOIN edges g ON g.user_id = p.user_id
  JOIN status s ON s.attend_user_id = g.friend_id AND s.event_id = p.event_id
  GROUP BY p.user_id, p.event_id),
rows AS (
  SELECT b.*, coalesce(fc.friend_count, 0) AS fcount,
         coalesce(fr.i, 0) AS fi, coalesce(fr.a, 0) AS fa, coalesce(fr.n, 0) AS fn, coalesce(fr.y, 0) AS fy,
         coalesce(h.invited_count, 0) AS hi, coalesce(h.attended_count, 0) AS ha,
         coalesce(h.not_attended_count, 0) AS hn, coalesce(h.maybe_attended_count, 0) AS hy,
         coalesce(uc.event_count, 0) AS had,
         CASE WHEN EXISTS (SELECT 1 FROM edges g WHERE g.user_id = b.user_id AND g.friend_id = b.creator) THEN 1 ELSE 0 END AS creator_friend,
         coalesce(cl.level, 0) AS city_level, coalesce(kl.level, 0) AS country_level
  FROM base b
  LEFT JOIN friend_counts fc ON fc.user_id = b.user_id
  LEFT JOIN fr ON fr.user_id = b.user_id AND fr.event_id = b.event_id
  LEFT JOIN history h ON h.user_id = b.user_id
  LEFT JOIN user_event_count uc ON uc.user_id = b.user_id
  LEFT JOIN city_levels cl ON cl.city = b.event_city
  LEFT JOIN country_levels kl ON kl.country = b.event_country)
, m AS (SELECT coalesce(avg(user_age), 0) AS mean_age FROM rows)
SELECT user_interested, user_id, event_id, invited, time_stamp, interested,
  CAST(user_locale AS DOUBLE) AS user_locale, CAST(user_gender AS DOUBLE) AS user_gender,
  CAST(coalesce(user_age, (SELECT mean_age FROM m)) AS DOUBLE) AS user_age,
  CAST(user_time_zone AS DOUBLE) AS user_time_zone, CAST(user_member_years AS DOUBLE) AS user_member_years,
  CAST(fcount AS DOUBLE) AS user_friend_count,
  CAST(coalesce(date_diff('day', CAST(invite_at AS DATE), CAST(start_at AS DATE)), 0) AS DOUBLE) AS user_invite_ahead_days,
  CAST(had AS DOUBLE) AS user_had_event_count,
  CAST(hi AS DOUBLE) AS user_invited_event_count, CAST(ha AS DOUBLE) AS user_attended_event_count,
  CAST(hn AS DOUBLE) AS user_not_attended_event_count, CAST(hy AS DOUBLE) AS user_maybe_attended_event_count,
  CAST(coalesce(CASE WHEN regexp_full_match(invited, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(invited) AS INTEGER) END, 0) AS DOUBLE) AS user_invited,
  CAST(fi AS DOUBLE) AS user_invited_friends_count, CAST(fa AS DOUBLE) AS user_attended_friends_count,
  CAST(fn AS DOUBLE) AS user_not_attended_friends_count, CAST(fy AS DOUBLE) AS user_maybe_attended_friends_count,
  CASE WHEN fcount = 0 THEN 0.0 ELSE fi * 100.0 / fcount END AS user_invited_friends_percentage,
  CASE WHEN fcount = 0 THEN 0.0 ELSE fa * 100.0 / fcount END AS user_attended_friends_percentage,
  CASE WHEN fcount = 0 THEN 0.0 ELSE fn * 100.0 / fcount END AS user_not_attended_friends_percentage,
  CASE WHEN fcount = 0 THEN 0.0 ELSE fy * 100.0 / fcount END AS user_maybe_attended_friends_percentage,
  CAST(coalesce(date_diff('day', DATE '2012-12-01', CAST(start_at AS DATE)), 0) AS DOUBLE) AS event_start_ahead_days,
  CAST(coalesce(month(start_at), 0) AS DOUBLE) AS event_start_month,
  CAST(coalesce(isodow(start_at), 0) AS DOUBLE) AS event_start_dayofweek,
  CAST(coalesce(hour(start_at), 0) AS DOUBLE) AS event_start_hour,
  CAST(event_invited_user_count AS DOUBLE) AS event_invited_user_count,
  CAST(event_attended_user_count AS DOUBLE) AS event_attended_user_count,
  CAST(event_not_attended_user_count AS DOUBLE) AS event_not_attended_user_count,
  CAST(event_maybe_attended_user_count AS DOUBLE) AS event_maybe_attended_user_count,
  CAST(city_level AS DOUBLE) AS event_city_level, CAST(country_level AS DOUBLE) AS event_country_level,
  CAST(creator_friend AS DOUBLE) AS event_creator_is_friend,
  CAST(CASE WHEN contains(lower(location), lower(event_city)) OR contains(lower(location), lower(event_state))
            OR contains(lower(location), lower(event_country)) THEN 1 ELSE 0 END AS DOUBLE) AS location_similar
FROM rows
