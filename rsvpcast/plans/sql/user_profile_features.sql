-- Five profile features of each user's latest profile.
WITH ul AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_users WHERE value IS NOT NULL),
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
  FROM users u LEFT JOIN locale l ON l.locale = u.locale)
SELECT user_id, user_locale, user_gender, user_age, user_time_zone, user_member_years FROM profiles
