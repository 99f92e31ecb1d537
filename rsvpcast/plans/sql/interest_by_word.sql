-- Events, total and means over training rows of each word count.
WITH words AS (
WITH l AS (
  SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn
  FROM l WHERE len(f) >= 110
), w AS (SELECT f[1] AS event_id, list_slice(f, 10, 110) AS c FROM r WHERE rn = 1)
SELECT event_id, list_transform(c, lambda x: CAST(trim(x) AS DOUBLE)) AS words
FROM w
WHERE list_bool_and(list_transform(c, lambda x: regexp_full_match(x, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))
),
tl AS (SELECT string_split(value, ',') AS f FROM topic_train WHERE value IS NOT NULL),
train AS (SELECT DISTINCT f[1] AS user_id, f[2] AS event_id, f[3] AS invited, f[4] AS time_stamp, f[5] AS interested FROM tl WHERE len(f) >= 5),
names AS (SELECT i, CASE WHEN i = 101 THEN 'c_other' ELSE 'c_' || i END AS word FROM range(1, 102) t(i)),
e AS (SELECT i, count(*) FILTER (words[i] > 0) AS events, sum(words[i]) AS total FROM words, range(1, 102) t(i) GROUP BY i),
r AS (SELECT i, avg(words[i]) FILTER (yes) AS interested_mean, avg(words[i]) FILTER (NOT yes) AS other_mean
      FROM (SELECT w.words, coalesce(regexp_full_match(interested, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(interested) AS INTEGER) = 1, false) AS yes
            FROM train JOIN words w ON w.event_id = train.event_id), range(1, 102) t(i) GROUP BY i)
SELECT word, coalesce(events, 0) AS events, coalesce(total, 0) AS total, interested_mean, other_mean
FROM names LEFT JOIN e USING (i) LEFT JOIN r USING (i)
