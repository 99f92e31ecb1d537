-- Sum over all event vectors of the squared distance to the nearest of the 35 smallest-id vectors.
WITH l AS (SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn FROM l WHERE len(f) >= 110),
w AS (SELECT f[1] AS event_id, list_slice(f, 10, 110) AS c FROM r WHERE rn = 1),
v AS (SELECT event_id, list_transform(c, lambda x: CAST(trim(x) AS DOUBLE)) AS words FROM w
      WHERE list_bool_and(list_transform(c, lambda x: regexp_full_match(x, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))),
centres AS (SELECT words AS centre FROM v ORDER BY event_id LIMIT 35),
d AS (SELECT v.event_id, min(list_sum(list_transform(range(1, 102), lambda i: (v.words[i] - centre[i]) * (v.words[i] - centre[i])))) AS dist
      FROM v CROSS JOIN centres GROUP BY v.event_id)
SELECT coalesce(sum(dist), 0.0) AS cost, (SELECT count(*) FROM v) AS vectors, CAST((SELECT count(*) FROM centres) AS INTEGER) AS centres FROM d
