-- Latest line of at least 110 fields per event; its fields 10-110 as doubles when all are numbers.
WITH l AS (
  SELECT arrived_at, value, string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, value DESC) AS rn
  FROM l WHERE len(f) >= 110
), w AS (SELECT f[1] AS event_id, list_slice(f, 10, 110) AS c FROM r WHERE rn = 1)
SELECT event_id, list_transform(c, lambda x: CAST(trim(x) AS DOUBLE)) AS words
FROM w
WHERE list_bool_and(list_transform(c, lambda x: regexp_full_match(x, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))
