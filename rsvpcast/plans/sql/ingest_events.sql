-- Counted table of the events stream in stored order, word counts packed.
WITH l AS (SELECT string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
a AS (SELECT f, list_slice(f, 10, len(f)) AS rest FROM l WHERE len(f) >= 9),
p AS (SELECT f, rest, list_position(list_transform(rest, lambda x: x <> ''), true) AS pos FROM a),
d AS (SELECT f[1] AS event_id, f[3] AS start_time, f[4] AS city, f[5] AS state, f[6] AS zip, f[7] AS country,
             f[8] AS latitude, f[9] AS longitude, f[2] AS user_id,
             CASE WHEN pos IS NULL THEN '' ELSE array_to_string(list_slice(rest, pos, len(rest)), '|') END AS common_words
      FROM p)
SELECT event_id, start_time, city, state, zip, country, latitude, longitude, user_id, common_words, count(*) AS counter_value
FROM d GROUP BY ALL
