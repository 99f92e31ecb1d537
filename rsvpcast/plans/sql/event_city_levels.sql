-- Level 33 - rank of the top 32 cities, blank dropped after ranking.
WITH rl AS (SELECT string_split(value, ',') AS f FROM topic_events WHERE value IS NOT NULL),
rp AS (SELECT f, list_slice(f, 10, len(f)) AS rest FROM rl WHERE len(f) >= 9),
rq AS (SELECT f, rest, list_position(list_transform(rest, lambda x: x <> ''), true) AS pos FROM rp),
event_rows AS (SELECT DISTINCT f[1] AS event_id, f[2] AS user_id, f[3] AS start_time, f[4] AS city, f[5] AS state,
                      f[6] AS zip, f[7] AS country, f[8] AS latitude, f[9] AS longitude,
                      CASE WHEN pos IS NULL THEN '' ELSE array_to_string(list_slice(rest, pos, len(rest)), '|') END AS common_words
               FROM rq),
city_counts AS (SELECT city, count(*) AS row_count FROM event_rows GROUP BY city),
city_ranked AS (SELECT city, row_count, row_number() OVER (ORDER BY row_count DESC, city ASC) AS rnk FROM city_counts),
city_levels AS (SELECT city, CAST(33 - rnk AS INTEGER) AS level FROM city_ranked WHERE rnk <= 32 AND city <> '')
SELECT city, level FROM city_levels
