-- Current cell value per user and column (greatest version); birth_year read as an integer.
WITH c AS (
  SELECT row_key, family || ':' || qualifier AS col, arg_max(value, version) AS value
  FROM user_cells GROUP BY row_key, family, qualifier
), k AS (SELECT DISTINCT row_key FROM user_cells)
SELECT k.row_key AS user_id,
  CASE WHEN regexp_full_match(max(CASE WHEN col = 'profile:birth_year' THEN value END), '\s*[+-]?[0-9]+\s*')
       THEN TRY_CAST(trim(max(CASE WHEN col = 'profile:birth_year' THEN value END)) AS INTEGER) END AS birth_year,
  max(CASE WHEN col = 'profile:gender' THEN value END) AS gender,
  max(CASE WHEN col = 'region:locale' THEN value END) AS locale,
  max(CASE WHEN col = 'region:location' THEN value END) AS location,
  max(CASE WHEN col = 'region:time_zone' THEN value END) AS time_zone,
  max(CASE WHEN col = 'registration:joined_at' THEN value END) AS joined_at
FROM k LEFT JOIN c ON c.row_key = k.row_key
GROUP BY k.row_key
