-- Tab-separated lookup lines with an integer first field.
WITH l AS (SELECT string_split(line, chr(9)) AS f FROM locale_lines)
SELECT CAST(trim(f[1]) AS INTEGER) AS locale_id, f[2] AS locale
FROM l WHERE regexp_full_match(f[1], '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(f[1]) AS INTEGER) IS NOT NULL
