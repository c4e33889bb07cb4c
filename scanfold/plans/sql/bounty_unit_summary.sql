-- Slug, name and number of programs of each business unit, as listed first.
WITH units AS (
  SELECT fetched_at, CAST(json_extract(body, '$.items') AS JSON[]) AS items FROM bounty_units
), listed AS (
  SELECT fetched_at, i AS position, items[i] AS u
  FROM units, range(1, coalesce(len(items), 0) + 1) AS t(i)
), first AS (
  SELECT json_extract_string(u, '$.slug') AS unit_slug,
    arg_min(u, struct_pack(f := fetched_at, p := position)) AS u
  FROM listed GROUP BY 1
)
SELECT unit_slug, json_extract_string(u, '$.name') AS name,
  CAST(CASE WHEN json_type(u, '$.programs') = 'ARRAY' THEN json_array_length(u, '$.programs') ELSE 0 END AS BIGINT) AS programs
FROM first
