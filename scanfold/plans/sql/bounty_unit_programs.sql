-- Programs of each business unit slug, from the first listing of that slug.
WITH units AS (
  SELECT fetched_at, CAST(json_extract(body, '$.items') AS JSON[]) AS items FROM bounty_units
), listed AS (
  SELECT fetched_at, i AS position, items[i] AS u FROM units, range(1, coalesce(len(items), 0) + 1) AS t(i)
), first AS (
  SELECT json_extract_string(u, '$.slug') AS unit_slug, arg_min(u, struct_pack(f := fetched_at, p := position)) AS u
  FROM listed GROUP BY 1
)
SELECT unit_slug,
  json_extract_string(u, '$.programs[' || k || '].slug') AS program_slug,
  json_extract_string(u, '$.programs[' || k || '].title') AS title,
  json_extract_string(u, '$.programs[' || k || '].status') AS status
FROM first, range(0, CASE WHEN json_type(u, '$.programs') = 'ARRAY' THEN CAST(json_array_length(u, '$.programs') AS BIGINT) ELSE 0 END) AS t(k)
