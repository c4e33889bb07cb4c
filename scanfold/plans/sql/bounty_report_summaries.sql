-- One row per report summary on the effective pages, with program and position.
WITH RECURSIVE pages AS (
  SELECT program, "offset",
    arg_max(struct_pack(n := n, total := total), coalesce(n, -1)) AS p
  FROM (
    SELECT DISTINCT program, "offset", body,
      CASE WHEN json_valid(body) AND json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') END AS n,
      coalesce(TRY_CAST(json_extract(body, '$.pagination.total') AS BIGINT), 0) AS total
    FROM bounty_pages
  ) GROUP BY program, "offset"
), walk(program, "offset", items, running, total) AS (
  SELECT program, "offset", p.n, p.n, p.total FROM pages WHERE "offset" = 0 AND p.n > 0
  UNION ALL
  SELECT w.program, nxt."offset", nxt.p.n, w.running + nxt.p.n, nxt.p.total
  FROM walk w JOIN pages nxt ON nxt.program = w.program AND nxt."offset" = w."offset" + 100
  WHERE w.running < w.total AND nxt.p.n > 0
), taken AS (
  SELECT w.program, w."offset", b.body FROM walk w
  JOIN (SELECT DISTINCT program, "offset", body FROM bounty_pages) b ON b.program = w.program AND b."offset" = w."offset"
  WHERE json_array_length(b.body, '$.items') = w.items
), items AS (
  SELECT program, "offset", pos AS position, json_extract(body, '$.items[' || pos || ']') AS s
  FROM taken, range(0, CAST(json_array_length(body, '$.items') AS BIGINT)) AS t(pos)
), summaries AS (
  SELECT program, "offset", CAST(position AS BIGINT) AS position,
    CASE
      WHEN json_type(s, '$.id') IS NULL OR json_type(s, '$.id') = 'NULL'
        OR (json_type(s, '$.id') = 'VARCHAR' AND json_extract_string(s, '$.id') = '')
        OR (json_type(s, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(s, '$.id') AS DOUBLE) = 0)
        OR (json_type(s, '$.id') = 'BOOLEAN' AND json_extract_string(s, '$.id') = 'false')
      THEN coalesce(CASE WHEN json_type(s, '$.local_id') IS NULL THEN '' ELSE json_extract_string(s, '$.local_id') END, '')
      ELSE json_extract_string(s, '$.id') END AS report_key,
    json_extract_string(s, '$.local_id') AS local_id,
    json_extract_string(s, '$.title') AS title,
    CASE WHEN coalesce(CASE WHEN json_type(s, '$.criticity') IS NULL THEN '' ELSE json_extract_string(s, '$.criticity') END, '') = ''
              AND json_type(s, '$.cvss') = 'OBJECT'
         THEN CASE WHEN json_type(s, '$.cvss.criticity') IS NULL THEN '' ELSE json_extract_string(s, '$.cvss.criticity') END
         ELSE CASE WHEN json_type(s, '$.criticity') IS NULL THEN '' ELSE json_extract_string(s, '$.criticity') END END AS criticity
  FROM items
)
SELECT * FROM summaries
