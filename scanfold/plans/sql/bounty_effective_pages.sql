-- The pages the exporter's paging loop consumes, walked page by page with a recursive query.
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
)
SELECT program, "offset", CAST(items AS BIGINT) AS items, CAST(running AS BIGINT) AS running FROM walk
