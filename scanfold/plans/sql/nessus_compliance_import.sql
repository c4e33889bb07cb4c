-- Compliance-audit CSV lines to checks rows, the audit text split into name, description, evidence.
WITH files AS (
  SELECT DISTINCT source_file FROM uploads WHERE tool = 'nessus_compliance' AND file_type = 'text/csv'
), lines AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM scan_rows WHERE source_file IN (SELECT source_file FROM files)
), cells AS (
  SELECT source_file, row_no, nullif(risk, '') AS risk, nullif(host, '') AS host, nullif(port, '') AS port,
    nullif(solution, '') AS solution, nullif(description, '') AS d
  FROM lines
), parts AS (
  SELECT *,
    CASE WHEN regexp_matches(d, '^([^\n]*): \[[^\n]*\]') THEN regexp_extract(d, '^([^\n]*): \[[^\n]*\]', 1) END AS name,
    CASE WHEN regexp_matches(d, '^[^\n]*\n[^\n]*\n') THEN regexp_extract(d, '^[^\n]*\n[^\n]*\n((?s:.*))', 1) END AS body,
    CASE WHEN regexp_matches(d, 'Actual Value:\s*\n') THEN regexp_extract(d, 'Actual Value:\s*\n((?s:.*))', 1) END AS tail
  FROM cells
  WHERE risk IS NOT NULL AND risk <> 'None'
)
SELECT source_file, row_no, risk AS status, host, port, solution AS remediation, name,
  replace(regexp_replace(body, 'Actual Value:\s*\n(?s:.*)', ''), chr(10), '<br/>') AS description,
  regexp_replace(replace(tail, chr(10), '<br/>'), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS evidence,
  CAST(NULL AS VARCHAR) AS risk
FROM parts
