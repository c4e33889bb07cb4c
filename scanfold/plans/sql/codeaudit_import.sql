-- Code-analysis CSV lines to findings rows, the port taken from the first line number of the evidence.
WITH files AS (
  SELECT DISTINCT source_file FROM uploads WHERE tool = 'codeaudit' AND file_type IN ('text/csv', 'csv')
), lines AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM scan_rows WHERE source_file IN (SELECT source_file FROM files)
), cells AS (
  SELECT source_file, row_no, nullif(cve, '') AS cve, nullif(risk, '') AS risk, nullif(host, '') AS host,
    nullif(name, '') AS name, nullif(description, '') AS description, nullif(solution, '') AS solution,
    nullif(plugin_output, '') AS plugin_output, nullif(vpr_score, '') AS vpr_score
  FROM lines
)
SELECT source_file, row_no, coalesce(cve, '') AS cve, upper(risk) AS risk, host,
  CASE WHEN plugin_output IS NULL THEN NULL
       ELSE coalesce(TRY_CAST(regexp_extract(plugin_output, 'Line:\s*([0-9]+)', 1) AS BIGINT), 0) END AS port,
  name,
  replace(description, chr(10), '<br/>') AS description,
  replace(solution, chr(10), '<br/>') AS remediation,
  replace(plugin_output, chr(10), '<br/>') AS evidence,
  coalesce(vpr_score, '0') AS vpr_score
FROM cells
WHERE upper(risk) IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
