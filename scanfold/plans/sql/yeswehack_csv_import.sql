-- Bug-bounty interchange CSV lines to findings rows, every null filled.
WITH files AS (
  SELECT DISTINCT source_file FROM uploads WHERE tool = 'yeswehack' AND file_type IN ('text/csv', 'csv')
), lines AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM scan_rows WHERE source_file IN (SELECT source_file FROM files)
), cells AS (
  SELECT source_file, row_no, nullif(cve, '') AS cve, nullif(risk, '') AS risk, nullif(host, '') AS host,
    nullif(port, '') AS port, nullif(name, '') AS name, nullif(description, '') AS description,
    nullif(solution, '') AS solution, nullif(plugin_output, '') AS plugin_output, nullif(vpr_score, '') AS vpr_score
  FROM lines
)
SELECT source_file, row_no, coalesce(cve, 'UNKNOWN') AS cve, risk, coalesce(host, 'unknown') AS host,
  CASE WHEN regexp_full_match(port, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(port AS BIGINT), 0) ELSE 0 END AS port,
  coalesce(name, 'Unknown Vulnerability') AS name,
  coalesce(replace(description, chr(10), '<br/>'), 'No description available') AS description,
  coalesce(replace(solution, chr(10), '<br/>'), 'No remediation available') AS remediation,
  coalesce(replace(plugin_output, chr(10), '<br/>'), '') AS evidence,
  coalesce(vpr_score, '') AS vpr_score
FROM cells
WHERE risk IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
