-- Network-scan CSV lines to findings rows, informational rows dropped.
WITH files AS (
  SELECT DISTINCT source_file FROM uploads WHERE tool = 'nessus' AND file_type = 'text/csv'
), lines AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM scan_rows WHERE source_file IN (SELECT source_file FROM files)
), cells AS (
  SELECT source_file, row_no, nullif(cve, '') AS cve, nullif(risk, '') AS risk, nullif(host, '') AS host,
    nullif(protocol, '') AS protocol, nullif(port, '') AS port, nullif(name, '') AS name,
    nullif(description, '') AS description, nullif(solution, '') AS solution,
    nullif(plugin_output, '') AS plugin_output, nullif(vpr_score, '') AS vpr_score
  FROM lines
)
SELECT source_file, row_no, cve, risk, host, protocol, port, name,
  replace(description, chr(10), ' <br/> ') AS description,
  replace(solution, chr(10), ' <br/> ') AS remediation,
  replace(plugin_output, chr(10), ' <br/> ') AS evidence,
  vpr_score
FROM cells
WHERE risk IS NOT NULL AND risk <> 'None'
