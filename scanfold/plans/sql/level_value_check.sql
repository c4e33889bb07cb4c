-- Every distinct risk or status value written by each CSV tool, flagged valid for the contract or not.
WITH csv_files AS (
  SELECT DISTINCT source_file, tool FROM uploads
  WHERE (tool IN ('nessus', 'nessus_compliance') AND file_type = 'text/csv')
     OR (tool IN ('codeaudit', 'yeswehack') AND file_type IN ('text/csv', 'csv'))
), lines AS (
  SELECT DISTINCT ON (source_file, row_no) source_file, row_no, risk FROM scan_rows
), vals AS (
  SELECT f.tool, l.risk AS value FROM lines l JOIN csv_files f USING (source_file)
  UNION ALL
  SELECT 'assetscan', Severity FROM asset_vulns
  WHERE source_file IN (SELECT source_file FROM uploads WHERE tool = 'assetscan' AND file_type IN ('text/csv', 'csv'))
  UNION ALL
  SELECT 'policyaudit', Status FROM policy_checks
  WHERE source_file IN (SELECT source_file FROM uploads WHERE tool = 'policyaudit' AND file_type IN ('text/csv', 'csv'))
)
SELECT tool, value,
  coalesce(CASE WHEN tool IN ('nessus_compliance', 'policyaudit') THEN value IN ('PASSED', 'FAILED', 'WARNING')
                ELSE value IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW') END, false) AS valid,
  count(*) AS rows
FROM vals
GROUP BY tool, value
