-- Generic configuration-auditor rows mapped onto the compliance contract.
WITH files AS (
  SELECT DISTINCT source_file FROM uploads WHERE tool = 'policyaudit' AND file_type IN ('text/csv', 'csv')
), cells AS (
  SELECT source_file, nullif(Status, '') AS st, nullif(Severity, '') AS sev, nullif(System, '') AS host,
    nullif(PolicyName, '') AS name, nullif(PolicyDescription, '') AS description,
    nullif(RecommendedFix, '') AS remediation, nullif(CurrentValue, '') AS evidence
  FROM policy_checks WHERE source_file IN (SELECT source_file FROM files)
), mapped AS (
  SELECT *,
    CASE st WHEN 'Pass' THEN 'PASSED' WHEN 'Fail' THEN 'FAILED' WHEN 'Manual' THEN 'WARNING' ELSE upper(st) END AS status
  FROM cells
)
SELECT source_file,
  CASE WHEN trim(sev) = '' THEN NULL ELSE upper(sev) END AS risk,
  coalesce(host, 'unknown') AS host, CAST(0 AS BIGINT) AS port,
  coalesce(name, 'Unknown Vulnerability') AS name,
  replace(coalesce(description, 'No description available'), chr(10), '<br/>') AS description,
  replace(coalesce(remediation, 'No remediation available'), chr(10), '<br/>') AS remediation,
  replace(coalesce(evidence, ''), chr(10), '<br/>') AS evidence,
  status
FROM mapped
WHERE status IN ('PASSED', 'FAILED', 'WARNING')
