-- Compliance checks with a missing risk given MEDIUM.
WITH c AS (
  WITH nc AS (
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
  ), pa AS (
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
  ), both_tools AS (
    SELECT risk, host, port, name, description, remediation, evidence, status, 'nessus_compliance' AS tool, source_file FROM nc
    UNION ALL
    SELECT risk, host, CAST(port AS VARCHAR), name, description, remediation, evidence, status, 'policyaudit', source_file FROM pa
  )
  SELECT
    CASE WHEN trim(risk) = '' THEN NULL ELSE upper(risk) END AS risk,
    coalesce(host, 'unknown') AS host,
    CASE WHEN regexp_full_match(port, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(port AS BIGINT), 0) ELSE 0 END AS port,
    coalesce(name, 'Unknown Vulnerability') AS name,
    replace(coalesce(description, 'No description available'), chr(10), '<br/>') AS description,
    replace(coalesce(remediation, 'No remediation available'), chr(10), '<br/>') AS remediation,
    replace(coalesce(evidence, ''), chr(10), '<br/>') AS evidence,
    upper(status) AS status, tool, source_file
  FROM both_tools
  WHERE upper(status) IN ('PASSED', 'FAILED', 'WARNING')
)
SELECT coalesce(risk, 'MEDIUM') AS risk, host, port, name, description, remediation, evidence, status, tool, source_file FROM c
