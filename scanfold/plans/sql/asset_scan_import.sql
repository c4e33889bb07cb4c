-- Generic asset-scanner rows mapped onto the findings contract.
WITH files AS (
  SELECT DISTINCT source_file FROM uploads WHERE tool = 'assetscan' AND file_type IN ('text/csv', 'csv')
), cells AS (
  SELECT source_file, nullif(Severity, '') AS sev, nullif(Target, '') AS host, nullif(PortNumber, '') AS port,
    nullif(VulnName, '') AS name, nullif(Details, '') AS description, nullif(FixRecommendation, '') AS remediation,
    nullif(ScanOutput, '') AS evidence, nullif(CVE_ID, '') AS cve, nullif(VPRScore, '') AS vpr_score
  FROM asset_vulns WHERE source_file IN (SELECT source_file FROM files)
), mapped AS (
  SELECT *, CASE lower(sev)
      WHEN 'critical' THEN 'CRITICAL' WHEN 'c' THEN 'CRITICAL'
      WHEN 'high' THEN 'HIGH' WHEN 'h' THEN 'HIGH'
      WHEN 'medium' THEN 'MEDIUM' WHEN 'm' THEN 'MEDIUM' WHEN 'med' THEN 'MEDIUM'
      WHEN 'low' THEN 'LOW' WHEN 'l' THEN 'LOW' END AS risk
  FROM cells
)
SELECT source_file, coalesce(cve, '') AS cve, risk, coalesce(host, 'unknown') AS host,
  CASE WHEN regexp_full_match(port, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(port AS BIGINT), 0) ELSE 0 END AS port,
  coalesce(name, 'Unknown Vulnerability') AS name,
  replace(coalesce(description, 'No description available'), chr(10), '<br/>') AS description,
  replace(coalesce(remediation, 'No remediation available'), chr(10), '<br/>') AS remediation,
  replace(coalesce(evidence, ''), chr(10), '<br/>') AS evidence,
  coalesce(vpr_score, '') AS vpr_score
FROM mapped
WHERE risk IS NOT NULL
