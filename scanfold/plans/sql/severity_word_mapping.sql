-- Every distinct scanner severity word, the risk level it maps to, or dropped.
WITH words AS (SELECT Severity AS severity, count(*) AS rows FROM asset_vulns GROUP BY Severity),
m AS (
  SELECT severity, rows, CASE
      WHEN lower(severity) IN ('critical', 'c') THEN 'CRITICAL'
      WHEN lower(severity) IN ('high', 'h') THEN 'HIGH'
      WHEN lower(severity) IN ('medium', 'm', 'med') THEN 'MEDIUM'
      WHEN lower(severity) IN ('low', 'l') THEN 'LOW'
      WHEN lower(severity) IN ('info', 'informational') THEN NULL
      ELSE lower(severity) END AS mapped
  FROM words
)
SELECT severity, mapped, mapped IS NULL AS dropped, rows FROM m
