-- Every distinct audit status word, the status it maps to, or dropped.
WITH words AS (SELECT Status AS status, count(*) AS rows FROM policy_checks GROUP BY Status),
m AS (
  SELECT status, rows,
    CASE status WHEN 'Pass' THEN 'PASSED' WHEN 'Fail' THEN 'FAILED' WHEN 'Manual' THEN 'WARNING' ELSE upper(status) END AS u
  FROM words
)
SELECT status, CASE WHEN u IN ('PASSED', 'FAILED', 'WARNING') THEN u END AS mapped,
  u IS NULL OR u NOT IN ('PASSED', 'FAILED', 'WARNING') AS dropped, rows
FROM m
