-- Whether each upload's tool accepts its file type, why not, and the reader.
WITH r AS (
  SELECT upload_id, source_file, tool, file_type,
    coalesce(CASE
      WHEN tool IN ('nessus', 'nessus_compliance') THEN file_type = 'text/csv'
      WHEN tool IN ('codeaudit', 'yeswehack', 'assetscan', 'policyaudit') THEN file_type IN ('text/csv', 'csv')
      WHEN tool IN ('trivy', 'semgrep') THEN file_type IN ('application/json', 'json')
      WHEN tool = 'burp' THEN lower(file_type) IN ('xml', 'application/xml', 'text/xml', 'application/x-xml')
      ELSE false END, false) AS accepted
  FROM uploads
)
SELECT upload_id, source_file, tool, accepted,
  CASE
    WHEN tool IS NULL OR tool NOT IN ('nessus', 'nessus_compliance', 'codeaudit', 'yeswehack', 'assetscan',
                                       'policyaudit', 'trivy', 'semgrep', 'burp') THEN 'unknown tool'
    WHEN NOT accepted THEN 'unsupported file type'
  END AS reason,
  CASE WHEN accepted THEN
    CASE WHEN tool IN ('trivy', 'semgrep') THEN 'json' WHEN tool = 'burp' THEN 'xml' ELSE 'csv' END
  END AS reader
FROM r
