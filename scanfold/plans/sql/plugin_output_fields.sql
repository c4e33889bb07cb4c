-- Named fields of network-scan evidence text, null where a pattern does not match.
WITH files AS (
  SELECT DISTINCT source_file FROM uploads WHERE tool = 'nessus' AND file_type = 'text/csv'
), lines AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM scan_rows WHERE source_file IN (SELECT source_file FROM files)
), cells AS (
  SELECT source_file, row_no, nullif(risk, '') AS risk, nullif(plugin_output, '') AS t FROM lines
)
SELECT source_file, row_no,
  CASE WHEN strpos(t, 'Installed version :') > 0
       THEN trim(regexp_extract(t, 'Installed version :([^\n]*)', 1), ' ') END AS installed_version,
  CASE WHEN strpos(t, 'Banner :') > 0 THEN trim(regexp_extract(t, 'Banner :([^\n]*)', 1), ' ') END AS banner,
  CASE WHEN regexp_matches(t, '^[^\n:]*:') THEN regexp_extract(t, '^([^\n:]*):', 1) END AS first_label
FROM cells
WHERE risk IS NOT NULL AND risk <> 'None'
