-- Uploads, distinct files and re-sent files per UTC day and tool.
WITH u AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(uploaded_at) / 86400000000) AS INTEGER) AS day,
    upload_id > min(upload_id) OVER (PARTITION BY source_file) AS is_resent
  FROM uploads
)
SELECT day, tool, count(*) AS uploads, count(DISTINCT source_file) AS files,
  count(*) FILTER (WHERE is_resent) AS resent
FROM u
GROUP BY day, tool
