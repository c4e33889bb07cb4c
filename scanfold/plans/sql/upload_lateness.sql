-- How late uploads arrive after their scan, per tool.
SELECT tool, count(*) AS uploads, count(scanned_at) AS timed,
  count(*) FILTER (WHERE epoch_us(uploaded_at) - epoch_us(scanned_at) > 86400000000) AS late,
  max(epoch_us(uploaded_at) - epoch_us(scanned_at)) / 3600000000.0 AS max_lag_hours
FROM uploads
GROUP BY tool
