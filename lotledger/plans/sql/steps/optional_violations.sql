SELECT f.delivery_id, count(bbl) FILTER (f.file_name = 'hpd_violations.csv') AS violation_rows
FROM feed_files f LEFT JOIN $delivered_keys USING (file_id)
GROUP BY ALL
